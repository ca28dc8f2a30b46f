"""Format conversation pairs as preference examples with one prompt and two masked completions."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.texts import Texts
from tillbook.llm.tokenizing import Encoder, TokenizerFile, in_this_worker
from tillbook.llm.workers import ship_library
from tillbook.operators.running import running_totals
from tillbook.operators.skew import find_hot_keys, salted_join
from tillbook.sources.scratch import materialize

SIDES = ("chosen", "rejected")
# Sort key for one side's turns. Uses a text prefix and hash, as full texts would make keys huge.
_TURN_ORDER = ("unnumbered", "turn", "role", "opening", "digest")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as its header, text and ``end_of_turn``, which must be in the vocabulary."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_of_turn: str = "<|endoftext|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        """Return the role header for a turn."""
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered = F.transform(
            turns,
            lambda turn: F.concat(
                self.header(turn), turn["text"], F.lit(self.end_of_turn)
            ),
        )
        return F.array_join(rendered, "")


def _prepare_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Filter to chosen and rejected turns, fill null roles and texts, and add the sort keys."""
    text = F.coalesce("text", F.lit(""))
    return turns.filter(F.col("side").isin(*SIDES)).select(
        "pair_id",
        "side",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        F.left(text, F.lit(16)).alias("opening"),
        F.xxhash64(text).alias("digest"),
        text.alias("text"),
    )


def _add_null_safe_join_key(df: DataFrame) -> DataFrame:
    """Add a ``pair`` join key that wraps ``pair_id`` in a struct so that null ids also match."""
    return df.withColumn("pair", F.struct("pair_id"))


def _aggregate_turns(turns: DataFrame, part: Column) -> DataFrame:
    """Collect each side's ordered turns per pair and ``part``, with their common prefix length."""
    sortable_turn = F.struct(*_TURN_ORDER, F.struct("role", "text").alias("message"))

    def collect_messages(side: str) -> Column:
        unique_turns = F.collect_set(F.when(F.col("side") == side, sortable_turn))
        return F.sort_array(unique_turns)["message"].alias(side)

    turns_equal = F.zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    first_difference = F.array_position(F.array_append(turns_equal, False), False)
    return (
        turns.withColumn("part", part.cast("long"))
        .groupBy("pair_id", "part")
        .agg(*map(collect_messages, SIDES))
        .withColumn("shared_turns", (first_difference - 1).cast("int"))
    )


def _aggregate_turns_in_parts(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Apply ``_aggregate_turns`` in parts to pairs that are too long for one task.

    ``shared_turns`` is 0 in every part after the one where the sides first diverge.
    """
    numbered = running_totals(
        materialize(turns.distinct()), ["pair_id", "side"], _TURN_ORDER
    )
    part = F.floor((F.col("position") - 1) / turns_per_row)
    parts = _add_null_safe_join_key(materialize(_aggregate_turns(numbered, part)))
    divergences = (
        parts.filter("chosen != rejected")
        .groupBy("pair")
        .agg(F.min("part").alias("fork"))
    )
    prefix_len = F.when(F.col("part") > F.col("fork"), 0).otherwise(
        F.col("shared_turns")
    )
    joined = salted_join(parts, divergences, "pair", "left", salt_by=["part"])
    return joined.withColumn("shared_turns", prefix_len).drop("pair", "fork")


def _compare_sides(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Aggregate each pair, counting turns first so only long pairs are numbered and split."""
    turn_counts = turns.groupBy("pair_id", "side").count()
    long_pairs = materialize(
        _add_null_safe_join_key(
            turn_counts.filter(F.col("count") > turns_per_row)
        ).select("pair")
    )
    if long_pairs.isEmpty():
        return _aggregate_turns(turns, F.lit(0))
    turns = _add_null_safe_join_key(turns)
    hot_pairs = find_hot_keys(turns, "pair")
    short_df, long_df = (
        salted_join(turns, long_pairs, "pair", how, hot_pairs, ["turn", "digest"])
        for how in ("anti", "semi")
    )
    return _aggregate_turns(short_df, F.lit(0)).unionByName(
        _aggregate_turns_in_parts(long_df, turns_per_row)
    )


def _make_turn_tokenizer(
    spark: SparkSession, tokenizer: str, template: ChatTemplate
) -> Callable[[Column], Column]:
    """Return a function that maps an array of turns to token ``ids`` and a loss ``mask``."""
    ship_library(spark)
    tokenizer_file = TokenizerFile.share(spark, tokenizer)
    eot_id = Tokenizer.from_str(tokenizer_file.content.value).token_to_id(
        template.end_of_turn
    )
    if eot_id is None:
        raise ValueError(f"the tokenizer has no token {template.end_of_turn}")

    @F.arrow_udf("ids array<int>, mask array<tinyint>")
    def encode(segments: pa.Array, is_trained_role: pa.Array) -> pa.Array:
        """Encode alternating header and text ``segments`` separately, so no token spans both."""
        ids, offsets = in_this_worker(Encoder, tokenizer_file, True).encode(
            Texts.of(segments.flatten())
        )
        ids = np.insert(ids, offsets[2::2], eot_id).astype(np.int32)
        offsets = offsets + np.arange(len(offsets)) // 2
        segment_mask = np.zeros(len(offsets) - 1, np.int8)
        segment_mask[1::2] = is_trained_role.flatten().to_numpy(zero_copy_only=False)
        row_offsets = segments.offsets.to_numpy()
        list_arrays = [
            pa.ListArray.from_arrays(offsets[row_offsets - row_offsets[0]], values)
            for values in (ids, np.repeat(segment_mask, np.diff(offsets)))
        ]
        return pa.StructArray.from_arrays(list_arrays, ["ids", "mask"])

    def tokenize_turns(turns: Column) -> Column:
        segments = F.transform(
            turns, lambda turn: F.array(template.header(turn), turn["text"])
        )
        is_trained_role = F.transform(
            turns, lambda turn: turn["role"] == template.trained_role
        )
        return encode(F.flatten(segments), is_trained_role)

    return tokenize_turns


def format_preferences(
    turns: DataFrame,
    tokenizer: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Split each pair into a prompt (the longest common prefix of turns) and two completions.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role`` and
    ``text``. The result has ``pair_id``, ``part``, ``shared_turns``, the texts ``prompt``,
    ``chosen`` and ``rejected``, the ``*_ids`` of each, and a ``*_mask`` for both completions, which
    is 1 on the text and end token of the trained role's turns. A pair is ``usable`` if both masks
    contain a 1, so identical sides or a missing side produce an unusable row.

    Duplicate rows are dropped. Turns with the same number are sorted by role and text prefix, and
    unnumbered turns sort last. Null roles become ``unknown``, null texts become empty, other sides
    are ignored, and null is a valid pair id. Special tokens inside a text are treated as plain
    text. To bound group size, conversations longer than ``turns_per_row`` span multiple rows;
    concatenate each column in ``part`` order to reconstruct the full example.
    """
    parts = _compare_sides(_prepare_turns(turns, template), turns_per_row)
    prefix_len = F.col("shared_turns")
    examples = parts.select(
        "pair_id",
        "part",
        prefix_len,
        F.slice("chosen", 1, prefix_len).alias("prompt"),
        *[F.slice(side, prefix_len + 1, F.size(side)).alias(side) for side in SIDES],
    )
    tokenize_turns = _make_turn_tokenizer(turns.sparkSession, tokenizer, template)
    tokens = {name: tokenize_turns(F.col(name)) for name in ("prompt", *SIDES)}
    has_trained_role = [
        F.array_contains(f"{side}.role", template.trained_role) for side in SIDES
    ]
    return examples.select(
        "pair_id",
        "part",
        prefix_len,
        F.least(*has_trained_role).alias("usable"),
        *[template.render(F.col(name)).alias(name) for name in tokens],
        *[encoded["ids"].alias(f"{name}_ids") for name, encoded in tokens.items()],
        *[tokens[side]["mask"].alias(f"{side}_mask") for side in SIDES],
    )
