"""Detect documents that contain a benchmark item, verbatim or within a small edit distance."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.cgk import TRIAL_BYTES, Screen
from tillbook.llm.leak_join import join_leaks
from tillbook.llm.leak_matching import MatchConfig, Signer, normalize, window_around
from tillbook.llm.texts import Texts, concat_ranges
from tillbook.llm.workers import map_text_batches, to_utf8_bytes
from tillbook.operators.skew import find_hot_keys, salted_join
from tillbook.sources.scratch import materialize

LEAKS_TYPE = "array<struct<item_id: long, distance: int>>"
_ARROW_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
_ARROW_ITEM = pa.struct([("item", pa.binary()), ("block_size", pa.int32())])
_EMPTY_POSTINGS = (np.zeros(0, np.uint64), np.zeros(0, np.int32))


class BenchmarkIndex:
    """Finds candidate windows with LSH and verifies them with exact edit distance.

    Uses about 250 bytes of memory per byte of item text. If no ``signer`` is given, one is
    calibrated on all items.
    """

    def __init__(
        self,
        items: Sequence[tuple[int | None, bytes]],
        config: MatchConfig,
        signer: Signer | None = None,
    ):
        self._ids: dict[bytes, list[int | None]] = defaultdict(list)
        for item_id, text in items:
            self._ids[normalize(text)].append(item_id)
        self._items = sorted(filter(None, self._ids))
        self._spans = np.array(list(map(config.span, self._items)), np.int64)
        self._matching, self._signer = config, signer or Signer.calibrate(
            self._items, config
        )
        postings = zip(_EMPTY_POSTINGS, *self._signer.postings(self._items))
        signatures, item_indices = map(np.concatenate, postings)
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._members = item_indices[order]
        self._screen = Screen.blank(len(signatures))
        self._screen.mark(self._signatures)

    def leaks(self, texts: Texts) -> pa.Array:
        """Return the ids and edit distances of the items found in each text."""
        normalized = list(map(normalize, texts))
        min_distances: list[dict[bytes, int]] = [{} for _ in normalized]
        for text_idx, item_idx, span, tile in self._candidates(normalized):
            item, found = self._items[item_idx], min_distances[text_idx]
            distance = self._matching.distance(
                item, window_around(normalized[text_idx], span, tile)
            )
            if distance is not None:
                found[item] = min(distance, found.get(item, distance))
        leaks_by_text = [
            [
                (item_id, distance)
                for item, distance in found.items()
                for item_id in self._ids[item]
            ]
            for found in min_distances
        ]
        return pa.array(leaks_by_text, _ARROW_LEAKS)

    def _candidates(self, texts: Sequence[bytes]) -> Iterator[list[int]]:
        """Yield the text index, item index, span and tile for each tile with a signature match."""
        for signatures, text_idx, starts in self._signer.probes(texts, self._screen):
            posting_starts = np.searchsorted(self._signatures, signatures)
            counts = (
                np.searchsorted(self._signatures, signatures, "right") - posting_starts
            )
            item_idx = self._members[concat_ranges(posting_starts, counts)]
            spans = self._spans[item_idx]
            hits = [
                np.repeat(text_idx, counts),
                item_idx,
                spans,
                np.repeat(starts, counts) // spans,
            ]
            yield from np.unique(np.column_stack(hits), axis=0).tolist()


def _normalize_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct ``item_id``, normalized ``item`` and ``block_size``, dropping blanks."""

    def normalize_batch(texts: Texts) -> pa.Array:
        records = [(item, config.block_size(item)) for item in map(normalize, texts)]
        return pa.array(records, _ARROW_ITEM)

    item_struct = map_text_batches(
        benchmark.sparkSession, normalize_batch, "item binary, block_size int"
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), item_struct.alias("described")
    )
    return materialize(items.select("item_id", "described.*").distinct()).filter(
        "block_size > 0"
    )


def _calibrate_signer(items: DataFrame, config: MatchConfig) -> Signer:
    """Calibrate on a hash-based sample, capping item count and length to bound driver memory."""
    trials = items.select(
        "block_size", F.substring("item", 1, TRIAL_BYTES).alias("trial")
    )
    sample_window = Window.partitionBy("block_size").orderBy(F.xxhash64("trial"))
    ranked = trials.distinct().withColumn("draw", F.row_number().over(sample_window))
    sample_rows = ranked.filter(F.col("draw") <= config.calibration_items).collect()
    return Signer.calibrate((bytes(row.trial) for row in sample_rows), config)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = 250_000,
) -> DataFrame:
    """Add ``leaks`` to every row: the ``item_id`` and edit ``distance`` of each item it contains.

    Case, punctuation and whitespace are ignored. Null and blank texts have no leaks, null and blank
    items match nothing, and items with identical text are listed separately. Very short items
    match wherever their few characters occur, so they should be excluded from the benchmark.

    For up to ``index_bytes`` of benchmark text, the index is broadcast and the corpus is read once
    without a shuffle. A larger benchmark is joined on its signatures, with the same result.
    """
    spark = documents.sparkSession
    items = _normalize_items(benchmark, config)
    signer = _calibrate_signer(items, config)
    (total_bytes,) = items.agg(F.zeroifnull(F.sum(F.length("item")))).first()
    if total_bytes <= index_bytes:
        collected_items = [(row.item_id, bytes(row.item)) for row in items.collect()]
        index = spark.sparkContext.broadcast(
            BenchmarkIndex(collected_items, config, signer)
        )
        leaks = map_text_batches(
            spark, lambda texts: index.value.leaks(texts), LEAKS_TYPE
        )
        return documents.withColumn("leaks", F.sort_array(leaks))

    text_key = F.xxhash64(to_utf8_bytes()).alias("text_key")
    texts = documents.select(text_key, to_utf8_bytes().alias("text"))
    hot_keys = find_hot_keys(texts, "text_key")
    leaks_by_text = join_leaks(texts, items, signer, hot_keys)
    rows = documents.select(text_key, F.struct("*").alias("row"))
    leaks = F.sort_array(F.coalesce("leaks", F.array().cast(LEAKS_TYPE)))
    return (
        salted_join(
            rows, leaks_by_text, "text_key", "left", hot_keys, salt_by=["text_key"]
        )
        .select(F.col("row").withField("leaks", leaks).alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a benchmark item, leaving the rest unchanged."""
    rows = documents.select("text", F.struct("*").alias("row"))
    return (
        find_leaks(rows, benchmark, config).filter(F.size("leaks") == 0).select("row.*")
    )
