"""Score document quality with a conditional random field (CRF) that labels lines good or bad."""

import logging
import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.chain_crf import ChainCrf
from tillbook.llm.texts import (
    Texts,
    dense_ids,
    is_space,
    lengths_to_run_ids,
    pair_ids,
    duplicate_mask,
)
from tillbook.llm.workers import map_text_batches
from tillbook.sources.scratch import materialize

log = logging.getLogger(__name__)

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
LINE_FEATURES = (
    "length",
    *_CHARACTER_CLASSES,
    "word_length",
    "short_words",
    "repeated_words",
    "stutters",
    "starts_with_capital",
    "ends_sentence",
    "repeats_a_line",
)


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


@dataclass(frozen=True)
class Lines:
    """Non-blank lines, each with its source text index and a row of ``LINE_FEATURES``."""

    owners: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Lines":
        """Extract features for each non-blank line. Most are fractions of its bytes or words."""
        lines, text_indices = texts.lines()
        words = lines.words()
        word_counts = np.bincount(words.owners, minlength=len(lines))
        has_words = word_counts > 0
        lengths = lines.lengths[has_words]

        def mean_per_line(values: np.ndarray) -> np.ndarray:
            return (
                np.bincount(words.owners, values, len(lines))[has_words]
                / word_counts[has_words]
            )

        line_word_ids = pair_ids(words.owners, words.ids)
        non_space = lines.keep(~is_space(lines.data))
        columns = [
            lengths,
            *[
                lines.count(_character_mask(lines.data, characters))[has_words]
                / lengths
                for characters in _CHARACTER_CLASSES.values()
            ],
            np.log(mean_per_line(words.lengths)) / 3,
            mean_per_line(words.lengths <= 3),
            mean_per_line(duplicate_mask(line_word_ids)),
            mean_per_line(np.diff(line_word_ids, prepend=-1) == 0),
            _character_mask(
                non_space.data[non_space.offsets[:-1][has_words]],
                string.ascii_uppercase,
            ),
            _character_mask(
                non_space.data[non_space.offsets[1:][has_words] - 1], ".!?\"'"
            ),
            duplicate_mask(pair_ids(text_indices, dense_ids(lines.to_arrow())))[
                has_words
            ],
        ]
        return cls(text_indices[has_words], np.column_stack(columns))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each line in bytes."""
        return self.features[:, 0]

    @property
    def is_first(self) -> np.ndarray:
        """A boolean mask marking the first line of each text."""
        return np.diff(self.owners, prepend=-1) != 0

    def alone(self) -> np.ndarray:
        """Return per-line model inputs. Ratios appear twice, once scaled down for short lines."""
        scale = np.minimum(np.log(self.lengths) / np.log(1000), 1)[:, None]
        ratios = self.features[:, 1:]
        return np.hstack([np.ones_like(scale), scale, ratios, ratios * scale])

    def with_neighbours(self) -> np.ndarray:
        """Concatenate current, previous and next line inputs, zero-padded at text boundaries."""
        current = self.alone()
        is_first = self.is_first[:, None]
        previous = np.roll(current, 1, 0) * ~is_first
        following = np.roll(current * ~is_first, -1, 0)
        return np.hstack([current, previous, following])


@dataclass(frozen=True)
class QualityModel:
    """Scores a text by the expected fraction of its bytes that are in good lines."""

    field: ChainCrf

    @classmethod
    def fit(cls, lines: Lines, document_labels: np.ndarray) -> "QualityModel":
        """Fit the CRF on lines that inherit their document's label.

        Inherited labels never change within a text, so every fourth text is concatenated with the
        previous one to give the CRF examples of transitions between good and bad lines.
        """
        concatenated = Lines(lines.owners - (lines.owners % 4 == 3), lines.features)
        labels = document_labels[lines.owners]
        return cls(
            ChainCrf.fit(concatenated.with_neighbours(), labels, concatenated.is_first)
        )

    @property
    def is_trained(self) -> bool:
        """Whether the model was fitted on at least one labelled line."""
        return bool(self.field.weights.any())

    def line_marginals(self, lines: Lines) -> np.ndarray:
        """Return the probability that each line is good, given all lines of its text."""
        return self.field.marginals(lines.with_neighbours(), lines.is_first)

    def judge(self, texts: Texts) -> pa.Array:
        """Return each text's ``score`` and the ``line_scores`` of its non-blank lines."""
        lines = Lines.of(texts)
        marginals = self.line_marginals(lines)
        good_bytes = np.bincount(lines.owners, marginals * lines.lengths, len(texts))
        total_bytes = np.bincount(lines.owners, lines.lengths, len(texts))
        scores = np.clip(good_bytes / np.maximum(total_bytes, 1), 0, 1)
        offsets = np.searchsorted(lines.owners, np.arange(len(texts) + 1))
        line_scores = pa.ListArray.from_arrays(offsets, marginals.astype(np.float32))
        return pa.StructArray.from_arrays(
            [scores, line_scores], ["score", "line_scores"]
        )

    def column(self, spark: SparkSession) -> Column:
        """Return a struct column that applies ``judge`` to the ``text`` column."""
        return map_text_batches(
            spark, self.judge, "score double, line_scores array<float>", 1 << 18
        )


def _extract_line_features(texts: Texts) -> pa.Array:
    lines = Lines.of(texts)
    offsets = np.searchsorted(lines.owners, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets * len(LINE_FEATURES), lines.features.ravel()
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 60_000,
) -> QualityModel:
    """Fit on a sample of documents with a ``quality`` label of 0 or 1, using only text features.

    The sample is the first ``max_documents`` ordered by id hash, capped at ``max_lines`` in total.
    These limits bound the broadcast and the data collected to the driver. Null and conflicting
    labels are ignored, and duplicate ids count once. With no labels, every line scores 0.5.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    features = map_text_batches(
        documents.sparkSession, _extract_line_features, "array<double>"
    )
    features_df = materialize(
        documents.select("doc_id", "text")
        .join(F.broadcast(materialize(sampled_labels)), "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
    )
    # At most max_documents rows remain, so a single-partition window is safe.
    window = Window.partitionBy(F.lit(0)).orderBy(*sample_order)
    line_count = F.size("features") / len(LINE_FEATURES)
    sample = (
        features_df.filter(line_count.between(1, max_lines))
        .withColumn("lines_so_far", F.sum(line_count).over(window))
        .filter(F.col("lines_so_far") <= max_lines)
        .toArrow()
        .sort_by("lines_so_far")
    )
    feature_lists = sample["features"].combine_chunks()
    lines = Lines(
        lengths_to_run_ids(
            feature_lists.value_lengths().to_numpy() // len(LINE_FEATURES)
        ),
        feature_lists.flatten().to_numpy().reshape(-1, len(LINE_FEATURES)),
    )
    return QualityModel.fit(lines, sample["label"].to_numpy().astype(int))


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1 and ``line_scores``, without a shuffle.

    Blank lines are skipped. A null, empty or blank text has no good bytes and scores 0.
    """
    predictions = model.column(documents.sparkSession)
    return documents.withColumns(
        {name: predictions[name] for name in ("score", "line_scores")}
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter to rows whose text scores at least ``min_score``, leaving their columns unchanged.

    An untrained model has no basis for rejecting a text, so it drops only blank texts.
    """
    if not model.is_trained:
        log.warning(
            "no document has a usable quality label; only blank texts are dropped"
        )
        min_score = min(min_score, math.ulp(0))
    return documents.filter(model.column(documents.sparkSession)["score"] >= min_score)
