"""Host-level quality filtering: reject all pages from hosts with a high rule failure rate."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.texts import (
    Texts,
    Words,
    dense_ids,
    is_space,
    pair_ids,
    duplicate_mask,
)
from tillbook.llm.workers import map_text_batches
from tillbook.operators.skew import salted_join
from tillbook.sources.scratch import materialize

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))

# Rules are SQL predicates on the text metrics. Failing a base rule rejects the document. Evidence
# rules are too noisy for that, and only count toward the host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
EVIDENCE_RULES = {
    "symbol_heavy": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "repeated_lines": "25 * n_dup_lines > n_words",
}

# Bounds on the prior strength, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same text."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    word_keys = pair_ids(words.owners, words.ids)
    trigrams = pair_ids(
        pair_ids(word_keys[starts], words.ids[starts + 1]), words.ids[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(words.ids), bool)
    for offset in range(3):
        mask[repeated_starts + offset] = True
    return mask


def _compute_metrics(texts: Texts) -> pa.Array:
    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(texts))

    words, (lines, line_text_ids) = texts.words(), texts.lines()
    has_word = lines.count(is_space(lines.data)) < lines.lengths
    is_duplicate = duplicate_mask(pair_ids(line_text_ids, dense_ids(lines.to_arrow())))
    is_utf8_continuation = (texts.data & 0xC0) == 0x80
    metrics = [
        count_per_text(words.owners),
        texts.lengths - texts.count(is_space(texts.data) | is_utf8_continuation),
        texts.count(np.frombuffer(texts.data.tobytes().translate(_IS_SYMBOL), bool)),
        count_per_text(line_text_ids[has_word & is_duplicate]),
        count_per_text(words.owners[_repeated_trigram_mask(words)]),
    ]
    return pa.StructArray.from_arrays(metrics, TEXT_METRICS)


def add_text_metrics(documents: DataFrame) -> DataFrame:
    """Add the ``TEXT_METRICS`` columns for each full text. All are zero for null or empty text.

    Words are separated by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words in repeated trigrams.
    """
    schema = ", ".join(f"{name} long" for name in TEXT_METRICS)
    metrics = map_text_batches(
        documents.sparkSession, _compute_metrics, schema, slice_bytes=1 << 18
    )
    return documents.withColumns({name: metrics[name] for name in TEXT_METRICS})


def extract_host(origin: Column) -> Column:
    """Extract the lowercase host of a URL or hostname, minus ``www.`` or ``m.``; null if blank."""
    url_prefix = (
        r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:(?:www|m)\.(?=[^/?#]*\.))?"
    )
    return F.nullif(
        F.regexp_extract(F.lower(origin), url_prefix + r"([^/?#:\s]*)", 1), F.lit("")
    )


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, with a ``mean`` and a pseudo-count ``strength``."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, mean_inverse_size: float
    ) -> "BetaPrior":
        """Fit a beta-binomial to observed rates by the method of moments, weighting hosts equally.

        Variance in excess of sampling noise reflects true differences between hosts. The smaller
        this excess, the stronger the prior.
        """
        max_excess = mean * (1 - mean) * (1 - mean_inverse_size)
        excess = variance - mean * (1 - mean) * mean_inverse_size
        strength = (
            max_excess / excess - 1 if excess > 0 and max_excess > 0 else MAX_STRENGTH
        )
        return cls(mean, min(max(strength, MIN_STRENGTH), MAX_STRENGTH))

    def shrink(self, num_failures: Column, num_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (num_failures + self.mean * self.strength) / (
            num_documents + self.strength
        )


def evaluate_hosts(
    documents: DataFrame, rules: list[str], max_failure_rate: float
) -> DataFrame:
    """Aggregate the documents' ``failed_rules`` into one row per non-null ``host``.

    ``host_failure_rate`` is the smoothed fraction of the host's documents that fail any rule, and
    ``host_blocked`` is true if it exceeds ``max_failure_rate``. ``host_rule_rates`` gives the
    failure rate per rule, each smoothed with its own prior.
    """
    failed = [
        F.size("failed_rules") > 0,
        *[F.array_contains("failed_rules", n) for n in rules],
    ]
    hosts = materialize(
        documents.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.count_if, failed)).alias("failures"),
        )
    )
    size = F.col("size")
    counts = [F.col("failures")[index] for index in range(len(failed))]
    moments = hosts.select(
        [
            F.array(
                *map(
                    F.zeroifnull,
                    [F.avg(n / size), F.var_samp(n / size), F.avg(1 / size)],
                )
            )
            for n in counts
        ]
    ).first()
    overall_rate, *rule_rates = (
        BetaPrior.from_moments(*observed).shrink(count, size)
        for observed, count in zip(moments, counts)
    )
    return hosts.select(
        "host",
        size.alias("host_documents"),
        overall_rate.alias("host_failure_rate"),
        F.struct([rate.alias(name) for rate, name in zip(rule_rates, rules)]).alias(
            "host_rule_rates"
        ),
        (overall_rate > max_failure_rate).alias("host_blocked"),
    )


def apply_host_rules(
    documents: DataFrame,
    origin: str = "source",
    max_failure_rate: float = 0.5,
    base_rules: Mapping[str, str] = BASE_RULES,
    evidence_rules: Mapping[str, str] = EVIDENCE_RULES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, text metrics, failed rules and host results.

    ``origin`` names the column with the URL or site. A document is ``kept`` unless it fails a base
    rule (``base_failed``) or its host is blocked. Null or empty text counts as too short. Documents
    without an origin are exempt from host blocking, and a rate equal to the threshold passes.

    Texts are read once and never shuffled. Host counts are partially aggregated before the shuffle,
    and skewed hosts are salted when the results are joined back to the documents.
    """
    rules = {**base_rules, **evidence_rules}
    failed = F.array(
        *[F.when(F.expr(condition), name) for name, condition in rules.items()]
    )
    with_host = documents.select(
        "doc_id", "text", extract_host(F.col(origin)).alias("host")
    )
    doc_results = materialize(
        add_text_metrics(with_host)
        .drop("text")
        .withColumn("failed_rules", F.array_compact(failed))
    )
    host_results = evaluate_hosts(doc_results, list(rules), max_failure_rate)
    base_failed = F.exists("failed_rules", lambda name: name.isin(list(base_rules)))
    return (
        salted_join(doc_results, host_results, "host", "left")
        .fillna({"host_blocked": False})
        .select(
            "doc_id",
            *TEXT_METRICS,
            base_failed.alias("base_failed"),
            (~base_failed & ~F.col("host_blocked")).alias("kept"),
            "failed_rules",
            *host_results.columns,
        )
    )
