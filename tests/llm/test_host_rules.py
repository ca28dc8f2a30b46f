"""Test text metrics against a pure Python reference, and host filtering on synthetic sites."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import row_multiset, collect_rows
from tillbook.llm import queries
from tillbook.llm.host_rules import (
    TEXT_METRICS,
    BetaPrior,
    apply_host_rules,
    extract_host,
    add_text_metrics,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("abé#  \n\n\r", k=rng.randrange(40))) for _ in range(500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a a",
        "x y",
        "z x y",
        "z",
        prose(0, 50_000) * 2,
    ]
    metrics_df = add_text_metrics(documents(spark, texts, clashing=True))
    assert collect_rows(metrics_df.select(*TEXT_METRICS)) == list(map(measured, texts))


def test_text_metrics_are_zero_for_all_null_input(spark):
    assert collect_rows(
        add_text_metrics(documents(spark, [None])).select(*TEXT_METRICS)
    ) == [(0,) * 5]


def test_extract_host_normalizes_sources_to_domains(spark):
    expected_hosts = {
        "https://WWW.Example.org:8080/a?b=c@d": "example.org",
        "http://user@m.news.example.org": "news.example.org",
        "m.test/page": "m.test",
        "src7": "src7",
        " ": None,
        None: None,
    }
    sources_df = documents(spark, list(expected_hosts))
    assert (
        dict(collect_rows(sources_df.select("text", extract_host(F.col("text")))))
        == expected_hosts
    )


def test_recovers_beta_prior_from_noisy_rates():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 50, 20_000)
    rates = rng.binomial(sizes, rng.beta(2, 8, len(sizes))) / sizes
    prior = BetaPrior.from_moments(rates.mean(), rates.var(ddof=1), (1 / sizes).mean())
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.usefixtures("as_if_large")
def test_rejects_all_pages_of_low_quality_host_unless_sample_is_small(spark):
    page_counts = [
        ("big.test", 400, 40),
        ("spam.test", 10, 90),
        ("tiny.test", 1, 2),
        (None, 1, 30),
    ]
    page_counts += [(f"site{i}.test", 18, 2) for i in range(40)]
    rows = [
        (
            prose(0, 60) if page < num_good else "too short",
            host and f"https://www.{host}/{page}",
        )
        for host, num_good, num_bad in page_counts
        for page in range(num_good + num_bad)
    ]
    texts, sources = zip(*rows)
    results = apply_host_rules(documents(spark, texts, sources=sources)).collect()
    kept_by_host = Counter(row.host for row in results if row.kept)
    assert len(results) == len(rows)
    assert [kept_by_host[host] for host, _, _ in page_counts[:4]] == [400, 0, 1, 1]
    failure_rates = {row.host: row.host_failure_rate for row in results}
    assert (
        0.1 < failure_rates["tiny.test"] < 0.5 < 0.8 < failure_rates["spam.test"] < 0.9
    )


def test_handles_edge_cases_and_empty_input(spark):
    texts = [None, "", prose(0, 49), prose(0, 50), prose(0, 50)]
    docs = documents(spark, texts, [None, None, 1, 2, 2], clashing=True)
    assert row_multiset(
        apply_host_rules(docs).select("doc_id", "base_failed", "kept")
    ) == {
        (None, True, False): 2,
        (1, True, False): 1,
        (2, False, True): 2,
    }
    assert not row_multiset(apply_host_rules(documents(spark, [])).select("kept"))


def test_host_quality_rules_on_medium_dataset(spark, medium_dir, supplied_texts):
    results = queries.host_quality_rules(spark, medium_dir).collect()
    expected = {doc_id: measured(text) for doc_id, text in supplied_texts.items()}
    assert {row.doc_id: row[1:6] for row in results} == expected
    for row in results:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept != row.base_failed
