"""Test the CRF against brute-force enumeration, and the classifier on held-out labels."""

from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, as_texts, documents, prose
from tests.support import row_multiset
from tillbook.llm import queries
from tillbook.llm.chain_crf import ChainCrf
from tillbook.llm.quality_classifier import (
    Lines,
    QualityModel,
    drop_low_quality,
    score_documents,
    train_quality_model,
)


def junk(seed, num_words=120):
    """Generate low-quality text by uppercasing prose and adding excessive punctuation."""
    return prose(seed, num_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model():
    labels = np.random.default_rng(0).integers(2, size=200)
    texts = [(prose if label else junk)(seed) for seed, label in enumerate(labels)]
    return QualityModel.fit(Lines.of(as_texts(texts)), labels)


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    sequences = [rng.normal(size=(length, 3)) for length in (1, 6, 2, 1, 7)]
    expected, log_partition = [], 0.0
    for features in sequences:
        labellings = np.array(list(product((0, 1), repeat=len(features))))
        transition_scores = [
            sum(crf.transitions[pair] for pair in pairwise(labels))
            for labels in labellings
        ]
        weights = np.exp(labellings @ features @ crf.weights + transition_scores)
        expected += list(weights @ labellings / weights.sum())
        log_partition += np.log(weights.sum())
    is_first = np.concatenate([np.arange(len(features)) == 0 for features in sequences])
    assert crf.marginals(np.vstack(sequences), is_first) == pytest.approx(expected)
    assert crf.pair_marginals(np.vstack(sequences), is_first)[1] == pytest.approx(
        log_partition
    )


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random(4000) < 0.05) % 2
    features = (labels - 0.5 + rng.normal(size=4000))[:, None]
    is_first = np.arange(4000) % 100 == 0
    crf = ChainCrf.fit(features[:2000], labels[:2000], is_first[:2000])
    is_correct = (crf.marginals(features, is_first) > 0.5) == labels
    assert is_correct[2000:].mean() > ((features[:, 0] > 0) == labels).mean() + 0.1


def test_line_scores_are_length_weighted_and_context_dependent(model):
    good, bad = prose(900, 900), junk(901, 250)
    texts = [f"{good}\n{bad}", f"{good}\nKa\n{good[:999]}", f"{bad}\nKa\n{bad[:999]}"]
    mixed, good_context, bad_context = model.judge(as_texts(texts)).to_pylist()
    assert mixed["score"] == pytest.approx(len(good) / len(texts[0]), abs=0.03)
    assert good_context["line_scores"][good.count("\n") + 1] > 0.5
    assert bad_context["line_scores"][bad.count("\n") + 1] < 0.5


def test_scores_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(0, 60_000), junk(0, 60_000)]
    docs = documents(spark, texts, [None] * len(texts), clashing=True)
    scores = [
        row.score for row in score_documents(docs, model).select("score").collect()
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[3] == pytest.approx(scores[4]) and scores[-2] > 0.9 > 0.1 > scores[-1]
    filtered_df = drop_low_quality(docs, model, 0.7)
    assert row_multiset(filtered_df.select("score")) == {
        ("theirs",): sum(score >= 0.7 for score in scores)
    }
    assert score_documents(documents(spark, [None]), model).first().score == 0


def test_invalid_labels_are_ignored_and_score_defaults_to_half(spark):
    docs = documents(spark, [prose(0), junk(1), None])
    invalid_labels = [(0, None), (1, 0), (1, 1), (2, 1), (None, 1), (99, 0)]
    model = train_quality_model(
        docs, spark.createDataFrame(invalid_labels, "doc_id long, quality int")
    )
    assert [row.score for row in score_documents(docs, model).collect()] == [
        0.5,
        0.5,
        0,
    ]
    assert not score_documents(docs.limit(0), model).collect()


def test_model_trained_without_labels_drops_only_blank_texts(spark):
    docs = documents(spark, [prose(0), junk(1), None, " "])
    model = train_quality_model(
        docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert row_multiset(drop_low_quality(docs, model, 0.7)) == row_multiset(
        docs.where("doc_id < 2")
    )


def test_predicts_held_out_labels_without_leakage(spark, large_dir):
    scored = queries.quality_scores(spark, large_dir).toPandas()
    labelled = scored.merge(pq.read_table(f"{large_dir}/labels.parquet").to_pandas())
    held_out = labelled[labelled.held_out]
    recalls = (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    assert len(held_out) > 900 and recalls.min() >= 0.98
    train_labels_df = queries.training_labels(spark, large_dir)
    assert train_labels_df.where(
        F.col("doc_id").isin(held_out.doc_id.tolist())
    ).isEmpty()
