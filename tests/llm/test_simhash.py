"""Test SimHash against a reference implementation, and links against an all-pairs comparison."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import row_multiset, collect_rows
from tillbook.llm import pigeonhole, queries
from tillbook.llm.simhash import drop_near_duplicates, near_duplicate_components


def simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(adjacency):
    """Return the smallest node ID in each node's component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    adjacency = adjacency | np.eye(len(adjacency), dtype=bool)
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(labels)).min(1), labels
    ):
        labels = new_labels
    return labels.tolist()


def hamming_adjacency_matrix(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 6, 40)).cumsum(axis=1)
    valid_allocations = [
        alloc for alloc in product(range(6), repeat=3) if sum(alloc) == 5
    ]
    for part_costs, thresholds in zip(
        costs.transpose(2, 0, 1), pigeonhole.allocate_thresholds(costs).T
    ):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda alloc: part_costs[range(3), alloc].sum()
        )


def test_correlated_bits_are_grouped_into_same_part():
    signs = np.random.default_rng(0).choice([-1, 1], (2000, 64))
    signs[:1000, ::4] = signs[:1000, :1]
    parts = pigeonhole.group_correlated_bits(signs.T @ signs, [16] * 4)
    assert sorted(parts[0]) == list(range(0, 64, 4)) and sorted(sum(parts, ())) == list(
        range(64)
    )


def test_part_width_increases_with_corpus_size():
    assert [
        len(pigeonhole.choose_part_widths(10**power, 4)) for power in (4, 7, 11)
    ] == [5, 3, 2]


def test_search_plan_skips_skewed_part(spark):
    skewed_df = spark.range(3000).selectExpr(
        "shiftleft(xxhash64(id), 12) AS fingerprint"
    )
    plan = pigeonhole.SearchPlan.fit(skewed_df, 4)
    thresholds = plan.thresholds(
        skewed_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    )
    assert sorted(plan.parts[0]) == list(range(12))
    assert (thresholds[0] == -1).all() and (thresholds.max(axis=0) == 1).all()


@pytest.mark.parametrize(("probe_cost", "links_per_task"), [(20, 10**6), (0.01, 200)])
@pytest.mark.usefixtures("as_if_large")
def test_linked_components_match_brute_force(
    spark, monkeypatch, probe_cost, links_per_task
):
    monkeypatch.setattr(pigeonhole, "PROBE_COST", probe_cost)
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(300)]
    values += [values[0] ^ rng.getrandbits(18) << 20 for _ in range(500)]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(3, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = sorted(set(values))
    signed_values = np.array(values, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": signed_values})
    ).coalesce(2)
    links_df = pigeonhole.hamming_links(fingerprints_df, 4, tile_rows=512)
    labels = dict(collect_rows(pigeonhole.linked_components(links_df, links_per_task)))
    labels = np.array([labels.get(value, value) for value in signed_values.tolist()])
    assert reference_components(labels[:, None] == labels) == reference_components(
        hamming_adjacency_matrix(values, 4)
    )


def test_edge_case_fingerprints_and_components_match_reference(spark):
    long_text = prose(0, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        long_text + " more",
        prose(1),
        prose(1).upper(),
    ]
    rows = near_duplicate_components(documents(spark, texts, clashing=True)).collect()
    fingerprints = list(map(simhash, texts))
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == list(
        zip(
            range(len(texts)),
            fingerprints,
            reference_components(hamming_adjacency_matrix(fingerprints, 4)),
        )
    )


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(
    spark, capsys, as_if_large
):
    texts = [prose(0), prose(0), prose(0), prose(1), prose(2), prose(2), None, ""]
    df = documents(spark, texts, [5, 5, None, 5, None, None, 9, 8], clashing=True)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [(5, prose(0)), (5, prose(1)), (None, prose(2)), (8, "")]
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == dict.fromkeys(
        expected, 1
    )
    deduplicated_df.select("*").explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_empty_input_returns_no_rows(spark):
    assert not row_multiset(near_duplicate_components(documents(spark, [])))


def test_simhash_components_query_matches_reference(spark, medium_dir, supplied_texts):
    ids = sorted(supplied_texts)
    fingerprints = [simhash(supplied_texts[doc_id]) for doc_id in ids]
    labels = reference_components(hamming_adjacency_matrix(fingerprints, 4))
    assert sorted(collect_rows(queries.simhash_components(spark, medium_dir))) == [
        (doc_id, f"{fingerprint:016x}", ids[label])
        for doc_id, fingerprint, label in zip(ids, fingerprints, labels)
    ]
