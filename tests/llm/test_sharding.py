"""Test that shards are balanced, never split a group, and have contiguous slot numbers."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, as_bytes, documents
from tests.support import row_multiset, collect_rows
from tillbook.llm import queries
from tillbook.llm.sharding import (
    assign_shards,
    balance_groups,
    karmarkar_karp,
    add_size_and_group,
    write_shards,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_karmarkar_karp_matches_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(karmarkar_karp(sizes, [0, 0]), sizes)) == [14, 16]
    assert sorted(np.bincount(karmarkar_karp(sizes, [0, 0, 0]), sizes)) == [8, 11, 11]


def test_karmarkar_karp_balances_initial_loads():
    assert karmarkar_karp([5, 3], [10, 5, 7]) == [1, 2]


def test_karmarkar_karp_balances_better_than_greedy_assignment():
    sizes = random.Random(0).sample(range(10**6), 500)
    loads = [0] * 7
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(loads, loads[0] + size)
    assert (
        np.ptp(np.bincount(karmarkar_karp(sizes, [0] * 7), sizes)) < np.ptp(loads) / 10
    )


def test_balances_skewed_groups_across_multiple_pools(spark):
    size_expr = "CASE id WHEN 0 THEN 9000000 WHEN 1 THEN 700000 ELSE 20 + pmod(hash(id), 2000) END"
    groups_df = spark.range(4000).selectExpr(
        "id AS group", f"bigint({size_expr}) AS size"
    )
    assigned_df = balance_groups(groups_df, shards=5, pool_size=400)
    *other_loads, max_load = sorted(
        load for _, load in collect_rows(assigned_df.groupBy("shard").sum("size"))
    )
    assert max_load == 9_000_000 and np.ptp(other_loads) < 100


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_and_skewed_group(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["copied"] * 200,
        *map(str, range(300)),
        "long " * 100_000,
    ]
    ids = [None if i % 50 == 0 else i // 2 for i in range(len(texts))]
    rows = assign_shards(
        add_size_and_group(documents(spark, texts, ids, clashing=True)), 6
    ).collect()
    assert Counter((row.doc_id, row.text, row.position) for row in rows) == Counter(
        (doc_id, text, "theirs") for doc_id, text in zip(ids, texts)
    )
    assert len({(as_bytes(row.text), row.shard) for row in rows}) == len(
        set(map(as_bytes, texts))
    )
    assert_contiguous_slots(rows)


def test_empty_input_returns_no_rows(spark):
    assert not row_multiset(assign_shards(add_size_and_group(documents(spark, [])), 3))


def test_written_shards_are_in_slot_order(spark, tmp_path):
    texts = [f"text {i}" for i in range(100, 190)]
    write_shards(documents(spark, texts), str(tmp_path / "shards"), 3)
    shards = [
        pq.read_table(shard_dir) for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert [shard["slot"].to_pylist() for shard in shards] == [list(range(30))] * 3
    assert (
        sorted(text for shard in shards for text in shard["text"].to_pylist()) == texts
    )


def test_balanced_shards_query_on_sample_corpus(spark, medium_dir, supplied_texts):
    rows = queries.balanced_shards(spark, medium_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(as_bytes(text)) + 16, zlib.crc32(as_bytes(text)))
        for doc_id, text in supplied_texts.items()
    }
    loads = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(loads) == 40 and np.median(loads) - loads.min() < 100
    assert_contiguous_slots(rows)
