"""Test leak detection against exact edit distances, using deliberately perturbed items."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, as_bytes, as_texts, documents, prose
from tests.support import row_multiset
from tillbook.llm import queries
from tillbook.llm.cgk import Walk, split_into_blocks
from tillbook.llm.decontamination import BenchmarkIndex, drop_contaminated, find_leaks
from tillbook.llm.leak_matching import MatchConfig, substring_edit_distance, normalize

BENCHMARK_ITEMS = [
    normalize(prose(1000 + i, 15 + i).encode()).decode() for i in range(45)
]


def reference_edit_distance(item, text):
    prev_row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, start=1):
        curr_row = [i]
        for j, text_char in enumerate(text):
            curr_row.append(
                min(
                    prev_row[j] + (item_char != text_char),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return min(prev_row)


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos, (inserted, deleted) = rng.randrange(len(text)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        text = text[:pos] + rng.choice("aeioubdklmn") * inserted + text[pos + deleted :]
    return text


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        item, text = (
            bytes(rng.choices(b"abc", k=rng.randint(min_len, 80))) for min_len in (1, 0)
        )
        assert substring_edit_distance(item, text) == reference_edit_distance(
            item, text
        )


def test_window_pruning_has_no_false_negatives():
    rng, config = random.Random(0), MatchConfig()
    for item in BENCHMARK_ITEMS * 10:
        max_edits = len(item) // 10
        window = apply_random_edits(rng, item, rng.randint(0, 2 * max_edits)).encode()
        exact = substring_edit_distance(item.encode(), window)
        assert config.distance(item.encode(), window) == (
            exact if exact <= max_edits else None
        )


def test_cgk_walks_resynchronize_after_insertion():
    text = BENCHMARK_ITEMS[-1].encode()
    rng = np.random.default_rng(0)
    blocks, _ = split_into_blocks(
        [text[:256], b"x" + text[:255], text[::-1][:256]], 256
    )
    embeddings = [Walk.draw(rng, 256, 64).embed(blocks) for _ in range(30)]
    shifted_dist, unrelated_dist = np.median(
        [(emb[:, 1:] != emb[:, :1]).mean(0) for emb in embeddings], axis=0
    )
    assert (
        shifted_dist < 0.05 < 0.7 < unrelated_dist
        and (blocks[0] != blocks[1]).mean() > 0.7
    )


def test_meets_target_recall_at_max_edit_distance():
    rng, config = random.Random(0), MatchConfig()
    index = BenchmarkIndex(list(enumerate(map(str.encode, BENCHMARK_ITEMS))), config)
    injected_ids = [i % len(BENCHMARK_ITEMS) for i in range(900)]
    texts = [
        prose(seed, 20)
        + apply_random_edits(
            rng, BENCHMARK_ITEMS[item_id], len(BENCHMARK_ITEMS[item_id]) // 10
        )
        + prose(-seed, 5)
        for seed, item_id in enumerate(injected_ids)
    ]
    matched_ids = [
        [leak["item_id"] for leak in leaks]
        for leaks in index.leaks(as_texts(texts)).tolist()
    ]
    assert all(
        ids in ([], [item_id]) for ids, item_id in zip(matched_ids, injected_ids)
    )
    assert np.mean(list(map(bool, matched_ids))) >= config.target_recall - 0.01


@pytest.mark.parametrize("index_bytes", [10**6, 150])
def test_broadcast_and_join_handle_edge_cases(spark, index_bytes):
    first, second = BENCHMARK_ITEMS[:2]
    max_edits = len(first) // 10
    benchmark_df = benchmark(spark, [first, second, second, None, " ?! ", "Qx7"])
    expected_leaks = {
        first: [(0, 0)],
        prose(0, 40_000) + first.upper().replace(" ", "!!\n"): [(0, 0)],
        f"{second} and {first}": [(0, 0), (1, 0), (2, 0)],
        first[:-max_edits]: [(0, max_edits)],
        "about qx7": [(5, 0)],
    }
    clean_texts = [*EDGE_CASE_TEXTS, first[: -max_edits - 2], first[:50], first[50:]]
    texts = [*expected_leaks, first, *clean_texts]
    docs = documents(spark, texts, [None] * len(texts), clashing=True)
    results = find_leaks(
        docs, benchmark_df.union(benchmark_df), index_bytes=index_bytes
    ).collect()
    assert len(results) == len(texts) and {row.text_key for row in results} == {
        "theirs"
    }
    assert all(
        list(map(tuple, row.leaks)) == expected_leaks.get(row.text, [])
        for row in results
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_matches_broadcast_with_many_duplicates(spark):
    rng = random.Random(0)
    config = MatchConfig(calibration_items=10)
    prefix = "answer the following question in one word "
    items = [prefix + item for item in BENCHMARK_ITEMS]
    perturbed = [
        prose(n, 90) + apply_random_edits(rng, item, len(item) // 12)
        for n, item in enumerate(items)
    ]
    texts = [*perturbed, " ".join(items), prefix + prose(0), *[perturbed[0], None] * 40]
    docs = documents(spark, texts)
    benchmark_df = benchmark(spark, items)
    broadcast_leaks, join_leaks = (
        dict(
            find_leaks(docs, benchmark_df, config, index_bytes)
            .select("doc_id", "leaks")
            .collect()
        )
        for index_bytes in (10**6, 0)
    )
    assert join_leaks == broadcast_leaks
    matched_ids = [
        [leak.item_id for leak in join_leaks[doc_id]] for doc_id in range(len(texts))
    ]
    item_ids = list(range(len(items)))
    assert matched_ids == [
        *[[item_id] for item_id in item_ids],
        item_ids,
        [],
        *[[0], []] * 40,
    ]


def test_matches_very_long_and_periodic_items():
    long_item = prose(0, 30_000)
    index = BenchmarkIndex(
        [(0, long_item.encode()), (None, b"ha " * 40)], MatchConfig()
    )
    leaks = index.leaks(
        as_texts([f"so {long_item}", long_item[:5000], "ha " * 50_000])
    ).tolist()
    assert leaks == [
        [{"item_id": 0, "distance": 0}],
        [],
        [{"item_id": None, "distance": 0}],
    ]


def test_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs = documents(spark, [prose(0), BENCHMARK_ITEMS[0], None], clashing=True)
    assert row_multiset(
        drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    ) == row_multiset(docs.filter("doc_id != 1"))
    assert row_multiset(drop_contaminated(docs, benchmark(spark, []))) == row_multiset(
        docs
    )
    assert not row_multiset(
        drop_contaminated(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS))
    )
    assert not row_multiset(
        find_leaks(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS[:1]), index_bytes=0
        )
    )


def test_benchmark_leaks_on_medium_dataset(spark, medium_dir, supplied_texts):
    items = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    items = [normalize(as_bytes(item)) for item in items]
    results = queries.benchmark_leaks(spark, medium_dir).collect()
    assert len(results) == len(supplied_texts) and any(
        row.contaminated for row in results
    )
    for row in results:
        text = normalize(as_bytes(supplied_texts[row.doc_id]))
        assert row.contaminated == any(item in text for item in items)
