"""Test the BWT index against sorted suffixes, and repeat removal against brute-force counts."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, as_bytes, documents, prose
from tests.support import collect_rows
from tillbook.llm import queries
from tillbook.llm.collection_bwt import CollectionBwt
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.texts import Texts


def reference_remove_repeats(texts, length):
    """Yield each text's removed spans and remaining bytes by counting every sliding window."""
    texts = list(map(as_bytes, texts))
    counts = Counter(text[i : i + length] for text in texts for i in range(len(text)))
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = tuple((run.start(), len(run[0])) for run in re.finditer(b"x+", mask))
        yield spans, bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )


def assert_matches_reference(spark, texts, length, ids=None, **options):
    ids = range(len(texts)) if ids is None else ids
    actual = remove_repeats(
        documents(spark, texts, ids, clashing=True), length, **options
    ).collect()
    expected = [
        (doc_id, *result)
        for doc_id, result in zip(ids, reference_remove_repeats(texts, length))
    ]
    actual = [(row.doc_id, tuple(map(tuple, row.spans)), row.kept) for row in actual]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("alphabet", [b"a", b"abc", bytes(range(256))])
def test_bwt_index_matches_sorted_suffixes(tmp_path, alphabet):
    rng = random.Random(0)
    for _ in range(12):
        strings = [bytes(rng.choices(alphabet, k=rng.randrange(10))) for _ in range(5)]
        strings += [alphabet[i : i + 8] for i in range(0, len(alphabet), 8)]
        max_lcp, block_size = rng.choice([3, 300]), rng.choice([5, 16, 1000])
        columns = np.array([10 - len(string) for string in strings])
        texts = Texts.of(pa.array(strings))
        with CollectionBwt(
            texts, columns, max_lcp, tmp_path.as_uri(), block_size
        ) as index:
            num_inserted = sum(len(step.strings) for step in index.build())
            bwt, lcp = index.entries().T.tolist()
        suffixes, _, expected_bwt = zip(
            *sorted(
                (string[i:], string_id, alphabet.index(string[i - 1]) + 1 if i else 0)
                for string_id, string in enumerate(strings)
                for i in range(len(string) + 1)
            )
        )
        expected_lcp = [
            min(len(commonprefix(pair)), max_lcp)
            for pair in zip((b"", *suffixes), suffixes)
        ]
        assert (num_inserted, bwt, lcp) == (
            len(suffixes),
            list(expected_bwt),
            expected_lcp,
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("length", [1, 13])
def test_random_binary_alphabet_texts_match_reference(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(80)]
    assert_matches_reference(spark, [*texts, "c"], length, collection_size=300)


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    passage = prose(0)[:200]
    short_passage = prose(1)[:199]
    texts = [
        *EDGE_CASE_TEXTS,
        f"1{passage}2",
        f"3{passage}4",
        f"5{short_passage}6",
        f"7{short_passage}8",
        passage[:100],
        passage[100:],
        *[prose(2)] * 2,
        "é" + prose(3) + "è",
        "ũ" + prose(3) + "é",
        prose(4, 30_000) + prose(5) + prose(6, 9000) + prose(5),
    ]
    assert_matches_reference(
        spark, texts, 200, [None if i % 3 else i // 6 for i in range(len(texts))]
    )


def test_hash_collisions_do_not_merge_texts_with_null_ids(spark):
    texts_df = spark.range(400_000).selectExpr(
        "repeat('ab', id % 20) || md5(string(id)) AS text"
    )
    by_hash_df = texts_df.groupBy(F.hash(F.col("text").cast("binary"))).agg(
        F.collect_list("text")
    )
    texts = (
        by_hash_df.toDF("hash", "texts")
        .filter("size(texts) > 1")
        .select(F.explode("texts"))
    )
    texts = [text for (text,) in texts.collect()]
    assert texts
    assert_matches_reference(spark, texts, 8, [None] * len(texts))


@pytest.mark.usefixtures("as_if_large")
def test_frequent_passage_is_split_across_collections(spark):
    rng, passage = random.Random(0), prose(0, 20)
    affixes = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(400)]
    texts = [
        prefix + passage + suffix for prefix, suffix in zip(affixes[::2], affixes[1::2])
    ]
    assert_matches_reference(spark, texts, 40, collection_size=40)


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 200)


def test_repeated_passages_query_matches_reference(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = zip(
        table["doc_id"], table["text"], reference_remove_repeats(table["text"], 200)
    )
    assert sorted(collect_rows(queries.repeated_passages(spark, small_dir))) == sorted(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, text, (spans, remaining) in expected
        for size in [len(as_bytes(text))]
    )
