"""Test that packing preserves all tokens, respects capacity, and is optimal where verifiable."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import row_multiset
from tillbook.llm import queries
from tillbook.llm.bin_completion import best_fit_decreasing, complete_bins
from tillbook.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count using a bitmask DP with state (bins used, last bin's load)."""
    dp = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        prev_states = [
            (dp[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        dp.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for (bins, load), size in prev_states
            )
        )
    return dp[-1][0] if sizes else 0


def assert_contiguous_offsets(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


def test_bin_completion_is_optimal_and_can_beat_best_fit():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        capacity = rng.choice([1, 2, 9, 30, 100, 100])
        low, high = rng.choice([(1, capacity), (capacity // 5 + 1, capacity // 2 + 1)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 10))]
        bins = complete_bins(sizes, capacity, max_steps=10**6)
        assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        assert all(sum(bin_items) <= capacity for bin_items in bins)
        assert len(bins) == optimal_bin_count(sizes, capacity)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert num_improved >= 3


def test_bin_completion_falls_back_to_best_fit_with_zero_steps():
    sizes = [44, 44, 32, 32, 24, 24]
    assert complete_bins(sizes, 100, max_steps=0) == best_fit_decreasing(sizes, 100)
    assert (
        len(best_fit_decreasing(sizes, 100)),
        len(complete_bins(sizes, 100, max_steps=100)),
    ) == (3, 2)


def test_sequences_preserve_tokens_of_edge_case_rows(spark, byte_bpe):
    texts = [*EDGE_CASE_TEXTS, "a" + " a" * 62, "a" + " a" * 63, prose(0, 5000)]
    ids = [None, 1, 1, 3, 3, *range(5, len(texts))]
    pieces_df = tokenize_and_split(
        documents(spark, texts, ids, clashing=True), byte_bpe, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, pool_size=100).cache()
    assert_contiguous_offsets(packed_df.collect(), 64)

    expected = Counter()
    tokenizer = Tokenizer.from_file(byte_bpe)
    for doc_id, text in zip(ids, texts):
        tokens = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        expected.update(
            (doc_id, tokens[:end][-64:]) for end in range(len(tokens), 0, -64)
        )
    actual = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        actual.update(zip(sequence.doc_ids, map(tuple, parts)))
    assert actual == expected


@pytest.mark.usefixtures("as_if_large")
def test_identical_rows_are_distributed_across_pools(spark):
    pieces_df = spark.range(600).selectExpr(
        "7L AS doc_id", "0 AS piece", "5L AS length"
    )
    packed_rows = pack_pieces(pieces_df, capacity=10, pool_size=100).collect()
    assert len({piece.sequence_id >> 32 for piece in packed_rows}) == 6
    assert 300 <= assert_contiguous_offsets(packed_rows, 10) <= 303


def test_packing_is_independent_of_input_partitioning(spark, capsys):
    pieces_df = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 37 AS length"
    )
    first_df, second_df = (
        pack_pieces(pieces_df.repartition(n), 50, pool_size=100) for n in (1, 5)
    )
    first_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert row_multiset(first_df) == row_multiset(second_df)


def test_full_length_pieces_get_own_sequences_and_bypass_pools(spark):
    length_expr = "if(id % 10 = 0, 5L, 10L) AS length"
    pieces_df = spark.range(1000).selectExpr(
        "id % 7 AS doc_id", "0 AS piece", length_expr
    )
    assert (
        assert_contiguous_offsets(
            pack_pieces(pieces_df, capacity=10, pool_size=100).collect(), 10
        )
        == 950
    )


def test_empty_input_returns_no_pieces(spark, byte_bpe):
    assert not row_multiset(
        pack_pieces(tokenize_and_split(documents(spark, []), byte_bpe))
    )


def test_packed_sequences_on_medium_dataset(
    spark, medium_dir, supplied_texts, byte_bpe
):
    pieces = queries.packed_sequences(spark, medium_dir).collect()
    encodings = Tokenizer.from_file(byte_bpe).encode_batch(
        list(supplied_texts.values())
    )
    tokens = {
        doc_id: np.array([*e.ids, 2], "<u4")
        for doc_id, e in zip(supplied_texts, encodings)
    }
    for piece in pieces:
        assert (
            zlib.crc32(tokens[piece.doc_id][piece.start :][: piece.length])
            == piece.ids_crc32
        )
    total_tokens = sum(map(len, tokens.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert assert_contiguous_offsets(pieces, 1024) <= 1.01 * total_tokens / 1024
