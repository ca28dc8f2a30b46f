"""Test token counting and cached encoding against the ``tokenizers`` library."""

import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, as_bytes, as_texts, documents, prose
from tests.support import row_multiset, collect_rows
from tillbook.llm import queries, tokenizing
from tillbook.llm.token_counts import TokenCounter, count_merges, count_tokens
from tillbook.llm.tokenizing import Encoder

FRAGMENTS = [*"ab S'.!|<1 \n\t  ́éж", "'s", "  ", "<|endoftext|>", "the"]
EDGE_CASE_TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encoded(encoder, texts):
    ids, offsets = encoder.encode(as_texts(texts))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def test_merges_lowest_rank_first_with_leftmost_tie_break():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


@pytest.mark.parametrize("name", ["byte_bpe", "word_bpe"])
def test_counts_and_token_ids_match_reference_tokenizer(request, name):
    spec_json = Path(request.getfixturevalue(name)).read_text()
    tokenizer = Tokenizer.from_str(spec_json)
    counter = TokenCounter(spec_json)
    encoder = Encoder(spec_json)

    @given(EDGE_CASE_TEXT_LISTS)
    @settings(max_examples=200, deadline=None, database=None)
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoded(encoder, texts) == expected
        assert counter.count(as_texts(texts)).tolist() == list(map(len, expected))

    assert_matches_tokenizer()


def test_full_cache_does_not_affect_encoding(byte_bpe, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 5000)
    encoder = Encoder(Path(byte_bpe).read_text())
    texts = [prose(seed % 3) for seed in range(6)]
    assert [encoded(encoder, [text])[0] for text in texts] == reference_token_ids(
        byte_bpe, texts
    )


def test_encodes_whole_text_when_tokens_may_span_words(byte_bpe):
    spec = json.loads(Path(byte_bpe).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    spec_json = json.dumps(spec)
    text = "one,two\nthree"
    assert encoded(Encoder(spec_json), [text]) == [
        Tokenizer.from_str(spec_json).encode(text).ids
    ]


def test_counts_tokens_for_edge_case_rows(spark, word_bpe):
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000)]
    ids = [None, None, *[7] * (len(texts) - 2)]
    counts_df = count_tokens(
        documents(spark, texts, ids, clashing=True), word_bpe, limit=2
    )
    expected_counts = map(len, reference_token_ids(word_bpe, texts))
    assert collect_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit", "row")
    ) == [
        (doc_id, len(as_bytes(text)), count, count > 2, "theirs")
        for doc_id, text, count in zip(ids, texts, expected_counts)
    ]
    assert not row_multiset(count_tokens(documents(spark, []), word_bpe))


def test_rejects_unsupported_bpe_option(spark, word_bpe, tmp_path):
    spec = json.loads(Path(word_bpe).read_text())
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        count_tokens(documents(spark, []), str(tmp_path / "other.json"))


def test_token_counts_query_matches_reference(
    spark, medium_dir, supplied_texts, word_bpe
):
    counts = dict(
        collect_rows(
            queries.token_counts(spark, medium_dir).select("doc_id", "n_tokens")
        )
    )
    expected = map(len, reference_token_ids(word_bpe, supplied_texts.values()))
    assert counts == dict(zip(supplied_texts, expected))
