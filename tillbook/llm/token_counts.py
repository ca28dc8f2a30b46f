"""Count byte-pair encoding (BPE) tokens without building the token sequences."""

import heapq
import json
import re
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.texts import Texts, lengths_to_offsets
from tillbook.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    ChunkCache,
    TokenizerFile,
    in_this_worker,
)
from tillbook.llm.workers import map_text_batches, to_utf8_bytes

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("lstrip", "rstrip", "single_word", "normalized")


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to a word of n symbols, in O(n log n) time.

    Symbols form a doubly linked list, and a heap orders adjacent pairs by rank, then position.
    Entries made stale by a merge are detected when popped, by rechecking the pair's rank.
    """
    # The trailing sentinel acts as the neighbour of both the first and the last symbol.
    nodes = [*symbols, None]
    next_idx = list(range(1, len(nodes) + 1))
    prev_idx = list(range(-1, len(symbols)))
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapq.heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_idx[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        num_merges += 1
        nodes[left] = merged = nodes[left] + nodes[right]
        nodes[right] = None
        predecessor = prev_idx[left]
        successor = next_idx[right]
        next_idx[left], prev_idx[successor] = successor, left
        if (rank := get_rank((nodes[predecessor], merged))) is not None:
            heapq.heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, nodes[successor]))) is not None:
            heapq.heappush(heap, (rank, left))
    return num_merges


def _validate_plain_bpe(spec: dict) -> None:
    model = spec["model"]
    tokens = spec["added_tokens"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name for name in _UNSUPPORTED_TOKEN_OPTIONS if any(tok[name] for tok in tokens)
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"only plain BPE can be counted, not {model['type']} with {unsupported}"
        )


class TokenCounter:
    """Counts tokens with ``count_merges``; the library only normalizes and pre-tokenizes."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._vocabulary = frozenset(model["vocab"])
        self._word_end = model.get("end_of_word_suffix") or ""
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        tokenizer = Tokenizer.from_str(content)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._memo = ChunkCache(spec, self._count_chunks)

    def count(self, texts: Texts) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts, chunk_offsets = self._memo.apply(texts)
        return np.diff(lengths_to_offsets(counts.to_numpy())[chunk_offsets])

    def _count_chunks(self, chunks: list[str]) -> pa.Array:
        return pa.array(map(self._count_chunk, chunks), pa.int32())

    def _count_chunk(self, chunk: str) -> int:
        segments = self._specials.split(chunk)
        num_tokens = len(segments) - 1
        for text in segments:
            for word in self._words(text):
                symbols = [*word[:-1], word[-1] + self._word_end]
                symbols = list(filter(self._vocabulary.__contains__, symbols))
                num_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return num_tokens

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if not text:
            return []
        if self._splitter is None:
            return [text]
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row, without a shuffle.

    ``tokenizer`` is the path to a BPE file for the tokenizers library. Counts match the library's
    with ``add_special_tokens=False``: a word counts as its initial symbols minus its merges, and a
    special token in the text counts as one. Null and empty texts have zero tokens; long texts are
    not truncated.
    """
    spark = documents.sparkSession
    tokenizer_file = TokenizerFile.share(spark, tokenizer)
    _validate_plain_bpe(json.loads(tokenizer_file.content.value))

    def count_batch(texts: Texts) -> pa.Array:
        return pa.array(in_this_worker(TokenCounter, tokenizer_file).count(texts))

    with_counts = documents.withColumns(
        {
            "n_bytes": F.length(to_utf8_bytes()).cast("long"),
            "n_tokens": map_text_batches(
                spark, count_batch, "long", TOKENIZER_SLICE_BYTES
            ),
        }
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > limit)
