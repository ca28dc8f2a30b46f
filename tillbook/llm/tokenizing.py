"""Cached tokenization whose cost scales with a corpus's vocabulary rather than its length.

Texts are split into chunks at boundaries that no token can span. Each worker tokenizes a distinct
chunk once and serves later occurrences from its cache.
"""

import hashlib
import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillbook.llm.texts import Texts, is_space, lengths_to_offsets

# Larger slices contain more duplicate chunks, which reduces the number of cache lookups.
TOKENIZER_SLICE_BYTES = 8 << 20
MEMO_BYTES = 64 << 20
CHUNKS_PER_CALL = 2048

# Normalizer and pre-tokenizer steps that never look across a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    *_WORD_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer's JSON file, broadcast to the executors."""

    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def share(cls, spark: SparkSession, path: str) -> "TokenizerFile":
        """Read the file on the driver and broadcast it, so executors need no local copy."""
        content = Path(path).read_text(encoding="utf-8")
        digest = hashlib.sha256(content.encode()).hexdigest()
        return cls(digest, spark.sparkContext.broadcast(content))


@lru_cache(maxsize=1)
def in_this_worker[T](
    kind: Callable[..., T], tokenizer_file: TokenizerFile, *options
) -> T:
    """Return this worker's instance of a tokenizer class, reusing its chunk cache across tasks."""
    return kind(tokenizer_file.content.value, *options)


def _steps(step: dict | None) -> list[dict]:
    if step and step["type"] == "Sequence":
        children = step.get("normalizers") or step.get("pretokenizers") or []
        return [leaf for child in children for leaf in _steps(child)]
    return [step] if step else []


def _splits_into_words(spec: dict) -> bool:
    def matches_any(step: dict, templates: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == template[key] for key in template)
            for template in templates
        )

    splitters = _steps(spec["pre_tokenizer"])
    context_flags = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        any(matches_any(step, _WORD_SPLITTERS) for step in splitters[:1])
        and all(
            matches_any(step, _LOCAL_STEPS)
            for step in _steps(spec["normalizer"]) + splitters
        )
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in context_flags
        )
    )


def _chunk_start_mask(spec: dict) -> bytes:
    """Flag the byte values that may start a chunk. Unrecognized tokenizers get unsplit texts."""
    added_token_suffixes = "".join(
        token["content"][1:] for token in spec["added_tokens"]
    )
    start_chars = set(string.whitespace + string.punctuation) - set(
        added_token_suffixes
    )
    is_splittable = _splits_into_words(spec)
    return bytes(is_splittable and chr(byte) in start_chars for byte in range(256))


class ChunkCache:
    """Applies an expensive function to text chunks, caching up to ``MEMO_BYTES``."""

    def __init__(self, spec: dict, compute: Callable[[list[str]], pa.Array]):
        self._openers = _chunk_start_mask(spec)
        self._compute = compute
        self._chunks = pa.array([], pa.large_binary())
        self._results = compute([])

    def apply(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Return the per-chunk results and each text's offsets into them."""
        chunks, chunk_offsets = texts.cut_before(self._cuts(texts.data))
        encoded = chunks.to_arrow().dictionary_encode()
        return self._look_up(encoded.dictionary).take(encoded.indices), chunk_offsets

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Flag chunk starts: whitespace after a word, or ASCII punctuation after an ASCII letter."""
        prev_byte = np.roll(data, 1)
        third_prev = np.roll(data, 3)
        after_letter = ((prev_byte | 0x20) >= ord("a")) & (
            (prev_byte | 0x20) <= ord("z")
        )
        # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
        after_utf8_space = (np.roll(data, 2) == 0xC2) | (third_prev >= 0xE1) & (
            third_prev <= 0xE3
        )
        ends_word = is_space(data) & (prev_byte > 0x20) & ~after_utf8_space
        can_start_chunk = np.frombuffer(data.tobytes().translate(self._openers), bool)
        return can_start_chunk & (after_letter | ends_word)

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        batch_indices = (
            pc.index_in(self._chunks, value_set=distinct).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))

        new_chunks = distinct.take(misses)
        new_results = []
        for start in range(0, len(new_chunks), CHUNKS_PER_CALL):
            chunks = new_chunks.slice(start, CHUNKS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            new_results.append(
                self._compute([chunk.decode(errors="replace") for chunk in chunks])
            )
        chunks = pa.concat_arrays([self._chunks, new_chunks])
        results = pa.concat_arrays([self._results, *new_results])
        batch_results = results.take(cache_indices)
        is_full = chunks.nbytes + results.nbytes > MEMO_BYTES
        self._chunks, self._results = (
            (distinct, batch_results) if is_full else (chunks, results)
        )
        return batch_results


class Encoder:
    """Produces the same token ids as the tokenizers library with ``add_special_tokens=False``.

    A special token's string in a text is encoded as that token, unless ``plain_specials`` is set.
    """

    def __init__(self, content: str, plain_specials: bool = False):
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._memo = ChunkCache(json.loads(content), self._encode_chunks)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        results, chunk_offsets = self._memo.apply(texts)
        packed = Texts.of(results)
        return packed.data.view("<u4"), packed.offsets[chunk_offsets] // 4

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        ids = np.array(encoding.ids, "<u4")
        return Texts(ids.view(np.uint8), 4 * lengths_to_offsets(counts)).to_arrow()
