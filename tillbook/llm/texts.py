"""Batches of texts stored in one contiguous byte buffer for vectorized processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
NEWLINE = ord("\n")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def dense_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based ids, in order of first appearance."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``dense_ids`` for pairs of small non-negative integers."""
    return dense_ids(left * (right.max(initial=0) + 1) + right)


def duplicate_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the ``dense_ids`` that duplicate an earlier id."""
    return ids <= np.concatenate([[-1], np.maximum.accumulate(ids)])[:-1]


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace and stored in text order."""

    owners: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts in which text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, max_bytes: int) -> Iterator["Texts"]:
        """Yield consecutive slices of whole texts, each within ``max_bytes`` or one longer text."""
        start_idx = 0
        while start_idx < len(self):
            base = self.offsets[start_idx]
            end_idx = max(
                np.searchsorted(self.offsets, base + max_bytes, "right") - 1,
                start_idx + 1,
            )
            offsets = self.offsets[start_idx : end_idx + 1]
            yield Texts(self.data[base : offsets[-1]], offsets - base)
            start_idx = end_idx

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def keep(self, mask: np.ndarray) -> "Texts":
        """Filter each text to the bytes selected by ``mask``."""
        return Texts(
            self.data[mask], lengths_to_offsets(self.lengths - self.count(~mask))
        )

    def cut_before(self, mask: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Split before each selected byte; return the parts and each text's offsets into them."""
        is_boundary = np.append(mask, True)
        is_boundary[self.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return Texts(self.data, offsets), np.searchsorted(offsets, self.offsets)

    def lines(self) -> tuple["Texts", np.ndarray]:
        """Return all lines with newlines removed, and the source text index of each line."""
        is_newline = self.data == NEWLINE
        lines, line_offsets = self.cut_before(np.roll(is_newline, 1))
        return lines.keep(~is_newline), lengths_to_run_ids(np.diff(line_offsets))

    def words(self) -> Words:
        """Split all texts into words, assigning the same id to identical words."""
        in_word = ~is_space(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        ids = dense_ids(
            Texts(self.data[in_word], lengths_to_offsets(lengths)).to_arrow()
        )
        return Words(
            lengths_to_run_ids(np.diff(np.searchsorted(starts, self.offsets))),
            lengths,
            ids,
        )
