"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of many short strings.

Based on Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of
string collections" (2013), and Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction
for very large collections of strings" (2016).

The sorted suffixes are stored in a file, each as two numbers: its preceding symbol, and its LCP
with the previous suffix in sort order. The index is built column by column: each step extends every
string's latest suffix by one symbol. It reads the file sequentially, writes the next file with the
new entries inserted, and computes the next step's insert positions in the same pass. Suffixes are
never compared directly.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from tillbook.llm.texts import Texts, lengths_to_offsets

BLOCK_ENTRIES = 1 << 17
_OLD_SUFFIX = -1


class _PendingUpdates(NamedTuple):
    """Updates for the next file: ascending positions, LCPs, and the string ids of new suffixes."""

    positions: np.ndarray
    prefixes: np.ndarray
    strings: np.ndarray


@dataclass(frozen=True)
class Insertion:
    """The ``strings`` that had a suffix inserted at ``column``. ``shared`` holds each new suffix's
    maximum LCP with any other suffix inserted so far."""

    column: int
    strings: np.ndarray
    shared: np.ndarray


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Descending start order avoids reducing over the gaps."""
    order = np.argsort(starts)[::-1]
    bounds = np.column_stack([starts[order], ends[order]]).ravel()
    minima = np.empty(len(order), np.int64)
    minima[order] = np.minimum.reduceat(values, bounds)[::2]
    return minima


class _LcpScanner:
    """Scans a file as it is written and computes the updates for the next step.

    The k-th entry with symbol c maps to the k-th suffix that begins with c (LF mapping). That
    suffix's LCP is one, for c itself, plus the minimum LCP since the previous entry with symbol c.
    """

    def __init__(self, alphabet_size: int, max_prefix: int):
        self._max_prefix = max_prefix
        self._seen = np.zeros(alphabet_size, np.int64)
        self._least_since = np.full(alphabet_size, -1)
        self._found: list[tuple[np.ndarray, ...]] = []

    def take(
        self,
        symbols: np.ndarray,
        lcps: np.ndarray,
        new_positions: np.ndarray,
        string_ids: np.ndarray,
    ) -> None:
        """Scan the next block, with the latest suffixes of ``string_ids`` at ``new_positions``."""
        size = len(symbols)
        order = np.argsort(symbols, kind="stable")
        alphabet = np.arange(len(self._seen), dtype=symbols.dtype)
        bounds = np.append(np.searchsorted(symbols, alphabet, sorter=order), size)
        is_new = np.zeros(size, bool)
        is_new[new_positions] = True
        is_new = is_new.take(order, mode="clip")
        entry_string_ids = np.empty(size, np.int32)
        entry_string_ids[new_positions] = string_ids

        # Inserting a suffix also changes the next entry, which may be the first in a later block.
        needs_update = np.append(is_new, False)
        needs_update[1:] |= is_new
        needs_update[bounds] = True
        ranks = np.flatnonzero(needs_update[bounds[1] : size]) + bounds[1]
        positions = order[ranks]
        symbol = symbols[positions]
        local_ranks = ranks - bounds[symbol]
        range_starts = np.where(local_ranks > 0, order[ranks - 1] + 1, 0)
        padded = np.append(lcps, np.full(2, self._max_prefix, lcps.dtype))
        minima = _range_minima(padded, range_starts, positions + 1)
        minima = np.where(
            local_ranks > 0, minima, np.minimum(minima, self._least_since[symbol])
        )
        new_string_ids = np.where(
            is_new[ranks], entry_string_ids[positions], _OLD_SUFFIX
        )
        self._found.append(
            (symbol, self._seen[symbol] + local_ranks, minima + 1, new_string_ids)
        )

        counts = np.diff(bounds)
        tail_starts = np.where(counts > 0, order[bounds[1:] - 1] + 1, 0)
        tail_min = _range_minima(padded, tail_starts, np.full(len(counts), size + 1))
        self._least_since = np.where(
            counts > 0, tail_min, np.minimum(tail_min, self._least_since)
        )
        self._seen[1:] += counts[1:]

    def changes(self, num_started: int, starting_ids: np.ndarray) -> _PendingUpdates:
        """Return the next step's updates. The empty suffixes of all started strings sort first."""
        zeros = np.zeros(len(starting_ids), np.uint8)
        empty_suffixes = (
            zeros,
            num_started + np.arange(len(starting_ids)),
            zeros,
            starting_ids,
        )
        symbols, ranks, lcps, string_ids = map(
            np.concatenate, zip(empty_suffixes, *self._found)
        )
        bucket_offsets = lengths_to_offsets(
            [num_started + len(starting_ids), *self._seen[1:]]
        )
        order = np.argsort(symbols, kind="stable")
        lcps = np.minimum(lcps[order], self._max_prefix, dtype=np.int64)
        return _PendingUpdates(
            (bucket_offsets[symbols] + ranks)[order], lcps, string_ids[order]
        )


class CollectionBwt:
    """Builds the index of ``strings`` in a new subfolder of ``folder``, deleted on context exit.

    String ``i`` begins at column ``first_columns[i]``. Each string has a unique end marker, so
    common prefixes never cross string boundaries. LCPs are capped at ``max_prefix``. Only the
    strings, a few numbers per string, and one block of entries are held in memory.
    """

    def __init__(
        self,
        strings: Texts,
        first_columns: np.ndarray,
        max_prefix: int,
        folder: str,
        block_entries: int = BLOCK_ENTRIES,
    ):
        is_used = np.bincount(strings.data) > 0
        self._alphabet_size = int(is_used.sum()) + 1
        self._cell = np.min_scalar_type(max(self._alphabet_size - 1, max_prefix))
        self._entry = np.dtype(f"u{2 * self._cell.itemsize}")
        self._codes = np.insert(is_used.cumsum().astype(self._cell)[strings.data], 0, 0)
        self._first_columns = first_columns
        self._end_columns = first_columns + strings.lengths
        self._origins = strings.offsets[:-1] - first_columns
        self._max_prefix = max_prefix
        self._block_entries = block_entries
        self._files, parent = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
        self._folder = f"{parent}/{uuid.uuid4().hex}"
        self._steps = self._size = 0

    def __enter__(self) -> "CollectionBwt":
        self._files.create_dir(self._folder)
        self._files.open_output_stream(self._file(0)).close()
        return self

    def __exit__(self, *_) -> None:
        self._files.delete_dir(self._folder)

    def build(self) -> Iterator[Insertion]:
        """Insert the columns from right to left, yielding an ``Insertion`` for each."""
        scanner = _LcpScanner(self._alphabet_size, self._max_prefix)
        num_started = 0
        for column in range(self._end_columns.max(), self._first_columns.min() - 1, -1):
            starting_ids = np.flatnonzero(self._end_columns == column)
            updates = scanner.changes(num_started, starting_ids)
            num_started += len(starting_ids)
            is_new = updates.strings != _OLD_SUFFIX
            next_lcps = np.zeros_like(updates.prefixes)
            next_lcps[:-1] = updates.prefixes[1:] * (np.diff(updates.positions) == 1)
            scanner = self._rewrite(updates, column)
            max_lcps = np.maximum(updates.prefixes, next_lcps)
            yield Insertion(column, updates.strings[is_new], max_lcps[is_new])

    def entries(self) -> np.ndarray:
        """Return each sorted suffix's BWT symbol (0, or its rank among used symbols) and LCP."""
        with self._files.open_input_stream(self._file(self._steps)) as reader:
            return np.frombuffer(reader.read(), self._cell).reshape(-1, 2)

    def _file(self, step: int) -> str:
        return f"{self._folder}/{step}"

    def _rewrite(self, updates: _PendingUpdates, column: int) -> _LcpScanner:
        is_new = updates.strings != _OLD_SUFFIX
        new_positions = updates.positions[is_new]
        string_ids = updates.strings[is_new]
        symbols = self._codes[self._origins[string_ids] + column]
        symbols[self._first_columns[string_ids] == column] = 0
        self._size += len(string_ids)
        scanner = _LcpScanner(self._alphabet_size, self._max_prefix)
        source = self._file(self._steps)
        target = self._file(self._steps + 1)
        with (
            self._files.open_input_stream(source) as reader,
            self._files.open_output_stream(target) as writer,
        ):
            for start in range(0, self._size, self._block_entries):
                end = min(start + self._block_entries, self._size)
                inserted = slice(*np.searchsorted(new_positions, [start, end]))
                updated = slice(*np.searchsorted(updates.positions, [start, end]))
                insert_offsets = new_positions[inserted] - start
                is_old = np.ones(end - start, bool)
                is_old[insert_offsets] = False
                block = np.empty(end - start, self._entry)
                old_bytes = reader.read(
                    (len(block) - len(insert_offsets)) * block.itemsize
                )
                block[is_old] = np.frombuffer(old_bytes, self._entry)
                cells = block.view(self._cell).reshape(-1, 2)
                cells[insert_offsets, 0] = symbols[inserted]
                cells[updates.positions[updated] - start, 1] = updates.prefixes[updated]
                writer.write(block)
                lcps = (block >> 8 * self._cell.itemsize).astype(self._cell)
                scanner.take(
                    block.astype(self._cell), lcps, insert_offsets, string_ids[inserted]
                )
        self._files.delete_file(source)
        self._steps += 1
        return scanner
