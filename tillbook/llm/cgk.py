"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding.

Based on Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and computing edit
distance in the low distance regime" (STOC 2016), and Zhang and Zhang, "EmbedJoin" (KDD 2017).

A random walk over a string emits the current symbol, then advances or stays according to a random
bit that depends on the step and the symbol. Walks over two strings that share the random bits
diverge at an edit and then resynchronize, so a small edit distance maps to a small Hamming
distance. Hashing sampled steps of the walk is then bit-sampling LSH.

Distortion is quadratic in the number of edits in one walk. An item-sized window is therefore
embedded block by block, and each hash samples one block. Overlapping windows of all item sizes
share their blocks: a text is embedded only once per repetition, but every window is still covered
because items are indexed at every possible block offset.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from tillbook.llm.texts import lengths_to_offsets, lengths_to_run_ids, concat_ranges

BLOCKS_PER_STEP = 1 << 14
CALIBRATION_TRIALS = 2000
# Longer items have more blocks and are easier to find, so truncation keeps trials conservative.
TRIAL_BYTES = 512
MAX_REPETITIONS = 1000
# Limit the prefilter bitmap to between 4 KB and 64 MB.
MIN_SCREEN_BITS, MAX_SCREEN_BITS = 15, 29
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_SPARSITY = 16


def split_into_blocks(
    texts: Sequence[bytes], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the consecutive full blocks of all texts, one per row, and the count per text."""
    counts = np.array([len(text) // size for text in texts], np.int64)
    data = b"".join(text[: len(text) - len(text) % size] for text in texts)
    return _pad_blocks(np.frombuffer(data, np.uint8).reshape(-1, size)), counts


def _iter_sliding_blocks(
    items: Sequence[bytes], size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the blocks at every offset of each item, with their item indices."""
    data = np.frombuffer(b"".join(items), np.uint8)
    offsets = lengths_to_offsets(list(map(len, items)))
    for batch_start in range(0, len(data) - size + 1, BLOCKS_PER_STEP):
        blocks = sliding_window_view(data, size)[
            batch_start : batch_start + BLOCKS_PER_STEP
        ]
        starts = batch_start + np.arange(len(blocks))
        item_ids = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + size <= offsets[item_ids + 1]
        yield _pad_blocks(blocks[in_bounds]), item_ids[in_bounds].astype(np.uint32)


def _pad_blocks(blocks: np.ndarray) -> np.ndarray:
    """Append a zero sentinel to each block. A walk never advances past a zero."""
    return np.pad(blocks, ((0, 0), (0, 1)))


@dataclass(frozen=True)
class Walk:
    """One LSH repetition: per-step random multipliers (``coins``) and ``sampled`` step indices."""

    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(
        cls, rng: np.random.Generator, block_size: int, num_samples: int
    ) -> "Walk":
        """Generate a walk, sampling evenly over its expected length of two steps per symbol."""
        fractions = (np.arange(num_samples) + rng.random(num_samples)) / num_samples
        sampled = np.unique((2 * block_size * fractions).astype(int))
        return cls(rng.integers(1, 256, sampled[-1] + 1, np.uint8), sampled)

    def embed(self, blocks: np.ndarray) -> np.ndarray:
        """Return the symbol emitted at each step for each block.

        The walk advances when the highest bit of the 8-bit product of symbol and multiplier is set.
        """
        symbols = blocks.ravel()
        positions = np.arange(0, len(symbols), blocks.shape[1])
        embedded = np.empty((len(self.coins), len(blocks)), np.uint8)
        for step_symbols, multiplier in zip(embedded, self.coins):
            symbols.take(positions, out=step_symbols, mode="wrap")
            positions += step_symbols * multiplier > 127
        return embedded

    def signatures(self, blocks: np.ndarray) -> np.ndarray:
        """Hash the sampled steps of each block's embedding, seeded with a hash of the walk."""
        sampled = np.zeros(
            (len(blocks), 8 * math.ceil(len(self.sampled) / 8)), np.uint8
        )
        sampled[:, : len(self.sampled)] = self.embed(blocks)[self.sampled].T
        walk_hash = xxh3_64_intdigest(self.coins.tobytes() + self.sampled.tobytes())
        signatures = np.full(len(blocks), walk_hash, np.uint64)
        for word in sampled.view(np.uint64).T:
            signatures = (signatures ^ signatures >> 32 ^ word) * _HASH_MULTIPLIER
        return signatures


@dataclass(frozen=True)
class Screen:
    """Bitmap prefilter on the highest ``bits`` of item signatures. Rejects most non-matches."""

    bits: int
    bitmap: np.ndarray

    @classmethod
    def blank(cls, num_signatures: int) -> "Screen":
        """Create an empty prefilter sized for ``num_signatures``."""
        required_bits = (_PREFILTER_SPARSITY * num_signatures).bit_length()
        bits = min(max(required_bits, MIN_SCREEN_BITS), MAX_SCREEN_BITS)
        return cls(bits, np.zeros(1 << bits - 3, np.uint8))

    def mark(self, signatures: np.ndarray) -> None:
        """Add the signatures to the prefilter."""
        byte_offsets, shifts = self._slots(signatures)
        np.bitwise_or.at(self.bitmap, byte_offsets, 1 << shifts)

    def passing(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of the signatures that may match an item."""
        byte_offsets, shifts = self._slots(signatures)
        rows = np.flatnonzero((self.bitmap[byte_offsets] >> shifts & 1).view(bool))
        return rows, signatures[rows]

    def _slots(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = (signatures >> 64 - self.bits).view(np.int64)
        return slots >> 3, slots.astype(np.uint8) & 7


def _apply_random_edits(item: bytes, num_edits: int, rng: np.random.Generator) -> bytes:
    """Truncate the item to trial size and apply random substitutions, insertions and deletions."""
    text = bytearray(item[:TRIAL_BYTES])
    for op, target, source in rng.random(
        (num_edits * len(text) // len(item), 3)
    ).tolist():
        pos = int(target * len(text))
        symbol = [item[int(source * len(item))]]
        text[pos : pos + (op < 2 / 3)] = symbol if op > 1 / 3 else []
    return bytes(text)


@dataclass(frozen=True)
class BlockHasher:
    """The LSH repetitions for one block size, and the ``recall`` measured during calibration."""

    block_size: int
    walks: list[Walk]
    recall: float

    @classmethod
    def calibrate(
        cls,
        items: Sequence[bytes],
        edits: Sequence[int],
        block_size: int,
        num_samples: int,
        target_recall: float,
        seed: int = 0,
    ) -> "BlockHasher":
        """Add repetitions until recall on the calibration trials reaches ``target_recall``.

        A trial is an item with all its allowed ``edits`` applied at random positions, and a random
        block alignment. An unedited item is always found, as is any with at least one intact block.
        """
        rng = np.random.default_rng(seed)
        blocks, item_ids = map(
            np.concatenate, zip(*_iter_sliding_blocks(items, block_size))
        )
        source_ids = rng.integers(len(items), size=CALIBRATION_TRIALS).astype(np.uint32)
        trials = [
            _apply_random_edits(items[i], edits[i], rng)[rng.integers(block_size) :]
            for i in source_ids
        ]
        trial_blocks, counts = split_into_blocks(trials, block_size)
        trial_ids = lengths_to_run_ids(counts)
        found = np.zeros(len(trials), bool)
        walks: list[Walk] = []
        while not walks or found.mean() < target_recall:
            if len(walks) == MAX_REPETITIONS:
                raise ValueError("the target recall is out of reach; allow fewer edits")
            walks.append(walk := Walk.draw(rng, block_size, num_samples))
            # Add the item index to the signature so that a trial only matches its source item.
            probes = walk.signatures(trial_blocks) + source_ids[trial_ids]
            found[trial_ids[np.isin(probes, walk.signatures(blocks) + item_ids)]] = True
        return cls(block_size, walks, float(found.mean()))

    def postings(
        self, items: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of signatures and their item indices, deduplicated within each batch."""
        for blocks, item_ids in _iter_sliding_blocks(items, self.block_size):
            signatures = np.concatenate(
                [walk.signatures(blocks) for walk in self.walks]
            )
            order = np.argsort(signatures, kind="stable")
            signatures = signatures[order]
            item_ids = item_ids[order % len(blocks)]
            is_first = np.append(
                True, (np.diff(signatures) != 0) | (np.diff(item_ids) != 0)
            )
            yield signatures[is_first], item_ids[is_first]

    def probes(
        self, texts: Sequence[bytes], prefilter: Screen
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of signatures that pass the prefilter, with text indices and offsets."""
        blocks, counts = split_into_blocks(texts, self.block_size)
        text_ids = lengths_to_run_ids(counts)
        starts = self.block_size * concat_ranges(0 * counts, counts)
        for batch_start in range(0, len(blocks), BLOCKS_PER_STEP):
            batch = blocks[batch_start : batch_start + BLOCKS_PER_STEP]
            candidates = [
                prefilter.passing(walk.signatures(batch)) for walk in self.walks
            ]
            rows, signatures = map(np.concatenate, zip(*candidates))
            yield signatures, text_ids[batch_start + rows], starts[batch_start + rows]
