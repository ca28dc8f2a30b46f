"""Fuzzy matching rules for benchmark leaks, and hash signatures for candidate generation."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tillbook.llm.cgk import TRIAL_BYTES, BlockHasher, Screen

log = logging.getLogger(__name__)

_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def normalize(text: bytes) -> bytes:
    """Case-fold the text and collapse each run of ASCII punctuation and whitespace to one space."""
    casefolded = text.decode(errors="replace").casefold().encode()
    return b" ".join(casefolded.translate(_SEPARATORS_TO_SPACE).split())


def substring_edit_distance(item: bytes, text: bytes) -> int:
    """Return the minimum edit distance from the item to any substring of the text (Myers, 1999)."""
    byte_masks = [0] * 256
    for position, byte in enumerate(item):
        byte_masks[byte] |= 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(item)
    for byte in text:
        d_zero = (
            ((byte_masks[byte] & v_pos) + v_pos) ^ v_pos | byte_masks[byte] | v_neg
        ) & full_mask
        h_pos = v_neg | full_mask ^ (d_zero | v_pos)
        h_neg = v_pos & d_zero
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(d_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & d_zero
    return min_distance


def window_around(text: bytes, span: int, tile: int) -> bytes:
    """Return a ``span``-byte tile and both neighbours, covering any leak that overlaps the tile."""
    return text[max(tile - 1, 0) * span : (tile + 2) * span]


@dataclass(frozen=True)
class MatchConfig:
    """Match threshold and search parameters for leak detection.

    A window leaks an item if their edit distance, in normalised bytes, is at most ``max_edit_rate``
    times the item's length. ``target_recall`` is the desired recall at exactly that distance.
    Each hash samples ``samples`` steps of a block's CGK walk. Higher values give fewer false
    positives, which large benchmarks need, but require more repetitions. The repetition count is
    calibrated on at most ``calibration_items`` items per block size; the search covers all items.
    """

    max_edit_rate: float = 0.1
    target_recall: float = 0.99
    max_block_size: int = 32
    samples: int = 12
    calibration_items: int = 500

    def __post_init__(self):
        if not 0 <= self.max_edit_rate < 1:
            raise ValueError("max_edit_rate must be at least 0 and below 1")
        if min(self.max_block_size, self.samples, self.calibration_items) < 1:
            raise ValueError(
                "max_block_size, samples and calibration_items must be at least 1"
            )

    def edits(self, item: bytes) -> int:
        """Return the maximum number of edits allowed in a leak of the item."""
        return int(self.max_edit_rate * len(item))

    def block_size(self, item: bytes) -> int:
        """Return the block size for the item, or 0 if it is empty.

        Every leak of the item, or of its first ``TRIAL_BYTES`` bytes, covers a full block.
        """
        prefix = item[:TRIAL_BYTES]
        size_limit = (len(prefix) - self.edits(prefix) + 1) // 2
        return min(1 << size_limit.bit_length() >> 1, self.max_block_size)

    def span(self, item: bytes) -> int:
        """Return the maximum length of a leak of the item, rounded up to a power of two."""
        return 1 << (len(item) + self.edits(item) - 1).bit_length()

    def distance(self, item: bytes, window: bytes) -> int | None:
        """Return the exact edit distance of the item's closest leak in the window, or None.

        Each edit affects only one chunk of the item, so counting missing chunks rejects most
        windows early.
        """
        if item in window:
            return 0
        max_edits = self.edits(item)
        size = max(len(item) // (2 * max_edits + 1), 1)
        missing_chunks = sum(
            item[i : i + size] not in window for i in range(0, len(item), size)
        )
        if max(missing_chunks, len(item) - len(window)) > max_edits:
            return None
        distance = substring_edit_distance(item, window)
        return distance if distance <= max_edits else None


@dataclass(frozen=True)
class Signer:
    """Hashes normalised items and texts so an item and its leak are likely to share a signature."""

    matching: MatchConfig
    hashers: list[BlockHasher]

    @classmethod
    def calibrate(cls, items: Iterable[bytes], config: MatchConfig) -> "Signer":
        """Calibrate the repetition count for each block size used by these items."""
        by_block_size = defaultdict(list)
        for item in sorted(items):
            by_block_size[config.block_size(item)].append(item)
        hashers = []
        samples = config.samples
        recall = config.target_recall
        for size, group in by_block_size.items():
            max_edits = list(map(config.edits, group))
            hashers.append(
                hasher := BlockHasher.calibrate(group, max_edits, size, samples, recall)
            )
            log.info(
                "%d repetitions reach recall %.3f", len(hasher.walks), hasher.recall
            )
        return cls(config, hashers)

    def postings(
        self, items: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``BlockHasher.postings`` for each item at that item's block size."""
        sizes = np.array(list(map(self.matching.block_size, items)))
        for hasher in self.hashers:
            item_indices = np.flatnonzero(sizes == hasher.block_size).astype(np.int32)
            for signatures, local_indices in hasher.postings(
                [items[i] for i in item_indices]
            ):
                yield signatures, item_indices[local_indices]

    def probes(
        self, texts: Sequence[bytes], prefilter: Screen
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``BlockHasher.probes`` for each text at every block size."""
        for hasher in self.hashers:
            yield from hasher.probes(texts, prefilter)
