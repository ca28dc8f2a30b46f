"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

Based on Qin, Wang, Xiao, Wang, Lin and Ishikawa, "GPH: Similarity search in Hamming space" (ICDE
2018). Split the bits into parts and give each a threshold of at least -1, such that
``sum(threshold + 1) == distance + 1``. Two fingerprints within the distance then differ by no more
than the threshold in at least one part. Every such allocation finds every link, so each
fingerprint can use its own lowest-cost allocation.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.texts import lengths_to_offsets, concat_ranges
from tillbook.llm.workers import sum_over_batches
from tillbook.operators.components import component_labels
from tillbook.operators.skew import salted_join
from tillbook.session import shuffle_partitions
from tillbook.sources.scratch import materialize

BITS = 64
HISTOGRAM_BITS = 13
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20
ROWS_PER_STEP = 1 << 19

Bits = tuple[int, ...]


def _fingerprints(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _extract_bits(fingerprints: np.ndarray, bits: Bits) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    return sum(
        ((fingerprints >> bit) & 1) << shift for shift, bit in enumerate(bits)
    ).astype(int)


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [(total + part) // num_parts for part in range(num_parts)]


def _hamming_ball_size(width: int, radius: int) -> int:
    """Count the ``width``-bit values within Hamming distance ``radius`` of a given value."""
    return sum(math.comb(width, distance) for distance in range(radius + 1))


@cache
def _bit_flip_masks(bits: Bits, radius: int) -> np.ndarray:
    """Return every mask with at most ``radius`` of the selected bits set."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def choose_part_widths(count: int, distance: int) -> list[int]:
    """Return the lowest-cost even split of the bits for ``count`` fingerprints.

    Wider parts need more probes but produce fewer candidates to verify.
    """

    def estimate_cost(widths: list[int]) -> float:
        budgets = _split_evenly(distance + 1, len(widths))
        return sum(
            _hamming_ball_size(width, budget - 1) * (PROBE_COST + count / 2**width)
            for width, budget in zip(widths, budgets)
        )

    return min(
        (_split_evenly(BITS, n) for n in range(1, distance + 2)), key=estimate_cost
    )


def group_correlated_bits(agreement: np.ndarray, widths: Sequence[int]) -> list[Bits]:
    """Greedily fill each part with the unassigned bits most (anti-)correlated with its members.

    This confines skew to a few parts, which fingerprints with frequent values there can skip.
    """
    abs_correlation = np.abs(agreement) * (1 - np.eye(BITS))
    unassigned, parts = list(range(BITS)), []
    for width in widths:
        members: list[int] = []
        while len(members) < width:
            scores = abs_correlation[np.ix_(unassigned, members or unassigned)].sum(
                axis=1
            )
            members.append(unassigned.pop(int(scores.argmax())))
        parts.append(tuple(members))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds for each fingerprint by dynamic programming.

    ``costs[part, t + 1, i]`` is the cost of threshold ``t`` for fingerprint ``i`` in that part, for
    ``t`` from -1 to the distance. The result is indexed by part and fingerprint.
    """
    num_parts, num_budgets, count = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            min_costs[total::-1] + part_costs[: total + 1]
            for total in range(num_budgets)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocated = np.empty((num_parts, count), int)
    allocated[0] = num_budgets - 1
    for part in range(num_parts - 1, 0, -1):
        allocated[part] = choices[part - 1][allocated[0], np.arange(count)]
        allocated[0] -= allocated[part]
    return allocated - 1


def _split_into_sections(part: Bits) -> list[Bits]:
    """Split a part into sections narrow enough for an exact histogram."""
    offsets = lengths_to_offsets(
        _split_evenly(len(part), math.ceil(len(part) / HISTOGRAM_BITS))
    )
    return [part[start:end] for start, end in zip(offsets, offsets[1:])]


def _distance_distribution(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of the histogram at each exact Hamming distance from each value."""
    values = np.arange(len(histogram))
    distribution = np.zeros((distance + 1, len(histogram)), np.float32)
    distribution[0] = histogram / max(histogram.sum(), 1)
    for bit in range(len(histogram).bit_length() - 1):
        distribution[1:] += distribution[:-1, values ^ (1 << bit)]
    return distribution


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitioning, plus fingerprint statistics whose size does not grow with row count."""

    distance: int
    count: int
    parts: list[Bits]
    shares: dict[Bits, np.ndarray]

    @classmethod
    def fit(cls, fingerprints_df: DataFrame, distance: int) -> "SearchPlan":
        """Measure bit agreement, group correlated bits into parts, and histogram each section."""

        def compute_agreement(batch: pa.RecordBatch) -> np.ndarray:
            bits = np.unpackbits(_fingerprints(batch).view(np.uint8), bitorder="little")
            signs = 2.0 * bits.reshape(-1, BITS) - 1
            return (signs.T @ signs).astype(np.int64).ravel()

        count = fingerprints_df.count()
        agreement = sum_over_batches(
            fingerprints_df, compute_agreement, BITS * BITS
        ).reshape(BITS, BITS)
        parts = group_correlated_bits(agreement, choose_part_widths(count, distance))
        sections = [section for part in parts for section in _split_into_sections(part)]
        offsets = lengths_to_offsets([1 << len(section) for section in sections])

        def count_values(batch: pa.RecordBatch) -> np.ndarray:
            fingerprints = _fingerprints(batch)
            values = [
                offset + _extract_bits(fingerprints, bits)
                for offset, bits in zip(offsets, sections)
            ]
            return np.bincount(np.concatenate(values), minlength=offsets[-1])

        histograms = np.split(
            sum_over_batches(fingerprints_df, count_values, offsets[-1]), offsets[1:-1]
        )
        distributions = [
            _distance_distribution(histogram, distance) for histogram in histograms
        ]
        return cls(distance, count, parts, dict(zip(sections, distributions)))

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, indexed by part and fingerprint."""
        costs = [self._costs(fingerprints, part) for part in self.parts]
        return allocate_thresholds(np.array(costs))

    def _costs(self, fingerprints: np.ndarray, part: Bits) -> np.ndarray:
        """Estimate the probe and candidate cost per threshold, assuming independent sections."""
        radii = range(self.distance + 1)
        pmf, *other_pmfs = (
            self.shares[bits][:, _extract_bits(fingerprints, bits)]
            for bits in _split_into_sections(part)
        )
        for other in other_pmfs:
            pmf = np.array(
                [(pmf[radius::-1] * other[: radius + 1]).sum(0) for radius in radii]
            )
        num_probes = np.array(
            [[float(_hamming_ball_size(len(part), radius))] for radius in radii]
        )
        costs = PROBE_COST * num_probes + self.count * pmf.cumsum(axis=0)
        return np.vstack([np.zeros(len(fingerprints)), costs])

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry per part, and the probes within its thresholds."""
        for batch in batches:
            fingerprints = _fingerprints(batch)
            for part, thresholds in zip(self.parts, self.thresholds(fingerprints)):
                yield from _signatures(fingerprints, part, 0, is_probe=False)
                for radius in np.unique(thresholds[thresholds >= 0]).tolist():
                    selected = fingerprints[thresholds == radius]
                    yield from _signatures(selected, part, radius, is_probe=True)


def _signatures(
    fingerprints: np.ndarray, part: Bits, radius: int, is_probe: bool
) -> Iterator[pa.RecordBatch]:
    """Yield all values within ``radius`` in a part. Other bits are set to distinguish the parts."""
    other_bits = ~np.uint64(sum(1 << bit for bit in part))
    masks = _bit_flip_masks(part, radius)
    chunk_size = max(ROWS_PER_STEP // len(masks), 1)
    for start in range(0, len(fingerprints), chunk_size):
        chunk = fingerprints[start : start + chunk_size]
        signatures = ((chunk | other_bits)[:, None] ^ masks).ravel()
        yield pa.record_batch(
            {
                "signature": signatures.view(np.int64),
                "fingerprint": np.repeat(chunk, len(masks)).view(np.int64),
                "is_probe": np.full(len(signatures), is_probe),
            }
        )


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given node pairs with vectorized union-find and return each node's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _spanning_links(tile: pa.Table, distance: int) -> pa.Table:
    """Verify a tile's candidate pairs and link each matched fingerprint to its component's root."""
    values, nodes = np.unique(_fingerprints(tile), return_inverse=True)
    signatures = tile["signature"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    order = np.argsort(signatures[~is_probe])
    index_signatures = signatures[~is_probe][order]
    index_nodes = nodes[~is_probe][order]
    probe_nodes = nodes[is_probe]
    starts = np.searchsorted(index_signatures, signatures[is_probe])
    counts = np.searchsorted(index_signatures, signatures[is_probe], "right") - starts
    split_points = np.flatnonzero(np.diff(counts.cumsum() // ROWS_PER_STEP)) + 1
    roots = np.arange(len(values))
    for chunk in np.split(np.arange(len(probe_nodes)), split_points):
        left = np.repeat(probe_nodes[chunk], counts[chunk])
        right = index_nodes[concat_ranges(starts[chunk], counts[chunk])]
        is_match = np.bitwise_count(values[left] ^ values[right]) <= distance
        roots = _union_find(roots, left[is_match], right[is_match])
    is_linked = roots != np.arange(len(values))
    values = values.view(np.int64)
    return pa.table(
        {"fingerprint": values[is_linked], "linked": values[roots[is_linked]]}
    )


def _assign_tiles(is_own_side: Column, num_slices_col: str) -> Column:
    """Hash a row to one slice on its own side of a cell, or replicate it across the other side."""
    num_slices = F.coalesce(num_slices_col, F.lit(1))
    own_slice = F.array(F.pmod(F.xxhash64("fingerprint"), num_slices))
    return F.explode(
        F.when(is_own_side, own_slice).otherwise(F.sequence(F.lit(0), num_slices - 1))
    )


def hamming_links(
    fingerprints_df: DataFrame, distance: int, tile_rows: int = 2048
) -> DataFrame:
    """Return edges (``fingerprint``, ``linked``) connecting fingerprints within ``distance``.

    The edges form exactly the same connected components as the full set of matching pairs.
    ``fingerprints_df`` must be materialized and unique by ``fingerprint``. Probes and index entries
    are hashed into cells by signature. An oversized cell is split into tiles of about ``tile_rows``
    rows per side. Every tile is checked and returns a spanning forest rather than all its pairs.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be 0 to {BITS - 1} bits")
    plan = SearchPlan.fit(fingerprints_df, distance)
    postings = materialize(
        fingerprints_df.mapInArrow(
            plan.postings, "signature long, fingerprint long, is_probe boolean"
        )
    )
    num_cells = max(
        math.ceil(postings.count() / tile_rows),
        shuffle_partitions(fingerprints_df.sparkSession),
    )
    postings = postings.withColumn(
        "cell", F.pmod(F.xxhash64("signature"), F.lit(num_cells))
    )
    is_probe = F.col("is_probe")
    oversized_cells = (
        postings.groupBy("cell")
        .agg(
            F.greatest(F.ceil(F.count_if(is_probe) / tile_rows), F.lit(1)).alias(
                "probe_ways"
            ),
            F.greatest(F.ceil(F.count_if(~is_probe) / tile_rows), F.lit(1)).alias(
                "index_ways"
            ),
        )
        .filter("probe_ways > 1 OR index_ways > 1")
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, distance)

    return (
        salted_join(postings, materialize(oversized_cells), "cell", "left")
        .withColumn("probe_slice", _assign_tiles(is_probe, "probe_ways"))
        .withColumn("index_slice", _assign_tiles(~is_probe, "index_ways"))
        .drop("probe_ways", "index_ways")
        .groupBy("cell", "probe_slice", "index_slice")
        .applyInArrow(link_tile, "fingerprint long, linked long")
    )


def linked_components(links: DataFrame, links_per_task: int = 1 << 20) -> DataFrame:
    """Return the connected ``component`` label of each linked ``fingerprint``.

    The graph is contracted across the cluster until it is small enough for union-find in one task.
    """

    def label_nodes(edges: pa.Table) -> pa.Table:
        endpoints = [edges[name].to_numpy() for name in ("node", "neighbour")]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = _union_find(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        return pa.table({"node": nodes, "label": nodes[roots]})

    def label_in_one_task(edges: DataFrame) -> DataFrame:
        single_group = edges.withColumn("remainder", F.lit(True)).groupBy("remainder")
        return single_group.applyInArrow(label_nodes, "node long, label long")

    return component_labels(links, label_in_one_task, links_per_task).toDF(
        "fingerprint", "component"
    )
