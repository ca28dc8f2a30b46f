"""Size-balanced sharding that keeps groups together, using Karmarkar-Karp differencing."""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.workers import ship_library, to_utf8_bytes
from tillbook.operators.running import running_totals
from tillbook.operators.skew import salted_join
from tillbook.sources.scratch import materialize

# Sizes within a band differ by less than a factor of 2 ** BAND_BITS.
BAND_BITS = 8


def karmarkar_karp(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Assign each item to a shard, given the shards' existing ``loads``.

    Each item starts as a partial partition with one non-empty subset, and the loads form one more.
    The two partial partitions with the largest spread are merged, pairing the largest subset of one
    with the smallest of the other, until one remains. Ties are broken by item order.
    """
    num_items, num_shards = len(sizes), len(loads)

    def make_heap_entry(subsets: list[tuple[int, int]]) -> tuple:
        """Build an entry of (size, max member index) subsets, largest first; empties are implicit."""
        subsets.sort(reverse=True)
        min_size = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_size - subsets[0][0], subsets[0][1], subsets

    heap = [make_heap_entry([(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        make_heap_entry([(load, num_items + shard) for shard, load in enumerate(loads)])
    )
    heapq.heapify(heap)
    parents = list(range(num_items + num_shards))
    while len(heap) > 1:
        first = heapq.heappop(heap)[2]
        second = heapq.heappop(heap)[2]
        num_unmatched = num_shards - len(second)
        merged = first[:num_unmatched] + second[: num_shards - len(first)]
        for (size, root), (other_size, other_root) in zip(
            first[num_unmatched:], reversed(second)
        ):
            parents[min(root, other_root)] = max(root, other_root)
            merged.append((size + other_size, max(root, other_root)))
        heapq.heappush(heap, make_heap_entry(merged))
    for item in reversed(range(num_items)):
        parents[item] = parents[parents[item]]
    return [root - num_items for root in parents[:num_items]]


@dataclass
class _SizeTier:
    """Statistics for similarly sized groups that are assigned to shards in one parallel step."""

    smallest: int
    largest: int
    groups: int
    size: int


def _build_size_tiers(groups: DataFrame, pool_size: int) -> list[_SizeTier]:
    """Build up to eight size tiers, largest first, merging adjacent bands that fit in one pool."""
    band = F.floor(F.log2(F.greatest("size", F.lit(1))) / BAND_BITS)
    band_stats = groups.groupBy(band).agg(
        F.min("size"), F.max("size"), F.count("*"), F.sum("size")
    )
    tiers: list[_SizeTier] = []
    for _, min_size, max_size, count, size in sorted(
        band_stats.collect(), reverse=True
    ):
        if tiers and tiers[-1].groups + count <= pool_size:
            previous = tiers.pop()
            max_size = previous.largest
            count = previous.groups + count
            size = previous.size + size
        tiers.append(_SizeTier(min_size, max_size, count, size))
    return tiers


def _assign_tier_to_shards(
    groups: DataFrame, tier: _SizeTier, loads: list[int], pool_size: int
) -> DataFrame:
    """Run Karmarkar-Karp on each pool of a tier. Each pool offsets its share of the current skew."""

    def assign_pool(pool: pa.Table) -> pa.Table:
        pool = pool.select(["group", "size"]).sort_by("group")
        sizes = pool["size"].to_numpy().tolist()
        pool_fraction = sum(sizes) / max(tier.size, 1)
        shard_ids = karmarkar_karp(
            sizes, [round(pool_fraction * load) for load in loads]
        )
        return pool.append_column("shard", [np.array(shard_ids, np.int32)])

    return (
        groups.filter(F.col("size").between(tier.smallest, tier.largest))
        .withColumn(
            "pool",
            F.pmod(F.xxhash64("group"), F.lit(math.ceil(tier.groups / pool_size))),
        )
        .groupBy("pool")
        .applyInArrow(assign_pool, "group long, size long, shard int")
    )


def balance_groups(
    groups: DataFrame, shards: int, pool_size: int = 32_768
) -> DataFrame:
    """Assign each ``group`` to a ``shard``, balancing total ``size`` across shards.

    Like Karmarkar-Karp itself, this handles the largest items first: tiers run in descending size
    order, with the shard loads from earlier tiers as the initial partial partition. Each task holds
    about ``pool_size`` groups, which should be a few hundred per shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ship_library(groups.sparkSession)
    groups = materialize(groups.select("group", "size"))
    loads, assignments = [0] * shards, [groups.limit(0).withColumn("shard", F.lit(0))]
    for tier in _build_size_tiers(groups, pool_size):
        added_loads = dict(assignments[-1].groupBy("shard").sum("size").collect())
        loads = [load + added_loads.get(shard, 0) for shard, load in enumerate(loads)]
        assignments.append(
            materialize(_assign_tier_to_shards(groups, tier, loads, pool_size))
        )
    return reduce(DataFrame.union, assignments)


def add_size_and_group(documents: DataFrame, overhead: int = 16) -> DataFrame:
    """Add ``size`` (text length in bytes plus ``overhead``) and ``group`` (a hash of the text).

    Null and empty texts share a group. A hash collision only puts two groups in the same shard.
    """
    return documents.withColumns(
        {
            "size": F.length(to_utf8_bytes()).cast("long") + overhead,
            "group": F.xxhash64(to_utf8_bytes()),
        }
    )


def assign_shards(df: DataFrame, shards: int, pool_size: int = 32_768) -> DataFrame:
    """Add ``shard`` and ``slot`` to a DataFrame with ``doc_id``, ``size`` and ``group`` columns.

    Groups are never split, so a group larger than the average shard gets its own shard. ``slot`` is
    a contiguous, zero-based row number within the shard, ordered by group and then id. It is
    computed in blocks to avoid sending an entire shard or group through one task. A null size is
    treated as zero, null is a valid group key, and duplicate rows each get their own slot.
    """
    keyed_rows = materialize(
        df.drop("shard", "slot").select(
            F.xxhash64("group").alias("group"),
            F.zeroifnull("size").cast("long").alias("size"),
            "doc_id",
            F.struct("*").alias("row"),
        )
    )
    groups = keyed_rows.groupBy("group").agg(F.sum("size").alias("size"))
    assignments = balance_groups(groups, shards, pool_size).drop("size")
    sharded = materialize(
        salted_join(keyed_rows.drop("size"), assignments, "group", salt_by=["doc_id"])
    )
    numbered = running_totals(sharded, ["shard"], ["group", "doc_id"])
    return numbered.select("row.*", "shard", (F.col("position") - 1).alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Write documents to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded = materialize(
        assign_shards(add_size_and_group(documents), shards).drop("group")
    )
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)
