"""Exact co-occurrence counts for frequent item pairs, avoiding a full self-join of large baskets.

Uses prefix filtering, based on Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity
joins in data cleaning" (ICDE 2006). If two items share k baskets, the smallest of those is not
among the k - 1 largest baskets of either. Each item's k - 1 largest baskets can therefore be
deferred: skipped during candidate generation and checked afterwards for candidate pairs only. A
very large basket that is the largest for all of its items generates no candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.skew import salted_join
from tillbook.sources.scratch import materialize


def _candidates(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count co-occurring item pairs, splitting each large basket's self-join into small tiles."""
    num_buckets = F.ceil(F.coalesce("size", F.lit(1)) / tile_size).cast("int")
    item_bucket = F.pmod(F.hash("item"), num_buckets)
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    tile_keys = ["basket", "row", "column"]
    left = basket_items.select("basket", item_bucket, all_buckets, "item").toDF(
        *tile_keys, "a"
    )
    right = basket_items.select("basket", all_buckets, item_bucket, "item").toDF(
        *tile_keys, "b"
    )
    # Force a sort-merge join: a broadcast join would not distribute a basket's tiles across tasks.
    return (
        left.join(right.hint("merge"), tile_keys)
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )


def _deferred_cooccurrences(
    candidates: DataFrame, deferred: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket that was deferred for either item."""
    symmetric_pairs = candidates.selectExpr("stack(2, a, b, b, a) AS (item, partner)")
    to_check = salted_join(symmetric_pairs, deferred, "item")
    return (
        to_check.join(
            large_baskets.select("basket", F.col("item").alias("partner")),
            ["basket", "partner"],
        )
        .selectExpr(
            "basket", "least(item, partner) AS a", "greatest(item, partner) AS b"
        )
        .distinct()
        .select("a", "b", F.lit(1).alias("shared"))
    )


def frequent_pairs(
    basket_items: DataFrame, min_support: int, size_threshold: int = 32
) -> DataFrame:
    """Return item pairs ``a < b`` in at least ``min_support`` baskets, counted in ``shared``.

    ``basket_items`` must contain distinct, non-null ``(basket, item)`` rows and is scanned several
    times. Baskets with more than ``size_threshold`` items are treated as large; this affects
    performance only, not the result.
    """
    large_basket_sizes = materialize(
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > size_threshold)
    )
    with_sizes = salted_join(basket_items, large_basket_sizes, "basket", "left")
    large_baskets = materialize(with_sizes.filter(F.col("size").isNotNull()))
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred = (
        large_baskets.withColumn("place", F.row_number().over(largest_first))
        .filter(F.col("place") < min_support)
        .select("basket", "item")
    )
    prefix_rows = with_sizes.filter(F.col("size").isNull()).unionByName(
        large_baskets.join(deferred, ["basket", "item"], "anti")
    )
    candidates = materialize(_candidates(prefix_rows, size_threshold))
    return (
        candidates.unionByName(
            _deferred_cooccurrences(candidates, deferred, large_baskets)
        )
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_support)
    )
