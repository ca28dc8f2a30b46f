"""Market basket analysis: items frequently bought in the same order."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cooccurrence import frequent_pairs
from tillbook.operators.skew import find_hot_keys, salted_join
from tillbook.session import shuffle_partitions
from tillbook.sources.scratch import materialize


def _distinct_basket_items(raw: DataFrame, item_col: str) -> DataFrame:
    basket_items = raw.select(
        F.col("order_id").alias("basket"), F.col(item_col).alias("item")
    )
    return materialize(basket_items.dropna().distinct())


def product_pairs(raw: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with confidence and lift."""
    basket_items = _distinct_basket_items(raw, "product_id")
    hot_keys = find_hot_keys(basket_items, "item")
    orders_per_product = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_orders)
    )
    frequent = materialize(
        salted_join(basket_items, orders_per_product, "item", "semi", hot_keys)
    )
    pairs = frequent_pairs(frequent, min_orders).toDF(
        "product_a", "product_b", "orders_both"
    )
    for side in "ab":
        counts = orders_per_product.toDF(f"product_{side}", f"orders_{side}")
        pairs = salted_join(pairs, counts, f"product_{side}", hot_keys=hot_keys)
    num_orders = basket_items.agg(F.count_distinct("basket")).scalar()
    both = F.col("orders_both").cast("double")
    return pairs.select(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        (both / F.col("orders_a")).alias("confidence_ab"),
        (both / F.col("orders_b")).alias("confidence_ba"),
        (
            both * num_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
        ).alias("lift"),
    )


def frequent_subcategory_sets(
    raw: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return sub-category itemsets of any size that meet both ``min_orders`` and ``min_support``.

    Infrequent sub-categories cannot appear in a frequent itemset and are pruned first. This bounds
    basket size by the number of frequent sub-categories, however many lines an order has.
    """
    basket_items = _distinct_basket_items(raw, "sub_category")
    num_orders = basket_items.select("basket").distinct().count()
    min_count = max(min_orders, math.ceil(min_support * num_orders))
    frequent = basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    baskets = materialize(
        salted_join(basket_items, frequent, "item", "semi")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .select("items")
    )
    # FPGrowth rounds fractional support up to a count; subtract 0.5 so float error cannot add one.
    threshold = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    fp_growth = FPGrowth(
        minSupport=threshold, numPartitions=shuffle_partitions(raw.sparkSession)
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.array_join(F.sort_array("items"), "|").alias("members"),
        F.size("items").alias("size"),
        F.col("freq").alias("orders"),
        F.try_divide("freq", F.lit(num_orders)).alias("support"),
    )
