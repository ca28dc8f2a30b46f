"""Approximate distinct counts of customers, orders and products from mergeable monthly sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTED_IDS = {
    "customers": "customer_id",
    "orders": "order_id",
    "products": "product_id",
}

# 2^14 HyperLogLog registers: at most about 16 KB per sketch, and a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def monthly_sketches(raw: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch per id column, by delivery region and order month."""
    # Hash the ids first: sketches skip empty strings, which are valid ids here.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(key), F.xxhash64(key)), HLL_LG_CONFIG_K
        ).alias(name)
        for name, key in COUNTED_IDS.items()
    ]
    return raw.groupBy("region", F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("raw_rows"), *sketches
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into approximate distinct counts.

    ``level`` identifies the grouping: region and year (0), region (1), year (2) or grand total (3).
    """
    aggregates = [
        F.zeroifnull(F.sum("raw_rows")).alias("raw_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in COUNTED_IDS
        ],
    ]
    subtotals = (
        sketches.withColumn("year", F.year("month"))
        .groupingSets([["region", "year"], ["region"], ["year"]], "region", "year")
        .agg(F.grouping_id().alias("level"), *aggregates)
    )
    # Aggregate separately because a fourth grouping set would return no row for an empty table.
    grand_total = sketches.agg(F.lit(3).alias("level"), *aggregates)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", "region", "year", "raw_rows", *COUNTED_IDS
    )
