"""Audits that explain discrepancies between report figures and the raw data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.ordering import Descending
from tillbook.operators.ranking import Ranking, global_ranks
from tillbook.operators.skew import salted_join
from tillbook.schema import LINE_COLUMNS
from tillbook.sources.scratch import materialize
from tillbook.star.derive import round_amounts
from tillbook.star.model import Counting, SalesModel, multiply_by_copies


def _audit_key_uniqueness(table_name: str, df: DataFrame, key: str) -> DataFrame:
    rows_per_non_null_key = F.when(F.col(key).isNotNull(), F.col("count"))
    return (
        df.groupBy(key)
        .count()
        .agg(
            F.lit(table_name).alias("tbl"),
            F.zeroifnull(F.sum("count")).alias("rows"),
            F.count(key).alias("distinct_keys"),
            F.zeroifnull(F.max(rows_per_non_null_key)).alias("max_rows_per_key"),
        )
    )


def dimension_key_audit(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Compare row and distinct key counts in both dimensions. Duplicate keys cause join fan-out."""
    return _audit_key_uniqueness("customers", customers, "customer_id").unionByName(
        _audit_key_uniqueness("products", products, "product_id")
    )


def merged_lines_audit(raw: DataFrame) -> DataFrame:
    """Return order lines deduplicated from multiple raw rows, with the sales amount dropped.

    Multiple row ids suggest legitimately separate lines rather than a row delivered twice.
    """
    return (
        round_amounts(raw)
        .groupBy(*LINE_COLUMNS)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_distinct("row_id").alias("row_ids"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter(F.col("raw_rows") > 1)
        .select(
            "order_id",
            "customer_id",
            "product_id",
            "sales",
            "raw_rows",
            "row_ids",
            "first_row_id",
            (F.col("sales") * (F.col("raw_rows") - 1)).alias("dropped_sales"),
        )
    )


def order_conflicts(raw: DataFrame) -> DataFrame:
    """Return orders with conflicting customer, order date or ship mode values, ignoring nulls.

    Conflicts are detected by comparing each column's min and max per order, so only the rows of
    the few conflicting orders are expanded for the distinct counts.
    """
    count_cols = {
        "customers": "customer_id",
        "order_dates": "order_date",
        "ship_modes": "ship_mode",
    }
    rows = raw.filter(F.col("order_id").isNotNull()).select(
        "order_id", *count_cols.values()
    )
    has_conflict = F.greatest(
        *[F.min(name) != F.max(name) for name in count_cols.values()]
    )
    conflicting_orders = materialize(
        rows.groupBy("order_id")
        .agg(has_conflict.alias("differs"))
        .filter("differs")
        .select("order_id")
    )
    return (
        salted_join(rows, conflicting_orders, "order_id", "semi")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("raw_rows"),
            *[
                F.count_distinct(column).alias(name)
                for name, column in count_cols.items()
            ],
        )
    )


def join_inflation_audit(raw: DataFrame) -> DataFrame:
    """Compare each customer's true sales and rank with those under ``Counting.AS_WRITTEN``."""
    model = SalesModel(raw, Counting.AS_WRITTEN)
    totals = (
        model.customer_sales.filter(F.col("total_sales").isNotNull())
        .join(model.customer_groups(), "customer_id")
        .select(
            "customer_id",
            F.col("copies").alias("dimension_rows"),
            F.col("total_sales").alias("true_sales"),
            multiply_by_copies("total_sales").alias("inflated_sales"),
        )
    )
    return global_ranks(
        materialize(totals),
        Ranking(Descending("true_sales"), ["customer_id"], rank="true_rank"),
        Ranking(Descending("inflated_sales"), ["customer_id"], rank="inflated_rank"),
    )
