"""Summary metrics for the order line sales distribution and revenue concentration."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import exact_ratio, floored_mean, percentage, rounded_mean
from tillbook.functions.ordering import Descending, sort_columns
from tillbook.operators.ranking import order_statistics
from tillbook.operators.skew import salted_join
from tillbook.reports.orders import best_orders
from tillbook.sources.scratch import materialize
from tillbook.star.model import SalesModel


def line_sales_summary(model: SalesModel) -> DataFrame:
    """Return the mean sales per order line and the number of lines above it."""
    mean = model.lines.agg(floored_mean("sales")).scalar()
    return (
        model.lines.select("sales", (F.col("sales") > mean).alias("above"))
        .agg(
            F.count("*").alias("lines"),
            rounded_mean("sales").alias("avg_sales"),
            F.count_if("above").alias("lines_above"),
        )
        .withColumn("pct_above", percentage(F.col("lines_above"), F.col("lines")))
    )


def largest_line_gap(model: SalesModel) -> DataFrame:
    """Return the largest order line by sales and its ratio to the second largest.

    Both have one of the top two distinct amounts, so only rows with those are deduplicated.
    """
    top_amounts = (
        model.rounded_rows()
        .select("sales")
        .distinct()
        .orderBy(F.desc("sales"))
        .limit(2)
    )
    (threshold,) = top_amounts.agg(F.min("sales")).first()
    sort_keys = sort_columns(Descending("sales"), "order_id", "customer_id")
    largest_line = (
        model.lines.filter(F.col("sales") >= F.lit(threshold))
        .orderBy(*sort_keys)
        .limit(2)
        .withColumn("next_sales", F.lead("sales").over(Window.orderBy(*sort_keys)))
        .orderBy(*sort_keys)
        .limit(1)
    )
    return model.describe_customers(largest_line, "customer_name").select(
        "customer_name",
        "order_id",
        "sales",
        "next_sales",
        exact_ratio(F.col("sales"), F.col("next_sales")).alias("ratio"),
    )


def customer_value_summary(model: SalesModel) -> DataFrame:
    """Return mean, exact median and maximum lifetime sales, and the single-order customer count."""
    totals = materialize(model.sales_per_id().select("total_sales", "total_orders"))
    non_null_count = totals.filter(F.col("total_sales").isNotNull()).count()
    median_positions = [(non_null_count + 1) // 2, non_null_count // 2 + 1]
    lower, upper = order_statistics(totals, ["total_sales"], median_positions)[
        "total_sales"
    ]
    max_sales = F.max("total_sales")
    return totals.agg(
        F.count("*").alias("customers"),
        rounded_mean("total_sales").alias("avg_total"),
        F.lit((lower + upper) / 2 if non_null_count else None)
        .cast("decimal(32,3)")
        .alias("median_total"),
        max_sales.alias("top_total"),
        exact_ratio(max_sales * non_null_count, F.sum("total_sales")).alias(
            "top_to_avg"
        ),
        F.count_if(F.col("total_orders") == 1).alias("single_order_customers"),
    )


def revenue_concentration(model: SalesModel) -> DataFrame:
    """Return the share of customers with above-average sales and their share of revenue."""
    totals = model.sales_per_id().select("total_sales")
    mean = totals.agg(floored_mean("total_sales")).scalar()
    revenue_above = F.zeroifnull(F.sum(F.when(F.col("above"), F.col("total_sales"))))
    return totals.withColumn("above", F.col("total_sales") > mean).agg(
        F.count_if("above").alias("customers_above"),
        percentage(F.count_if("above"), F.count("total_sales")).alias("pct_customers"),
        percentage(revenue_above, F.sum("total_sales")).alias("pct_revenue"),
    )


def top_orders_category_mix(model: SalesModel, n: int = 5) -> DataFrame:
    """Return sales by sub-category for the ``n`` largest orders, at most one per customer."""
    top_orders = (
        best_orders(model)
        .orderBy(*sort_columns(Descending("order_total"), "order_id", "customer_id"))
        .limit(n)
    )
    join_keys = ["customer_id", "order_id"]
    top_order_lines = materialize(
        model.lines_by_order.dropna(subset=join_keys)
        .join(F.broadcast(top_orders), join_keys, "semi")
        .select("product_id", "sales")
    )
    # The product dimension only needs the raw rows for the products in these orders.
    product_ids = top_order_lines.select("product_id").distinct()
    raw = salted_join(
        model.raw, product_ids, "product_id", "semi", model.hot_products, ["row_id"]
    )
    products = replace(model, raw=raw).products("category", "sub_category")
    totals = (
        salted_join(top_order_lines, products, "product_id")
        .groupBy("category", "sub_category")
        .agg(F.sum("sales").alias("total_sales"))
    )
    grand_total = totals.agg(F.sum("total_sales")).scalar()
    return totals.withColumn("pct_sales", percentage(F.col("total_sales"), grand_total))
