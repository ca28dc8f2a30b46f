"""Reports on customers' lifetime sales: totals, ranks and shortlists."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import TOTAL, rounded_mean
from tillbook.functions.ordering import Descending, sort_columns
from tillbook.operators.ranking import Ranking, global_rank, global_ranks
from tillbook.operators.selection import above_mean, top_n, top_ranked
from tillbook.sources.scratch import materialize
from tillbook.star.model import SalesModel

BY_SALES = Descending("total_sales")
# Unique key for a report row. A customer id has multiple rows only in as-written counting mode.
ROW_KEY_COLUMNS = ("customer_id", "region", "customer_name", "segment")


def _sort_by_sales_desc(report: DataFrame) -> DataFrame:
    """Sort by sales descending. Including the id avoids partition skew when many totals tie."""
    return report.orderBy(*sort_columns(BY_SALES, "customer_id"))


def customer_totals(model: SalesModel) -> DataFrame:
    """Return each customer's lifetime sales, net of refunds, and order count."""
    totals = model.totals_per_group("customer_name", "segment")
    return _sort_by_sales_desc(
        totals.select(
            "customer_id", "customer_name", "segment", "total_sales", "total_orders"
        )
    )


def customers_above_average(model: SalesModel) -> DataFrame:
    """Return customers whose lifetime sales exceed the unrounded mean across all customers."""
    totals = model.totals_per_group("customer_name", "segment").select(
        "customer_id", "customer_name", "segment", "total_sales"
    )
    return _sort_by_sales_desc(
        above_mean(materialize(totals), "total_sales", "avg_total_sales")
    )


def customer_ranking(model: SalesModel, tiles: int = 4) -> DataFrame:
    """Rank customers by lifetime sales, with rank (1, 1, 3), dense rank (1, 1, 2) and quartile."""
    totals = model.totals_per_group("customer_name", "segment", "region").select(
        "customer_id", "customer_name", "segment", "region", "total_sales"
    )
    ranked = global_rank(
        materialize(totals),
        BY_SALES,
        ROW_KEY_COLUMNS,
        rank="sales_rank",
        dense_rank="dense_rank",
        tile="quartile",
        tiles=tiles,
    )
    return _sort_by_sales_desc(
        ranked.select(*totals.columns, "sales_rank", "dense_rank", "quartile")
    )


def top_ranked_customers(model: SalesModel, k: int = 3) -> DataFrame:
    """Return customers ranked in the top ``k`` by lifetime sales; ties can add extra rows."""
    totals = model.totals_per_group("customer_name", "segment").select(
        "customer_id", "customer_name", "segment", "total_orders", "total_sales"
    )
    return top_ranked(materialize(totals), BY_SALES, k, "rank")


def customer_scorecard(model: SalesModel, tiles: int = 4) -> DataFrame:
    """Return orders, sales, profit, sales and profit ranks, and sales quartile per customer.

    ``avg_order_value`` is the customer's mean sales per order line, not per order.
    """
    totals = model.totals_per_group("customer_name", "segment", "region").select(
        "customer_id",
        "customer_name",
        "segment",
        "region",
        "total_orders",
        F.col("avg_line_sales").alias("avg_order_value"),
        "total_sales",
        "total_profit",
    )
    ranked = global_ranks(
        materialize(totals),
        Ranking(Descending("total_profit"), ["customer_id"], rank="profit_rank"),
        Ranking(
            BY_SALES,
            ROW_KEY_COLUMNS,
            rank="sales_rank",
            tile="sales_quartile",
            tiles=tiles,
        ),
    )
    return _sort_by_sales_desc(
        ranked.select(*totals.columns, "sales_rank", "profit_rank", "sales_quartile")
    )


def top_customers(model: SalesModel, n: int = 5) -> DataFrame:
    """Return the top ``n`` customers by lifetime sales, breaking ties by lowest customer id."""
    top_totals = top_n(
        model.sales_per_id(), BY_SALES, ["customer_id"], n, "rank"
    ).selectExpr(
        "customer_id", "total_orders AS orders", "total_sales", "total_profit", "rank"
    )
    enriched = model.describe_customers(
        top_totals, "customer_name", "segment", "region"
    )
    return _sort_by_sales_desc(enriched).limit(n)


def bottom_customers(model: SalesModel, n: int = 5) -> DataFrame:
    """Return the bottom ``n`` customers by lifetime sales, excluding null totals."""
    totals = model.sales_per_id().filter(F.col("total_sales").isNotNull())
    bottom_totals = top_n(
        totals, "total_sales", ["customer_id"], n, "rank_from_bottom"
    ).selectExpr(
        "customer_id", "total_orders AS orders", "total_sales", "rank_from_bottom"
    )
    enriched = model.describe_customers(bottom_totals, "customer_name", "segment")
    return enriched.orderBy("total_sales", "customer_id").limit(n)


def single_order_customers(model: SalesModel) -> DataFrame:
    """Return customers who placed exactly one order, regardless of its line count."""
    return _sort_by_sales_desc(
        model.totals_per_id("customer_name", "segment", "region")
        .filter(F.col("total_orders") == 1)
        .select(
            "customer_id",
            "customer_name",
            "segment",
            "region",
            F.col("total_orders").alias("order_count"),
            "total_sales",
        )
    )


def customer_excess_over_average(model: SalesModel) -> DataFrame:
    """Rank above-average customers and report how much each exceeds the average.

    Unlike ``customers_above_average``, this compares against the mean rounded to the cent, so
    the reported excess is never zero.
    """
    totals = model.totals_per_id("customer_name", "segment").select(
        "customer_id", "customer_name", "segment", "total_sales"
    )
    totals = materialize(totals)
    customer_count, mean = totals.agg(F.count("*"), rounded_mean("total_sales")).first()
    mean = F.lit(mean).cast(TOTAL)
    above_average = totals.filter(F.col("total_sales") > mean).withColumns(
        {"avg_customer_sales": mean, "above_avg_by": F.col("total_sales") - mean}
    )
    sales_ranking = Ranking(BY_SALES, ["customer_id"], rank="rank")
    return _sort_by_sales_desc(
        global_ranks(above_average, sales_ranking, rows=customer_count)
    )


def customer_shortlists(model: SalesModel, n: int = 5, k: int = 3) -> DataFrame:
    """Return the union of five customer lists, built from a single scan of the order lines.

    ``list`` is ``above_average``, ``top_ranked``, ``excess``, ``top`` or ``bottom``, each using
    the criteria of the corresponding report. Customers with null total sales are excluded.
    """
    group_totals = materialize(
        model.totals_per_group("customer_name", "segment")
        .filter(F.col("total_sales").isNotNull())
        .select("customer_id", "customer_name", "total_sales")
    )
    id_totals = materialize(
        group_totals.groupBy("customer_id").agg(
            F.sum("total_sales").alias("total_sales")
        )
    )
    group_ranks = global_rank(
        group_totals, BY_SALES, ["customer_id", "customer_name"], rank="rank"
    )
    id_ranks = global_rank(id_totals, BY_SALES, ["customer_id"], rank="rank")
    shortlists = {
        "above_average": above_mean(group_ranks, "total_sales", "mean"),
        "top_ranked": top_ranked(group_totals, BY_SALES, k, "rank"),
        "excess": above_mean(id_ranks, "total_sales", "mean", rounded=True),
        "top": top_n(id_totals, BY_SALES, ["customer_id"], n, "rank"),
        "bottom": top_n(id_totals, "total_sales", ["customer_id"], n, "rank"),
    }
    labelled_dfs = [
        df.select(F.lit(name).alias("list"), "customer_id", "total_sales", "rank")
        for name, df in shortlists.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
