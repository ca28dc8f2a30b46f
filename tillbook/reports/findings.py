"""Summary of the key findings from the main reports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.ordering import Descending, SortKey, key_name, sort_columns
from tillbook.reports import markets, orders, summaries
from tillbook.star.model import SalesModel


def _build_top_finding(
    finding: str, report: DataFrame, subject: str, key: SortKey
) -> DataFrame:
    measure = key_name(key)
    top_row = (
        report.dropna(subset=measure).orderBy(*sort_columns(key, subject)).limit(1)
    )
    return top_row.select(F.lit(finding), subject, F.col(measure).cast("double"))


def _build_summary_findings(summary: DataFrame, **findings: str) -> DataFrame:
    measures = [
        F.col(column).cast("double").alias(name) for name, column in findings.items()
    ]
    unpivoted = summary.select(*measures).unpivot(
        [], list(findings), "finding", "value"
    )
    return unpivoted.select("finding", F.lit(None), "value")


def key_findings(model: SalesModel) -> DataFrame:
    """Return each main report's key metrics as ``finding``, nullable ``subject`` and ``value``.

    Covers the top and bottom customer, the largest order, the top category in the largest orders,
    the top region, and the customer value distribution. Ties are broken by ``subject`` ascending.
    """
    model = model.shared()
    totals = model.sales_per_id()
    by_sales = Descending("total_sales")
    order_totals = orders.whole_orders(model)
    categories = (
        summaries.top_orders_category_mix(model)
        .groupBy("category")
        .agg(F.sum("total_sales").alias("total_sales"))
    )
    findings = [
        _build_top_finding("top_customer", totals, "customer_id", by_sales),
        _build_top_finding("bottom_customer", totals, "customer_id", "total_sales"),
        _build_top_finding(
            "largest_order", order_totals, "order_id", Descending("order_total")
        ),
        _build_top_finding(
            "top_category_in_largest_orders", categories, "category", by_sales
        ),
        _build_top_finding(
            "top_region", markets.regional_performance(model), "region", by_sales
        ),
        _build_summary_findings(
            summaries.customer_value_summary(model),
            average_customer_value="avg_total",
            median_customer_value="median_total",
            single_order_customers="single_order_customers",
        ),
        _build_summary_findings(
            summaries.revenue_concentration(model),
            pct_customers_above_average="pct_customers",
            pct_revenue_from_above_average="pct_revenue",
        ),
    ]
    return reduce(DataFrame.union, findings).toDF("finding", "subject", "value")
