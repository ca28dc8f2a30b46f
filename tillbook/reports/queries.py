"""Entry points that run one report on a data directory and return it with primitive numeric types.

Functions ending in ``_as_written`` count each order line once per matching row in the derived
customer or product table, reproducing the fan-out of a plain SQL join on the id. Use them to
reconcile with figures produced by such joins.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_output_numerics
from tillbook.reports import (
    customers,
    findings,
    lifecycle,
    summaries,
    value,
)
from tillbook.sources.inputs import read_input
from tillbook.star.model import Counting, read_model


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime sales and order count."""
    return cast_output_numerics(customers.customer_totals(read_model(spark, data_dir)))


def customers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with above-average lifetime sales."""
    return cast_output_numerics(
        customers.customers_above_average(read_model(spark, data_dir))
    )


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime sales, with rank, dense rank and quartile."""
    return cast_output_numerics(customers.customer_ranking(read_model(spark, data_dir)))


def top_ranked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers ranked in the top three by lifetime sales, including ties."""
    return cast_output_numerics(
        customers.top_ranked_customers(read_model(spark, data_dir))
    )


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, sales, profit, sales and profit ranks, and sales quartile per customer."""
    return cast_output_numerics(
        customers.customer_scorecard(read_model(spark, data_dir))
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the highest lifetime sales."""
    return cast_output_numerics(customers.top_customers(read_model(spark, data_dir)))


def bottom_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the lowest lifetime sales."""
    return cast_output_numerics(customers.bottom_customers(read_model(spark, data_dir)))


def single_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who placed exactly one order."""
    return cast_output_numerics(
        customers.single_order_customers(read_model(spark, data_dir))
    )


def customer_excess_over_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank above-average customers and report how much each exceeds the average."""
    return cast_output_numerics(
        customers.customer_excess_over_average(read_model(spark, data_dir))
    )


def line_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average sales per order line and the share of lines above that average."""
    return cast_output_numerics(
        summaries.line_sales_summary(read_model(spark, data_dir))
    )


def largest_line_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the largest order line with the second largest."""
    return cast_output_numerics(summaries.largest_line_gap(read_model(spark, data_dir)))


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, median and maximum lifetime value, and the single-order customer count."""
    return cast_output_numerics(
        summaries.customer_value_summary(read_model(spark, data_dir))
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers are above average and their share of revenue."""
    return cast_output_numerics(
        summaries.revenue_concentration(read_model(spark, data_dir))
    )


def top_orders_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category breakdown for the five largest of customers' top orders."""
    return cast_output_numerics(
        summaries.top_orders_category_mix(read_model(spark, data_dir))
    )


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top customer, order, category and region, and the customer value distribution."""
    return findings.key_findings(read_model(spark, data_dir))


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue by descending customer sales, flagging the first 80 percent."""
    return cast_output_numerics(value.customer_pareto(read_model(spark, data_dir)))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) quartiles."""
    return cast_output_numerics(value.rfm_scores(read_model(spark, data_dir)))


def customer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customer tiers by repeatedly splitting the above-average group at its mean."""
    return cast_output_numerics(value.customer_value_tiers(read_model(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by month for each monthly acquisition cohort."""
    return cast_output_numerics(lifecycle.cohort_retention(read_model(spark, data_dir)))


def quartile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers for each year-over-year transition between sales quartiles."""
    return cast_output_numerics(
        lifecycle.quartile_migration(read_model(spark, data_dir))
    )


def winback_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-order customers with no new order in ``sales_feed``."""
    feed = read_input(spark, data_dir, "sales_feed")
    return cast_output_numerics(
        lifecycle.winback_candidates(read_model(spark, data_dir), feed)
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers for each day and its trailing 30-day and 365-day windows."""
    return cast_output_numerics(
        lifecycle.rolling_active_customers(read_input(spark, data_dir))
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of customer delivery addresses."""
    return cast_output_numerics(
        lifecycle.customer_address_history(read_input(spark, data_dir))
    )


def customer_totals_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer totals with join fan-out, i.e. multiplied by the customer's address count."""
    model = read_model(spark, data_dir, Counting.AS_WRITTEN)
    return cast_output_numerics(customers.customer_totals(model))


def customers_above_average_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return above-average customers, using totals with join fan-out."""
    model = read_model(spark, data_dir, Counting.AS_WRITTEN)
    return cast_output_numerics(customers.customers_above_average(model))


def customer_ranking_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking with one row per customer and region, using totals with join fan-out."""
    model = read_model(spark, data_dir, Counting.AS_WRITTEN)
    return cast_output_numerics(customers.customer_ranking(model))


def top_ranked_customers_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers ranked in the top three, using totals with join fan-out."""
    model = read_model(spark, data_dir, Counting.AS_WRITTEN)
    return cast_output_numerics(customers.top_ranked_customers(model))


def customer_scorecard_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard with one row per customer and region, using totals with join fan-out."""
    model = read_model(spark, data_dir, Counting.AS_WRITTEN)
    return cast_output_numerics(customers.customer_scorecard(model))


def top_customers_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers, using totals with join fan-out."""
    model = read_model(spark, data_dir, Counting.AS_WRITTEN)
    return cast_output_numerics(customers.top_customers(model))


def bottom_customers_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom five customers, using totals with join fan-out."""
    model = read_model(spark, data_dir, Counting.AS_WRITTEN)
    return cast_output_numerics(customers.bottom_customers(model))


def customer_excess_over_average_as_written(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the excess over the average, computing both from totals with join fan-out."""
    model = read_model(spark, data_dir, Counting.AS_WRITTEN)
    return cast_output_numerics(customers.customer_excess_over_average(model))


def customer_shortlists_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined top, bottom and above-average lists, using totals with join fan-out."""
    model = read_model(spark, data_dir, Counting.AS_WRITTEN)
    return cast_output_numerics(customers.customer_shortlists(model))
