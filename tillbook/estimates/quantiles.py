"""Approximate quartiles and percentiles from mergeable sketches, without a global sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.reports.value import lifetime_sales
from tillbook.star.model import SalesModel

# The rank error of an estimate over n values is at most n / ACCURACY.
ACCURACY = 10_000

LINE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_customer_quartiles(model: SalesModel) -> DataFrame:
    """Assign customers to approximate sales quartiles; 1 is highest, and ties share a quartile."""
    totals = lifetime_sales(model)
    total = F.col("total_sales").cast("double")
    boundaries = totals.agg(
        F.percentile_approx(total, [0.25, 0.5, 0.75], ACCURACY)
    ).scalar()
    quartile_index = sum((total <= boundaries[index]).cast("int") for index in range(3))
    return totals.withColumn("quartile", 1 + quartile_index)


def approx_line_percentiles(model: SalesModel) -> DataFrame:
    """Estimate p50, p90 and p99 of line sales per sub-category, without interpolation."""
    percentiles = F.percentile_approx(
        F.col("sales").cast("double"), list(LINE_PERCENTILES.values()), ACCURACY
    )
    return (
        model.with_products(model.lines.dropna(subset=["sales"]), "sub_category")
        .groupBy("sub_category")
        .agg(
            F.count("*").alias("lines"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(LINE_PERCENTILES)
            ],
        )
    )
