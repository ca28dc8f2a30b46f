"""Entry points for the approximate reports over a data directory's ``sales_raw``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.estimates import distinct, dominant, quantiles
from tillbook.functions.money import cast_output_numerics
from tillbook.sources.inputs import read_input
from tillbook.sources.warehouse import Warehouse
from tillbook.star.model import read_model


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and merge them to estimate distinct ids by region and year."""
    sketch_table = Warehouse.scratch(spark).table("monthly_sketches")
    sketch_table.replace(distinct.monthly_sketches(read_input(spark, data_dir)))
    return cast_output_numerics(distinct.roll_up_sketches(sketch_table.read()))


def approx_customer_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to approximate sales quartiles, without a full ranking."""
    return cast_output_numerics(
        quantiles.approx_customer_quartiles(read_model(spark, data_dir))
    )


def approx_line_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line sales per sub-category."""
    return quantiles.approx_line_percentiles(read_model(spark, data_dir))


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for a large share of all rows."""
    return cast_output_numerics(
        dominant.find_heavy_hitters(read_input(spark, data_dir))
    )
