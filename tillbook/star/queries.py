"""Entry points that derive the star schema tables from a data folder's ``sales_raw``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_output_numerics
from tillbook.sources.inputs import read_input
from tillbook.star import derive


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: distinct combinations of customer, segment and address."""
    return derive.build_customers(read_input(spark, data_dir))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: distinct combinations of product id and attributes."""
    return derive.build_products(read_input(spark, data_dir))


def build_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: distinct order lines with amounts rounded to the cent."""
    return cast_output_numerics(derive.build_order_lines(read_input(spark, data_dir)))


def keyed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer id, so that joins do not fan out."""
    return derive.keyed_customers(read_input(spark, data_dir))


def keyed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product id, so that joins do not fan out."""
    return derive.keyed_products(read_input(spark, data_dir))
