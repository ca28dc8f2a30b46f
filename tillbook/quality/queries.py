"""Entry points that profile, audit and validate the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_output_numerics
from tillbook.quality import audits, validation
from tillbook.sources.inputs import read_input
from tillbook.sources.warehouse import Warehouse
from tillbook.star import derive


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the uniqueness of customer and product ids in their dimension tables."""
    raw = read_input(spark, data_dir)
    return audits.dimension_key_audit(
        derive.build_customers(raw), derive.build_products(raw)
    )


def merged_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines deduplicated from multiple raw rows, with the sales amount dropped."""
    return cast_output_numerics(audits.merged_lines_audit(read_input(spark, data_dir)))


def order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with conflicting customer, order date or ship mode values."""
    return audits.order_conflicts(read_input(spark, data_dir))


def join_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true customer totals and ranks with those inflated by duplicate dimension keys."""
    return cast_output_numerics(
        audits.join_inflation_audit(read_input(spark, data_dir))
    )


def validate_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``sales_raw`` into clean and quarantine tables and return the quarantined rows."""
    warehouse = Warehouse.scratch(spark)
    validation.validate_sales_rows(read_input(spark, data_dir), warehouse)
    quarantined = warehouse.table(validation.QUARANTINE_TABLE).read()
    return quarantined.select("row_id", "order_id", "reasons")
