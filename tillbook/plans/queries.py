"""Entry points that run a warehouse job on a data directory, starting from an empty warehouse.

The warehouse is temporary. To persist the tables, call the job with your own ``Warehouse``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import cast_output_numerics
from tillbook.plans import analysis, deliveries
from tillbook.plans.analysis import Source
from tillbook.sources.inputs import input_path, read_input
from tillbook.sources.warehouse import Warehouse


def run_sales_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on ``sales_csv`` and return the row count of each table and report."""
    records_path = input_path(data_dir, "sales_csv")
    output_path = Warehouse.scratch(spark).root
    return analysis.run_sales_analysis(
        spark, records_path, output_path, source=Source.RECORDS
    )


def append_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order lines, append ``sales_feed`` in monthly batches and return the load log."""
    warehouse = Warehouse.scratch(spark)
    deliveries.store_order_lines(warehouse, read_input(spark, data_dir))
    return deliveries.append_new_lines(
        warehouse, read_input(spark, data_dir, "sales_feed")
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per customer, upsert from ``sales_feed`` and return the resulting table."""
    customers = Warehouse.scratch(spark).table("current_customers")
    deliveries.store_customers(customers, read_input(spark, data_dir))
    return deliveries.upsert_customers(
        customers, read_input(spark, data_dir, "sales_feed")
    )
