"""The input tables of a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import SALES_COLUMNS, require_columns

INPUT_COLUMNS = {
    "sales_raw": SALES_COLUMNS,
    "sales_csv": ("file_id", "record_no", "content"),
    "sales_text": ("import_no", *SALES_COLUMNS),
    "sales_feed": ("delivery_id", "received_at", "placed_at", *SALES_COLUMNS),
    "sales_corrections": ("change_id", "changed_at", "change_type", *SALES_COLUMNS),
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, table: str = "sales_raw"
) -> DataFrame:
    """Read an input table, failing fast if a required column is missing."""
    return require_columns(
        spark.read.parquet(input_path(data_dir, table)), INPUT_COLUMNS[table]
    )
