"""Entry points for validating, casting and exporting the input tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_output_numerics
from tillbook.sources import csv_files
from tillbook.sources.inputs import read_input
from tillbook.sources.scratch import create_scratch_folder


def csv_folder_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``sales_raw`` as a folder of Latin-1 CSV files and read that folder back."""
    export_path = f"{create_scratch_folder(spark, 'export')}/sales"
    csv_files.write_sales_csv(read_input(spark, data_dir), export_path)
    return cast_output_numerics(csv_files.read_sales_csv(spark, export_path))
