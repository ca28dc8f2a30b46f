"""End-to-end analysis pipeline: load CSV exports and write tables, sixteen reports and audits."""

import logging
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans import star_schema
from tillbook.plans.load import load_sales_csv, load_whole_files
from tillbook.plans.raw_sales import RAW_TABLE, CorrectedSales
from tillbook.plans.steps import fingerprint, for_each_concurrently
from tillbook.quality.profiles import table_row_counts
from tillbook.reports import customers, markets, orders, trends
from tillbook.sources.export_files import read_export_records
from tillbook.sources.warehouse import Warehouse
from tillbook.star.derive import TABLE_BUILDERS, STAR_TABLES
from tillbook.star.model import Counting

log = logging.getLogger(__name__)

# Schedule the slowest reports first so that they do not become stragglers.
REPORTS = {
    "customer_running_sales": orders.customer_running_sales,
    "customer_scorecard": customers.customer_scorecard,
    "customer_ranking": customers.customer_ranking,
    "lines_above_average": orders.lines_above_average,
    "customer_excess_over_average": customers.customer_excess_over_average,
    "top_line_per_customer": orders.top_line_per_customer,
    "top_order_per_customer": orders.top_order_per_customer,
    "category_profitability": markets.category_profitability,
    "regional_performance": markets.regional_performance,
    "yearly_sales": trends.yearly_sales,
    "customers_above_average": customers.customers_above_average,
    "top_ranked_customers": customers.top_ranked_customers,
    "customer_totals": customers.customer_totals,
    "top_customers": customers.top_customers,
    "bottom_customers": customers.bottom_customers,
    "single_order_customers": customers.single_order_customers,
}
TABLES = (RAW_TABLE, *STAR_TABLES)


class Source(StrEnum):
    """Supported input formats for the analysis."""

    CSV = "csv"
    """CSV files. Malformed records are quarantined."""

    WHOLE_CSV = "whole-csv"
    """CSV files. A file with any malformed record is rejected entirely."""

    RECORDS = "records"
    """Raw CSV records stored as a Parquet table."""

    TABLE = "table"
    """Typed sales rows stored as a Parquet table."""


def _load_if_changed(warehouse: Warehouse, path: str, source: Source) -> None:
    """Load the input unless its file paths, sizes and modification times match the last extract."""
    spark = warehouse.spark
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    extract_id = f"{source} {files.agg(fingerprint('path', 'length', 'modificationTime')).first()[0]}"
    if CorrectedSales(warehouse).has_extract(extract_id):
        return
    match source:
        case Source.CSV:
            load_sales_csv(read_export_records(spark, path), warehouse, extract_id)
        case Source.WHOLE_CSV:
            load_whole_files(read_export_records(spark, path), warehouse, extract_id)
        case Source.RECORDS:
            load_sales_csv(spark.read.parquet(path), warehouse, extract_id)
        case Source.TABLE:
            star_schema.store_raw(warehouse, spark.read.parquet(path), extract_id)


def _write_row_count_audit(warehouse: Warehouse, stage: str, label: str) -> None:
    audit = warehouse.table(f"audits/row_counts_{stage}")
    if not audit.holds(label):
        audit.replace(star_schema.stored_row_counts(warehouse), label)


def _write_reports(warehouse: Warehouse, counting: Counting, label: str) -> None:
    report_tables = {name: warehouse.table(f"reports/{name}") for name in REPORTS}
    pending = [name for name, table in report_tables.items() if not table.holds(label)]
    if not pending:
        return
    model = star_schema.stored_model(warehouse, counting).shared()

    def write_report(name: str) -> None:
        report_tables[name].replace(REPORTS[name](model), label)
        log.info("wrote report %s", name)

    for_each_concurrently(warehouse.spark, write_report, pending)


def read_outputs(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the current versions of the four tables and sixteen reports, keyed by name."""
    tables = {name: warehouse.table(name).read() for name in TABLES}
    return tables | {
        name: warehouse.table(f"reports/{name}").read() for name in REPORTS
    }


def run_warehouse_analysis(
    warehouse: Warehouse,
    counting: Counting = Counting.KEYED,
    rebuild_stale: bool = False,
) -> DataFrame:
    """Run the post-ingestion steps of ``run_sales_analysis`` on the existing raw table."""
    CorrectedSales(warehouse).compact()
    star_schema.create_star(warehouse, names=list(TABLE_BUILDERS))
    if rebuild_stale:
        star_schema.rebuild_stale_tables(warehouse)
    elif stale := star_schema.stale_tables(warehouse):
        log.warning("reporting on tables from an earlier load: %s", ", ".join(stale))

    versions = [f"{name}@{warehouse.table(name).version()}" for name in TABLES]
    label = " ".join([Counting(counting), *versions])
    _write_row_count_audit(warehouse, "after_setup", label)
    _write_reports(warehouse, counting, label)
    _write_row_count_audit(warehouse, "at_end", label)

    output_type = F.when(F.col("tbl").isin(*TABLES), "table").otherwise("report")
    row_counts = table_row_counts(read_outputs(warehouse))
    return row_counts.select(
        F.col("tbl").alias("output"), output_type.alias("kind"), "rows"
    )


def run_sales_analysis(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    counting: Counting = Counting.KEYED,
    rebuild_stale: bool = False,
    source: Source = Source.CSV,
) -> DataFrame:
    """Load the exports, build the star schema, write all reports and return row counts per output.

    Rerunning after an interruption skips completed steps. New exports replace previous ones;
    rows streamed in and corrections merged since then are always preserved. Existing derived
    tables are reused. Stale ones trigger a warning, or are rebuilt if ``rebuild_stale`` is set.
    """
    warehouse = Warehouse(spark, output_path)
    _load_if_changed(warehouse, input_path, Source(source))
    return run_warehouse_analysis(warehouse, counting, rebuild_stale)
