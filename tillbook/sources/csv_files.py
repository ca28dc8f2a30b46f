"""Write folders of CSV files and read them back, failing on any malformed record.

To load valid records and quarantine the rest instead, see ``tillbook.plans.load``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.csv import LATIN_1, display_name
from tillbook.functions.parsing import PARSERS, parse_bigint
from tillbook.schema import DATE_COLUMNS, INTEGER_COLUMNS, SALES_COLUMNS, SchemaError
from tillbook.sources import csv_records
from tillbook.sources.export_files import file_lines, read_export_records
from tillbook.sources.scratch import materialize

EXPORT_HEADERS = tuple(display_name(name) for name in SALES_COLUMNS)
EXPORT_DATE_FORMAT = "M/d/yyyy"

# Quotes are doubled instead of escaped with a backslash, and whitespace is preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Parse integers as bigint so that every exported number can be read back.
EXPORT_PARSERS = PARSERS | dict.fromkeys(INTEGER_COLUMNS, parse_bigint)


class MalformedCsvError(ValueError):
    """Raised when a record has invalid quoting or a different field count than its header."""


def write_sales_csv(
    sales: DataFrame,
    path: str,
    *,
    encoding: str = LATIN_1,
    append: bool = False,
    rows_per_file: int = 500_000,
) -> None:
    """Export the 21 sales columns as CSV files with display headers. Nothing is overwritten.

    Nulls and empty strings both become empty fields, and characters unsupported by ``encoding``
    become ``?``. File size is capped because most readers cannot split a file with quoted newlines.
    """
    formatted_dates = {
        name: F.date_format(name, EXPORT_DATE_FORMAT) for name in DATE_COLUMNS
    }
    (
        sales.withColumns(formatted_dates)
        .select(*[F.col(name).try_cast("string") for name in SALES_COLUMNS])
        .toDF(*EXPORT_HEADERS)
        .write.mode("append" if append else "errorifexists")
        .options(
            **_DIALECT, header=True, encoding=encoding, maxRecordsPerFile=rows_per_file
        )
        .csv(path)
    )


def read_sales_csv(
    spark: SparkSession, path: str, *, encoding: str = LATIN_1
) -> DataFrame:
    """Read CSV exports as the typed sales table, matching each file's columns by normalized name.

    Records are never silently dropped or misaligned. A missing or duplicate column raises a
    ``SchemaError``, and a malformed record a ``MalformedCsvError``; both identify the file. Empty
    lines and repeated headers are skipped. ``encoding`` must be ASCII-compatible for commas, quotes
    and line endings.
    """
    records = read_export_records(spark, path)
    headers = materialize(csv_records.file_headers(records, encoding))
    if bad := headers.filter("NOT accepted").orderBy("file_id").first():
        errors = [
            f"{kind} columns: {bad[kind]}"
            for kind in ("missing", "repeated")
            if bad[kind]
        ]
        raise SchemaError(f"{bad.file_id}: {'; '.join(errors)}")
    validated = materialize(
        csv_records.judge_records(records, headers, encoding, EXPORT_PARSERS)
    )
    if (
        bad := csv_records.bad_lines(validated, headers)
        .orderBy("file_id", "line_no")
        .first()
    ):
        raise MalformedCsvError(f"{bad.file_id}, line {bad.line_no}: {bad.reason}")
    return csv_records.loadable_rows(validated)


def stream_sales_csv(
    spark: SparkSession, path: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream the lines of files arriving in a folder, for ``DropFolderLoader``.

    Each micro-batch contains whole files up to ``bytes_per_batch``, or a single larger file.
    """
    return file_lines(
        spark.readStream.option("maxBytesPerTrigger", bytes_per_batch), path
    )
