"""Test helpers for building small input tables, comparing results and injecting job failures."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillbook.operators.skew import MIN_ROWS_SETTING
from tillbook.schema import AMOUNT_COLUMNS, DATE_COLUMNS, INTEGER_COLUMNS, SALES_COLUMNS
from tillbook.sources.csv_files import EXPORT_HEADERS
from tillbook.sources.files import Folder
from tillbook.sources.inputs import INPUT_COLUMNS

TIME_COLUMNS = ("received_at", "placed_at", "changed_at")
SEQUENCE_COLUMNS = ("file_id", "record_no", "import_no", "delivery_id", "change_id")
HEADER = ",".join(EXPORT_HEADERS)

# Force the large-table code paths: salt hot keys and disable automatic broadcast joins.
LARGE_TABLE_SETTINGS = {
    MIN_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# This row is synthetic, as are all names and addresses in these tests.
DEFAULT_ROW = {
    "row_id": 1,
    "order_id": "O1",
    "order_date": "2016-03-01",
    "ship_date": "2018-12-01",
    "ship_mode": "Ground",
    "customer_id": "C1",
    "customer_name": "Ada",
    "segment": "Household",
    "country": "Velmorand",
    "city": "Alder",
    "state": "Alderia",
    "postal_code": "01234",
    "region": "East",
    "product_id": "P1",
    "category": "Interiors",
    "sub_category": "Desks",
    "product_name": "Desk",
    "sales": "10",
    "quantity": 1,
    "discount": "0",
    "profit": "1",
}


def row(**overrides):
    """Return the default sales row merged with ``overrides``, parsing amounts, dates and times."""
    converters = {
        **dict.fromkeys(AMOUNT_COLUMNS, Decimal),
        **dict.fromkeys(DATE_COLUMNS, date.fromisoformat),
        **dict.fromkeys(TIME_COLUMNS, datetime.fromisoformat),
    }
    return {
        name: (
            converters[name](str(value))
            if name in converters and value is not None
            else value
        )
        for name, value in (DEFAULT_ROW | overrides).items()
    }


def make_csv_record(**overrides):
    """Return the default row as a CSV record, with ``overrides`` inserted verbatim."""
    return ",".join(str((DEFAULT_ROW | overrides)[name]) for name in SALES_COLUMNS)


def make_export_rows(file_id, *records):
    """Build the ``sales_csv`` rows for a file containing ``records``."""
    return [
        {
            "file_id": file_id,
            "record_no": record_no,
            "content": record.encode("latin-1"),
        }
        for record_no, record in enumerate(records, start=1)
    ]


def parse_csv_record(record):
    """Return the field values of a CSV record, or None if it is malformed."""
    field_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    if not re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", record):
        return None
    fields = re.findall(f"({field_pattern}),", record + ",")
    return [
        value[1:-1].replace('""', '"') if '"' in value else value for value in fields
    ]


def reference_parse_csv(text):
    """Yield each data record's starting line number, raw text and values (None if malformed)."""
    lines = text.split("\n")[:-1]
    num_columns = len(parse_csv_record(lines[0].removesuffix("\r")) or ())
    start = 1
    while start < len(lines):
        end = start + 1
        num_quotes = lines[start].count('"')
        while num_quotes % 2 and end < len(lines):
            end, num_quotes = end + 1, num_quotes + lines[end].count('"')
        values = parse_csv_record("\n".join(lines[start:end]).removesuffix("\r"))
        if values is None or len(values) != num_columns:
            end, values = start + 1, None
        yield start + 1, "\n".join(lines[start:end]).removesuffix("\r"), values
        start = end


def make_arrow_table(rows, table_name="sales_raw"):
    types = {
        "content": pa.binary(),
        **dict.fromkeys(TIME_COLUMNS, pa.timestamp("us")),
        **dict.fromkeys(SEQUENCE_COLUMNS, pa.int64()),
    }
    if table_name != "sales_text":
        types |= dict.fromkeys(INTEGER_COLUMNS, pa.int64())
        types |= dict.fromkeys(DATE_COLUMNS, pa.date32())
        types |= dict.fromkeys(AMOUNT_COLUMNS, pa.decimal128(18, 4))
    schema = pa.schema(
        [(name, types.get(name, pa.string())) for name in INPUT_COLUMNS[table_name]]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark, rows, table_name="sales_raw"):
    return spark.createDataFrame(make_arrow_table(rows, table_name))


def write_data_dir(data_dir, **tables):
    """Write each input table to ``data_dir`` as Parquet; unspecified tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in INPUT_COLUMNS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    return float(f"{value:.15g}") if isinstance(value, float | Decimal) else value


def _as_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def collect_rows(table):
    """Collect a DataFrame or Arrow table as tuples in row order, converting decimals to floats."""
    return list(
        zip(
            *[
                map(_normalize_value, column.to_pylist())
                for column in _as_arrow(table).columns
            ]
        )
    )


def row_multiset(table):
    return Counter(collect_rows(table))


def assert_matches_sql(result, sql, data_dir):
    actual = _as_arrow(result)
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    extra = row_multiset(actual) - row_multiset(expected)
    missing = row_multiset(expected) - row_multiset(actual)
    assert not extra and not missing, (extra.most_common(3), missing.most_common(3))


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_while_writing(table_name):
    """Fail the table's commit after its data files are written, and expect the block to raise."""
    original_write_text = Folder.write_text

    def failing_write_text(folder, name, text):
        if folder.path.endswith(f"/{table_name}"):
            raise OSError("stopped by the test")
        original_write_text(folder, name, text)

    with mock.patch.object(Folder, "write_text", failing_write_text):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
