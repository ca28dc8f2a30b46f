"""Test reading and exporting CSV files. Records are synthetic; some are deliberately malformed."""

import random
from datetime import date

import pytest

from tests.support import (
    HEADER,
    row_multiset,
    make_csv_record,
    make_dataframe,
    row,
    collect_rows,
    settings,
)
from tillbook.schema import SchemaError
from tillbook.sources.csv_files import (
    MalformedCsvError,
    read_sales_csv,
    write_sales_csv,
)


def write_file(path, *records, line_end="\n"):
    path.write_bytes("".join(record + line_end for record in records).encode("latin-1"))
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_latin_1_file_without_altering_text(spark, tmp_path, line_end):
    record = make_csv_record(
        order_date="11/8/2015",
        customer_name=" Ren\xe9e\xa0Elm\\",
        product_name='"14"" frame,\noak"',
        sales="oops",
    )
    sales_df = read_sales_csv(
        spark, write_file(tmp_path / "a.csv", HEADER, record, line_end=line_end)
    )
    columns = [
        "order_date",
        "customer_name",
        "postal_code",
        "product_name",
        "sales",
        "profit",
    ]
    assert collect_rows(sales_df.select(columns)) == [
        (date(2015, 11, 8), " Renée\xa0Elm\\", "01234", '14" frame,\noak', None, 1)
    ]


@pytest.mark.parametrize(
    ("header", "message"),
    [
        (HEADER.replace(",Quantity", ""), "missing columns: quantity"),
        (HEADER + ",order-id", "repeated columns: order_id"),
        (HEADER + ",Sales", "repeated columns: sales"),
    ],
)
def test_invalid_header_raises_with_column_name(spark, tmp_path, header, message):
    with pytest.raises(SchemaError, match=message):
        read_sales_csv(spark, write_file(tmp_path / "a.csv", header))


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    write_file(tmp_path / "a.csv", HEADER, make_csv_record())
    reordered_header = HEADER.replace("Sales,Quantity", " Quantity , Sales").upper()
    write_file(
        tmp_path / "b.csv", reordered_header, make_csv_record(sales=2, quantity=30)
    )
    sales_df = read_sales_csv(spark, str(tmp_path))
    assert sorted(collect_rows(sales_df.select("sales", "quantity"))) == [
        (10, 1),
        (30, 2),
    ]


@pytest.mark.parametrize(
    ("city", "reason"), [('"Alder', "bad_quoting"), ("Al,der", "field_count")]
)
def test_malformed_record_raises_with_file_and_line_number(
    spark, tmp_path, city, reason
):
    records = [
        make_csv_record(),
        make_csv_record(city=city),
        *[make_csv_record(product_name='"a,b"')] * 8,
    ]
    with pytest.raises(MalformedCsvError, match=f"a.csv, line 3: {reason}"):
        read_sales_csv(spark, write_file(tmp_path / "a.csv", HEADER, *records))


def test_long_multiline_field_is_read_as_single_value(spark, tmp_path):
    name = "\n".join([make_csv_record(row_id=999)] * 500)
    records = [make_csv_record(), make_csv_record(row_id=2, product_name=f'"{name}"')]
    sales_df = read_sales_csv(spark, write_file(tmp_path / "a.csv", HEADER, *records))
    assert sorted(collect_rows(sales_df.select("row_id", "product_name"))) == [
        (1, "Desk"),
        (2, name),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_repeated_round_trips_preserve_extreme_values(spark, tmp_path, ansi):
    texts = [
        "\r",
        "a\rb",
        "\n",
        "\0",
        "a\0b",
        '""',
        '\\"',
        "\\",
        ",",
        "\t",
        "\x85",
        "x" * 10**6,
    ]
    rows = [
        *[row(row_id=i, product_name=text) for i, text in enumerate(texts)],
        row(
            row_id=2**63 - 1,
            quantity=-(2**63),
            sales="99999999999999.9999",
            profit="-0.0001",
        ),
        row(order_date="0001-01-01", ship_date="9999-12-31"),
    ]
    sales_df = original_df = make_dataframe(spark, rows)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for round_trip in ("first", "second"):
            write_sales_csv(sales_df, str(tmp_path / round_trip))
            sales_df = read_sales_csv(spark, str(tmp_path / round_trip))
            assert row_multiset(sales_df) == row_multiset(original_df)


def test_export_writes_expected_bytes(spark, tmp_path):
    sales_row = row(
        customer_name="Renée Ω", segment=None, product_name='14" frame, oak'
    )
    write_sales_csv(
        make_dataframe(spark, [sales_row]).coalesce(1), str(tmp_path / "out")
    )
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    assert csv_path.read_bytes().splitlines() == [
        b"Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,"
        b"City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,"
        b"Quantity,Discount,Profit",
        b"1,O1,3/1/2016,12/1/2018,Ground,C1,Ren\xe9e ?,,Velmorand,Alder,Alderia,01234,East,P1,"
        b'Interiors,Desks,"14"" frame, oak",10.0000,1,0.0000,1.0000',
    ]
