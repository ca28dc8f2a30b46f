"""Test the command-line interface."""

import pytest

from tests.support import make_dataframe, row, collect_rows, write_data_dir
from tillbook.cli import available_queries, main
from tillbook.sources.csv_files import write_sales_csv


def test_lists_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == available_queries().keys()


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])


def test_stream_correct_and_report_commands_end_to_end(spark, warehouse, tmp_path):
    drop_folder = str(tmp_path / "drop")
    write_sales_csv(
        make_dataframe(spark, [row(), row(row_id=2, customer_id="C2")]), drop_folder
    )
    correction = row(
        change_id=1, changed_at="2018-01-01", change_type="upsert", sales=70
    )
    delivery = row(
        delivery_id=1, received_at="2018-01-02", placed_at="2018-01-02", order_id="O2"
    )
    data_dir = write_data_dir(
        tmp_path, sales_corrections=[correction], sales_feed=[delivery]
    )

    main(["stream", "drop-folder", drop_folder, warehouse.root])
    main(["correct", f"{data_dir}/sales_corrections.parquet", warehouse.root])
    main(
        ["stream", "second-purchases", f"{data_dir}/sales_feed.parquet", warehouse.root]
    )
    main(["report", warehouse.root])

    assert warehouse.table("second_purchases").read().first().second_order_id == "O2"
    report_df = warehouse.table("reports/top_customers").read()
    assert collect_rows(report_df.select("customer_id", "total_sales")) == [
        ("C1", 70),
        ("C2", 10),
    ]
