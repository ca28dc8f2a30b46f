"""Test warehouse jobs for failure recovery, idempotency and out-of-order input."""

from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    row_multiset,
    make_dataframe,
    row,
    collect_rows,
    stopped_while_writing,
)
from tillbook.plans import analysis, deliveries, sql
from tillbook.sources.inputs import read_input

OUTPUTS = [*analysis.TABLES, *[f"reports/{name}" for name in analysis.REPORTS]]


def get_table_versions(warehouse, table_names):
    tables = {name: warehouse.table(name) for name in table_names}
    return {name: table.version() for name, table in tables.items() if table.exists()}


def make_change_row(change_id, change_type, **overrides):
    return row(
        change_id=change_id,
        changed_at="2018-01-01",
        change_type=change_type,
        **overrides,
    )


def test_incremental_loads_keep_one_log_entry_per_month(spark, warehouse):
    feed_rows = [
        row(delivery_id=i, received_at="2018-01-09", order_id=f"O{i}") for i in range(3)
    ]
    deliveries.append_new_lines(
        warehouse, make_dataframe(spark, feed_rows[:1], "sales_feed")
    )
    with stopped_while_writing(deliveries.LOAD_LOG_TABLE):
        deliveries.append_new_lines(
            warehouse, make_dataframe(spark, feed_rows[:2], "sales_feed")
        )
    load_log_df = deliveries.append_new_lines(
        warehouse, make_dataframe(spark, feed_rows, "sales_feed")
    )
    assert collect_rows(load_log_df) == [(date(2018, 1, 1), 3, 3, 3)]


def test_retrying_failed_loads_does_not_lose_or_duplicate_lines(
    spark, warehouse, awkward_dir
):
    lines_table = deliveries.store_order_lines(
        warehouse, read_input(spark, awkward_dir)
    )
    feed_df = read_input(spark, awkward_dir, "sales_feed")
    for table_name in (deliveries.LINES_TABLE, deliveries.LOAD_LOG_TABLE):
        with stopped_while_writing(table_name):
            deliveries.append_new_lines(warehouse, feed_df)
    for _ in range(2):
        load_log_df = deliveries.append_new_lines(warehouse, feed_df)
        assert_matches_sql(load_log_df, sql.APPEND_NEW_LINES_SQL, awkward_dir)
    assert set(row_multiset(lines_table.read()).values()) == {1}


def test_customer_upsert_is_idempotent_and_order_independent(
    spark, warehouse, awkward_dir
):
    customers_table = warehouse.table("current")
    deliveries.store_customers(customers_table, read_input(spark, awkward_dir))
    feed_df = read_input(spark, awkward_dir, "sales_feed")
    initial_count = customers_table.read().count()
    with stopped_while_writing("current"):
        deliveries.upsert_customers(customers_table, feed_df)
    assert customers_table.read().count() == initial_count
    for batch_filter in (
        "delivery_id % 2 = 1",
        "delivery_id % 2 = 0",
        "delivery_id % 2 = 1",
    ):
        merged_df = deliveries.upsert_customers(
            customers_table, feed_df.filter(batch_filter)
        )
    assert_matches_sql(merged_df, sql.UPSERT_CUSTOMERS_SQL, awkward_dir)
