"""Queries must avoid recomputation and keep task sizes bounded as the input grows."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    row_multiset,
    make_dataframe,
    row,
    settings,
    write_data_dir,
)
from tillbook.reports import queries, sql
from tillbook.session import ROWS_PER_TASK_SETTING
from tillbook.star.derive import TABLE_BUILDERS, keyed_products
from tillbook.star.model import SalesModel


def sales_rows(count):
    """Generate rows with duplicates, null IDs, shared order IDs and conflicting attributes."""
    rows = [
        row(
            order_id=f"O{i // 3}" if i % 41 else None,
            customer_id=f"C{i // 5 % 60}" if i % 43 else None,
            region=("East", "West", None)[i % 7 % 3],
            product_id=f"P{i % 70}" if i % 47 else None,
            sub_category=("Desks", "Lamps", None)[i % 11 % 3],
            sales=i if i % 13 else None,
        )
        for i in range(count * 9 // 10)
    ]
    return rows + rows[: count // 10]


def rows_with_a_hot_order(count=2400):
    """Generate skewed sales rows, a quarter of which share one placeholder order ID."""
    rows = sales_rows(count)
    rows[::4] = [record | {"order_id": "unknown"} for record in rows[::4]]
    return rows


@pytest.fixture
def tasks_by_key(spark, as_if_large, tmp_path, capsys, monkeypatch):
    """Provide a runner that validates a query and returns its partition counts by shuffle key.

    The query runs on 2,400 rows by default, with a target of 100 rows per task.
    """
    data_dir = write_data_dir(tmp_path, sales_raw=sales_rows(2400))
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def explain_and_write(df):
        df.explain("formatted")
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(explain_and_write))

    def run(query, rows=None):
        if rows:
            write_data_dir(data_dir, sales_raw=rows)
        with settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
            result = query(spark, data_dir)
            result.explain("formatted")
            assert_matches_sql(
                result, getattr(sql, f"{query.__name__.upper()}_SQL"), data_dir
            )
        plans, partition_counts = re.sub(r"#\d+L?", "", capsys.readouterr().out), {}
        for keys, num_partitions in re.findall(
            r"hashpartitioning\((.*?), (\d+)\)", plans
        ):
            partition_counts.setdefault(keys, set()).add(int(num_partitions))
        return partition_counts

    return run


def filter_order_shuffles(partition_counts):
    return {
        keys: counts for keys, counts in partition_counts.items() if "order_id" in keys
    }


def test_scorecard_aggregates_with_bounded_task_size(tasks_by_key):
    partition_counts = tasks_by_key(queries.customer_scorecard)
    assert filter_order_shuffles(partition_counts) == {"order_id, _orderless": {24}}


def test_scorecard_as_written_aggregates_with_bounded_task_size(tasks_by_key):
    partition_counts = tasks_by_key(queries.customer_scorecard_as_written)
    assert filter_order_shuffles(partition_counts) == {"order_id, _orderless": {24}}


def test_top_customers_aggregates_with_bounded_task_size(tasks_by_key):
    partition_counts = tasks_by_key(queries.top_customers)
    assert filter_order_shuffles(partition_counts) == {"order_id, _orderless": {24}}


def test_top_customers_as_written_aggregates_with_bounded_task_size(tasks_by_key):
    partition_counts = tasks_by_key(queries.top_customers_as_written)
    assert filter_order_shuffles(partition_counts) == {"order_id, _orderless": {24}}


SALTED_SHUFFLES = {"order_id, _orderless, _piece": {24}}
TWO_STAGE_SHUFFLES = SALTED_SHUFFLES | {"customer_id, order_id, _orderless": {24}}


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_scorecard_bounds_task_size_with_skewed_order(tasks_by_key):
    partition_counts = tasks_by_key(queries.customer_scorecard, rows_with_a_hot_order())
    assert filter_order_shuffles(partition_counts) == TWO_STAGE_SHUFFLES


def test_salted_order_totals_match_unsalted_totals(spark, as_if_large):
    hot_key_duplicates = [row(order_id="unknown"), row(order_id=None)] * 200
    raw = make_dataframe(spark, rows_with_a_hot_order(2000) + hot_key_duplicates)
    expected = SalesModel(raw).order_sales.dropna(subset="order_id")
    with settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        for model in (SalesModel(raw), SalesModel(raw).shared()):
            actual = model.order_sales.dropna(subset="order_id").select(
                expected.columns
            )
            assert actual.dtypes == expected.dtypes and row_multiset(
                actual
            ) == row_multiset(expected)
            assert max_partition_rows(model.lines_by_order) < 150


def test_scorecard_as_written_joins_totals_with_bounded_task_size(tasks_by_key):
    partition_counts = tasks_by_key(
        queries.customer_scorecard_as_written, rows_with_a_hot_order()
    )
    assert partition_counts["customer_id, _salt"] == {24}
    assert filter_order_shuffles(partition_counts) == TWO_STAGE_SHUFFLES


def test_top_customers_detects_skew_using_actual_partition_count(tasks_by_key):
    bulk_order = [row(order_id="bulk", sales=i) for i in range(40)]
    partition_counts = tasks_by_key(
        queries.top_customers, sales_rows(2360) + bulk_order
    )
    assert filter_order_shuffles(partition_counts) == TWO_STAGE_SHUFFLES


def test_top_customers_as_written_bounds_task_size_with_skewed_order(tasks_by_key):
    partition_counts = tasks_by_key(
        queries.top_customers_as_written, rows_with_a_hot_order()
    )
    assert partition_counts["customer_id, _salt"] == {24}
    assert filter_order_shuffles(partition_counts) == TWO_STAGE_SHUFFLES


@pytest.mark.parametrize("make_rows", [sales_rows, rows_with_a_hot_order])
def test_shuffle_partitions_are_not_coalesced_into_oversized_tasks(
    spark, as_if_large, make_rows
):
    raw = make_dataframe(spark, make_rows(2400))
    cores = spark.sparkContext.defaultParallelism
    with settings(
        spark, {ROWS_PER_TASK_SETTING: "100", "spark.sql.shuffle.partitions": "200"}
    ):
        for model in (SalesModel(raw), SalesModel(raw).shared()):
            assert max_partition_rows(model.lines_by_order) < 150
            assert 24 <= model.lines_by_order.rdd.getNumPartitions() < 24 + cores


def test_top_customers_as_written_salts_skewed_order_with_enough_partitions(
    spark, tasks_by_key
):
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        partition_counts = tasks_by_key(
            queries.top_customers_as_written, rows_with_a_hot_order()
        )
    assert filter_order_shuffles(partition_counts) == TWO_STAGE_SHUFFLES
