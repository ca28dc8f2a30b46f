"""Incremental loads from the sales feed into the order-line and customer tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.steps import monthly_batches
from tillbook.schema import CUSTOMER_ATTRIBUTES
from tillbook.sources.warehouse import (
    BY_ORDER_MONTH,
    Table,
    Warehouse,
    hash_partitioning,
)
from tillbook.star.derive import build_order_lines, keyed_customers

LINES_TABLE = "order_lines"
LOAD_LOG_TABLE = "order_line_loads"
LOAD_LOG_COLUMNS = {
    "load_month": "date",
    "delivered": "bigint",
    "inserted": "bigint",
    "table_rows": "bigint",
}


def _build_log_entry(spark: SparkSession, **values: date | int) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        *[
            F.lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in LOAD_LOG_COLUMNS.items()
        ]
    )


def store_order_lines(warehouse: Warehouse, raw: DataFrame) -> Table:
    """Create the order-line table from ``raw``, partitioned by order month, unless it exists."""
    lines = warehouse.table(LINES_TABLE)
    lines.create_if_absent(build_order_lines(raw), partitioning=BY_ORDER_MONTH)
    return lines


def _aggregate_log_by_month(entries: DataFrame) -> DataFrame:
    return entries.groupBy("load_month").agg(
        F.max("delivered").alias("delivered"),
        F.sum("inserted").alias("inserted"),
        F.max("table_rows").alias("table_rows"),
    )


def append_new_lines(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append the feed in batches by arrival month, skipping duplicates, and return the load log.

    Each batch checks for duplicates only in the order-month partitions it touches. Logged batches
    are skipped, and a batch interrupted after writing its lines is logged on the next run. A month
    with new deliveries is reloaded, and its single log entry then covers both loads.
    """
    lines = warehouse.table(LINES_TABLE)
    load_log = warehouse.table(LOAD_LOG_TABLE)
    table_rows = None
    for batch in monthly_batches(feed, "received_at", "delivery_id"):
        if load_log.holds(batch.label):
            continue
        previous_label = lines.last_labels().get(str(batch.month), batch.label)
        is_logged = previous_label == batch.label or load_log.holds(previous_label)
        unlogged_count = 0 if is_logged else lines.read(label=previous_label).count()
        new_lines = lines.append_unseen(
            build_order_lines(batch.rows), batch.label, BY_ORDER_MONTH
        )
        inserted_count = new_lines.count()
        table_rows = (
            lines.read().count() if table_rows is None else table_rows + inserted_count
        )
        inserted_count += unlogged_count
        counts = {
            "delivered": batch.size,
            "inserted": inserted_count,
            "table_rows": table_rows,
        }
        entry = _build_log_entry(warehouse.spark, load_month=batch.month, **counts)
        load_log.merge(entry, _aggregate_log_by_month, batch.label)
    return (
        load_log.read()
        if load_log.exists()
        else _build_log_entry(warehouse.spark).limit(0)
    )


def store_customers(customers: Table, raw: DataFrame) -> None:
    """Write one row per customer id, with the tracking columns ``upsert_customers`` requires."""
    initial_rows = keyed_customers(raw).withColumns(
        {
            "placed_at": F.lit(None).cast("timestamp_ntz"),
            "delivery_id": F.lit(None).cast("bigint"),
            "first_stored": F.struct(*CUSTOMER_ATTRIBUTES),
        }
    )
    customers.replace(
        initial_rows, partitioning=hash_partitioning(customers.spark, "customer_id")
    )


def _get_latest_per_customer(rows: DataFrame) -> DataFrame:
    # Nulls sort first in a struct, so rows without a timestamp rank below rows with one, and rows
    # from the initial load (which also lack a delivery id) rank lowest.
    latest = F.max(F.struct("placed_at", "delivery_id", *CUSTOMER_ATTRIBUTES))
    return (
        rows.groupBy("customer_id")
        .agg(latest.alias("latest"), F.max("first_stored").alias("first_stored"))
        .select("customer_id", "latest.*", "first_stored")
    )


def upsert_customers(customers: Table, feed: DataFrame) -> DataFrame:
    """Upsert each customer in ``feed`` with their latest order's attributes and return the table.

    Each row tracks its source delivery, so merges are idempotent and feeds may arrive out of order.
    ``status`` is relative to the initial load: ``inserted``, ``updated`` or ``unchanged``.
    """
    null_baseline = F.lit(None).cast(customers.read().schema["first_stored"].dataType)
    updates = feed.dropna(subset=["customer_id"]).withColumn(
        "first_stored", null_baseline
    )
    customers.merge(_get_latest_per_customer(updates), _get_latest_per_customer)
    status = (
        F.when(F.col("first_stored").isNull(), "inserted")
        .when(F.col("first_stored") == F.struct(*CUSTOMER_ATTRIBUTES), "unchanged")
        .otherwise("updated")
    )
    return customers.read().select(
        "customer_id", *CUSTOMER_ATTRIBUTES, status.alias("status")
    )
