"""Derive the customer, product and order-line tables from flat sales rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import round_to_cents
from tillbook.operators.selection import first_per_group
from tillbook.operators.skew import find_hot_keys, is_hot, deduplicate_hot_rows
from tillbook.schema import (
    AMOUNT_COLUMNS,
    CUSTOMER_ATTRIBUTES,
    LINE_COLUMNS,
    PRODUCT_ATTRIBUTES,
)
from tillbook.session import get_fixed_task_count, rows_per_task, get_task_count

# Salt that spreads lines with a null order id across tasks; zero for all other lines.
_NULL_ORDER_SALT_COLUMN = "_orderless"
# Salt that spreads the lines of a hot order across tasks; zero for all other lines.
SALT_COLUMN = "_piece"
SALTS_PER_TASK = 16


def round_amounts(raw: DataFrame) -> DataFrame:
    """Round sales, discount and profit to two decimal places, leaving other columns unchanged."""
    return raw.withColumns({name: round_to_cents(name) for name in AMOUNT_COLUMNS})


def build_customers(raw: DataFrame) -> DataFrame:
    """Return distinct combinations of customer, segment and address; an id may have several."""
    return raw.select("customer_id", *CUSTOMER_ATTRIBUTES).distinct()


def build_products(raw: DataFrame) -> DataFrame:
    """Return distinct combinations of product id and attributes; a renamed product has several."""
    return raw.select("product_id", *PRODUCT_ATTRIBUTES).distinct()


def build_order_lines(raw: DataFrame) -> DataFrame:
    """Build the fact table by rounding amounts and then deduplicating lines.

    Rows are therefore duplicates if they differ only below the cent, or in row id, names or address.
    """
    return round_amounts(raw).select(*LINE_COLUMNS).distinct()


def build_lines_by_order(raw: DataFrame, row_count: int | None = None) -> DataFrame:
    """Like ``build_order_lines``, but partitioned for downstream grouping by ``order_key``.

    Duplicate lines share an order, so one shuffle by order serves both deduplication and
    order-level aggregation. ``row_count`` is the number of raw rows, if known.
    """
    row_count = raw.count() if row_count is None else row_count
    lines = with_order_key(round_amounts(raw).select(*LINE_COLUMNS), row_count)
    return by_order(lines, row_count).distinct()


def with_order_key(lines: DataFrame, row_count: int) -> DataFrame:
    """Add the salt columns that ``by_order`` shuffles on. ``row_count`` may be approximate.

    No partial aggregation precedes that shuffle, so a hot order or heavily duplicated line would
    overload one task. If sampling detects skew but the lines fit in a single task, they are
    returned unchanged and ``by_order`` skips the shuffle. For larger inputs, hot rows are
    deduplicated and hot orders are salted by row hash, so that duplicates stay co-located.
    """
    null_order_salt = F.when(F.col("order_id").isNull(), F.hash("sales")).otherwise(0)
    keyed_df = lines.withColumn(_NULL_ORDER_SALT_COLUMN, null_order_salt)
    task_count = get_task_count(lines.sparkSession, row_count)
    hot_orders = find_hot_keys(keyed_df, order_key(keyed_df), row_count, task_count)
    if not hot_orders:
        return keyed_df
    if row_count <= rows_per_task(lines.sparkSession):
        return lines
    hash_bucket = F.pmod(F.xxhash64(*lines.columns), F.lit(SALTS_PER_TASK * task_count))
    salt = F.when(is_hot(order_key(keyed_df), hot_orders), hash_bucket).otherwise(0)
    return deduplicate_hot_rows(keyed_df, row_count, task_count).withColumn(
        SALT_COLUMN, salt
    )


def by_order(lines: DataFrame, row_count: int) -> DataFrame:
    """Repartition ``with_order_key`` output by order, using ``row_count`` to keep tasks small."""
    if _NULL_ORDER_SALT_COLUMN not in lines.columns:
        return lines
    if row_count > rows_per_task(lines.sparkSession):
        return lines.repartition(
            get_fixed_task_count(lines.sparkSession, row_count),
            *salted_order_key(lines)
        )
    # Without an explicit count, AQE coalesces partitions by compressed size. Aggregation needs many
    # times that much memory, so only rely on AQE when the lines would fit in a single task.
    return lines.repartition(*order_key(lines))


def order_key(lines: DataFrame) -> list[str]:
    """Return the columns to group or count orders by, so Spark reuses existing partitioning."""
    return (
        ["order_id", _NULL_ORDER_SALT_COLUMN]
        if _NULL_ORDER_SALT_COLUMN in lines.columns
        else ["order_id"]
    )


def salted_order_key(lines: DataFrame) -> list[str]:
    """Return the shuffle key for ``by_order``: ``order_key`` plus the hot-order salt, if any."""
    return (
        [*order_key(lines), SALT_COLUMN]
        if SALT_COLUMN in lines.columns
        else order_key(lines)
    )


def keyed_customers(
    raw: DataFrame, attributes: Sequence[str] = CUSTOMER_ATTRIBUTES
) -> DataFrame:
    """Return one row per customer id, taken from the first order; ``region`` is the home region.

    Ties within that order are broken attribute by attribute. Columns after the last of
    ``attributes`` cannot affect the result, so they are pruned from the scan.
    """
    last_index = max(map(CUSTOMER_ATTRIBUTES.index, attributes), default=-1)
    return first_per_group(
        raw.filter(F.col("customer_id").isNotNull()),
        by=["customer_id"],
        order=["order_date", "order_id", *CUSTOMER_ATTRIBUTES[: last_index + 1]],
    ).select("customer_id", *attributes)


def keyed_products(raw: DataFrame) -> DataFrame:
    """Return one row per product id, keeping the one whose attributes sort first."""
    return first_per_group(
        raw.filter(F.col("product_id").isNotNull()),
        by=["product_id"],
        order=PRODUCT_ATTRIBUTES,
    )


TABLE_BUILDERS = {
    "customers": build_customers,
    "products": build_products,
    "order_lines": build_order_lines,
    "keyed_customers": keyed_customers,
    "keyed_products": keyed_products,
}
STAR_TABLES = ("customers", "products", "order_lines")
