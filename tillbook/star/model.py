"""The sales model: the fact and dimension tables that reports read, and the joins between them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import TOTAL, exact_ratio
from tillbook.functions.ordering import sort_struct, unpack_sort_struct
from tillbook.operators.skew import HotKeys, find_hot_keys, salted_join
from tillbook.schema import LINE_COLUMNS, require_columns
from tillbook.session import get_fixed_task_count, get_task_count
from tillbook.sources.inputs import read_input
from tillbook.sources.scratch import materialize
from tillbook.star import derive


class Counting(StrEnum):
    """How a line is counted when its customer or product id has several dimension rows."""

    KEYED = "keyed"
    """Once: dimensions are first deduplicated to one row per id. Totals match actual sales."""

    AS_WRITTEN = "as_written"
    """Once per dimension row, as in a plain SQL join on the id. The fan-out inflates totals."""


def count_orders(lines: DataFrame) -> Column:
    """Return an aggregate expression that counts the distinct order ids in ``lines``."""
    return F.count_distinct(*derive.order_key(lines))


def sales_per_order(lines: DataFrame) -> DataFrame:
    """Aggregate lines by customer id and ``salted_order_key``, including those with null ids."""
    return lines.groupBy("customer_id", *derive.salted_order_key(lines)).agg(
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.count("*").alias("lines"),
        F.count("sales").alias("priced_lines"),
        F.max("sales").alias("largest_line"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def _sum_preserving_type(df: DataFrame, column: str) -> Column:
    return F.sum(column).cast(df.schema[column].dataType)


def _merge_salted_orders(partial_aggs: DataFrame, task_count: int) -> DataFrame:
    """Merge partial order aggregates, keeping a salt to spread ids shared by many customers."""
    group_cols = ["customer_id", *derive.order_key(partial_aggs)]
    sum_cols = ("sales", "profit", "lines", "priced_lines")
    return (
        partial_aggs.repartition(task_count, *group_cols)
        .groupBy(*group_cols)
        .agg(
            *[
                _sum_preserving_type(partial_aggs, name).alias(name)
                for name in sum_cols
            ],
            F.max("largest_line").alias("largest_line"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min(derive.SALT_COLUMN).alias(derive.SALT_COLUMN),
        )
    )


def _aggregate_orders_by_customer(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _sum_preserving_type(orders, "sales").alias("total_sales"),
            _sum_preserving_type(orders, "profit").alias("total_profit"),
            F.count("order_id").alias("total_orders"),
            exact_ratio(F.sum("sales"), F.sum("priced_lines")).alias("avg_line_sales"),
            F.max("last_date").alias("last_order_date"),
        )
    )


def sales_per_customer(lines: DataFrame) -> DataFrame:
    """Return sales, profit, order count, average line sales and last order date per customer id."""
    return _aggregate_orders_by_customer(sales_per_order(lines))


def multiply_by_copies(column: str) -> Column:
    """Multiply an amount column by ``copies``, the join fan-out factor."""
    return (F.col(column) * F.col("copies")).cast(TOTAL)


@dataclass(frozen=True)
class SalesModel:
    """Order lines with the customer and product dimensions for a given counting mode.

    Reports are written once against this class. For pure aggregations, duplicate dimension rows
    are collapsed into a ``copies`` factor, so lines never fan out before a shuffle.

    Tables are derived lazily from ``raw`` and so cannot go stale, unless they are supplied by
    name in ``stored``.
    """

    raw: DataFrame
    counting: Counting = Counting.KEYED
    stored: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        require_columns(self.raw)
        if self.counting not in Counting:
            raise ValueError(f"unknown way of counting: {self.counting!r}")

    @property
    def is_keyed(self) -> bool:
        """Whether every id has exactly one dimension row."""
        return self.counting == Counting.KEYED

    @cached_property
    def lines(self) -> DataFrame:
        """The fact table."""
        return self._table("order_lines")

    @cached_property
    def lines_by_order(self) -> DataFrame:
        """The fact table, pre-partitioned where possible so grouping by order needs no shuffle."""
        if "order_lines" in self.stored:
            return self.by_order(self._lines_to_shuffle)
        return derive.build_lines_by_order(self.raw, self._raw_rows)

    def by_order(self, df: DataFrame) -> DataFrame:
        """Repartition ``df``, which must have the ``order_key`` columns, like ``lines_by_order``."""
        return derive.by_order(df, self._raw_rows)

    def sum_and_count_orders(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        count_alias: str,
        **amounts: Column,
    ) -> DataFrame:
        """Count orders and sum ``amounts`` per group. ``df`` must be partitioned with ``by_order``.

        Salted orders are pre-aggregated within their partitions, so only partial sums are shuffled.
        """
        df = df.withColumns(amounts)
        sums = [F.sum(name).alias(name) for name in amounts]
        if derive.SALT_COLUMN in df.columns:
            partial_aggs = df.groupBy(*group_cols, *derive.salted_order_key(df)).agg(
                *sums
            )
            df = partial_aggs.repartition(
                self._order_tasks, *group_cols, *derive.order_key(df)
            )
            sums = [
                _sum_preserving_type(partial_aggs, name).alias(name) for name in amounts
            ]
        return df.groupBy(*group_cols).agg(count_orders(df).alias(count_alias), *sums)

    @cached_property
    def lines_with_copies(self) -> DataFrame | None:
        """The lines before deduplication, for callers that deduplicate in their own shuffle.

        None if the lines are stored, or if duplicates are so skewed that they must be dropped first.
        """
        df = self.rounded_rows().select(*LINE_COLUMNS)
        key_cols = ["order_id", "sales"]
        if "order_lines" in self.stored or find_hot_keys(df, key_cols, self._raw_rows):
            return None
        return df

    def customers(self, *attributes: str) -> DataFrame:
        """Return the id and ``attributes`` of the customer dimension for this counting mode."""
        name = "keyed_customers" if self.is_keyed else "customers"
        if self.is_keyed and name not in self.stored:
            return derive.keyed_customers(self.raw, attributes)
        return self._table(name).select("customer_id", *attributes)

    def products(self, *attributes: str) -> DataFrame:
        """Return the id and ``attributes`` of the product dimension for this counting mode."""
        name = "keyed_products" if self.is_keyed else "products"
        return self._table(name).select("product_id", *attributes)

    @cached_property
    def order_sales(self) -> DataFrame:
        """``sales_per_order`` with each line counted once and salted orders merged."""
        if "order_sales" in self.stored:
            return self.stored["order_sales"]
        totals = sales_per_order(self.lines_by_order)
        return (
            _merge_salted_orders(totals, self._order_tasks)
            if derive.SALT_COLUMN in totals.columns
            else totals
        )

    @cached_property
    def customer_sales(self) -> DataFrame:
        """``sales_per_customer`` with each line counted once."""
        if "customer_sales" in self.stored:
            return self.stored["customer_sales"]
        return _aggregate_orders_by_customer(self.order_sales)

    def shared(self) -> "SalesModel":
        """Return a model with lines, order and customer sales materialized for reuse by reports."""
        model = (
            self
            if "order_lines" in self.stored
            else self._storing("order_lines", self.lines)
        )
        model = model._storing("order_sales", model.order_sales)
        return model._storing("customer_sales", model.customer_sales)

    @cached_property
    def hot_customers(self) -> HotKeys:
        """The skewed customer ids that need salting in a join."""
        return find_hot_keys(self.raw, "customer_id", self._raw_rows, self._tasks)

    @cached_property
    def hot_products(self) -> HotKeys:
        """The skewed product ids that need salting in a join."""
        return find_hot_keys(self.raw, "product_id", self._raw_rows, self._tasks)

    def latest_order_date(self) -> Column:
        """Return the latest order date in the extract as a scalar subquery."""
        return self.raw.agg(F.max("order_date")).scalar()

    def rounded_rows(self) -> DataFrame:
        """Return rounded raw rows, skipping the dedup shuffle for duplicate-insensitive queries."""
        return derive.round_amounts(self.raw)

    def customer_groups(self, *attributes: str) -> DataFrame:
        """Return each distinct (customer id, attributes) with its dimension row count, ``copies``."""
        return self._with_copies(self.customers(*attributes))

    def customer_ids(self, *attributes: str) -> DataFrame:
        """Return one row per customer id, with the ``attributes`` that sort first and ``copies``."""
        if self.is_keyed:
            return self.customer_groups(*attributes)
        return (
            self.customers(*attributes)
            .groupBy("customer_id")
            .agg(
                F.min(sort_struct(*attributes)).alias("least"),
                F.count("*").alias("copies"),
            )
            .select("customer_id", *unpack_sort_struct("least", *attributes), "copies")
        )

    def describe_customers(self, top_n_df: DataFrame, *attributes: str) -> DataFrame:
        """Enrich a small top-n result with customer ``attributes``, placed after the id.

        The ids are pushed down as a scan filter, so only those customers' rows are compared.
        """
        top_n_df = materialize(top_n_df)
        (ids,) = top_n_df.agg(F.collect_list("customer_id")).first()
        dimension = self.customer_ids(*attributes).filter(
            F.col("customer_id").isin(ids)
        )
        return dimension.drop("copies").join(top_n_df, "customer_id", "right")

    def with_customers(
        self, facts: DataFrame, *attributes: str, how: str = "inner"
    ) -> DataFrame:
        """Join customer attributes to ``facts``: one row per matching customer row."""
        dimension = self.customers(*attributes)
        return salted_join(
            facts, dimension, "customer_id", how, self.hot_customers, tasks=self._tasks
        )

    def with_products(
        self, facts: DataFrame, *attributes: str, how: str = "inner"
    ) -> DataFrame:
        """Join product attributes to ``facts``: one row per matching product row."""
        dimension = self.products(*attributes)
        return salted_join(
            facts, dimension, "product_id", how, self.hot_products, tasks=self._tasks
        )

    def with_customer_groups(self, facts: DataFrame, *attributes: str) -> DataFrame:
        """Like ``with_customers``, but collapse duplicate matches into a ``copies`` count."""
        groups = self.customer_groups(*attributes)
        return salted_join(
            facts, groups, "customer_id", hot_keys=self.hot_customers, tasks=self._tasks
        )

    def with_product_groups(self, facts: DataFrame, *attributes: str) -> DataFrame:
        """Like ``with_products``, but collapse duplicate matches into a ``copies`` count."""
        groups = self._with_copies(self.products(*attributes))
        return salted_join(
            facts, groups, "product_id", hot_keys=self.hot_products, tasks=self._tasks
        )

    def product_groups_by_order(self, *attributes: str) -> DataFrame:
        """Apply ``with_product_groups`` to the lines and partition the result by order.

        The join runs first, so that one shuffle serves both deduplication and grouping by order.
        """
        joined = self.by_order(
            self.with_product_groups(self._lines_to_shuffle, *attributes)
        )
        return joined if "order_lines" in self.stored else joined.distinct()

    def totals_per_group(self, *attributes: str) -> DataFrame:
        """Return ``customer_sales`` per distinct (customer id, attributes), scaled by ``copies``."""
        return self._with_sales(self.customer_groups(*attributes))

    def totals_per_id(self, *attributes: str) -> DataFrame:
        """Return ``customer_sales`` for each row of ``customer_ids``, scaled by ``copies``."""
        return self._with_sales(self.customer_ids(*attributes))

    def sales_per_id(self) -> DataFrame:
        """Return ``totals_per_id`` without attributes, which needs no join in keyed mode."""
        return self.customer_sales if self.is_keyed else self.totals_per_group()

    @cached_property
    def _raw_rows(self) -> int:
        return self.raw.count()

    @cached_property
    def _tasks(self) -> int:
        return get_task_count(self.raw.sparkSession, self._raw_rows)

    @cached_property
    def _order_tasks(self) -> int:
        return get_fixed_task_count(self.raw.sparkSession, self._raw_rows)

    @cached_property
    def _lines_to_shuffle(self) -> DataFrame:
        """The stored lines, or else the raw lines with duplicates, prepared for ``by_order``."""
        has_duplicates = "order_lines" not in self.stored
        df = self.rounded_rows().select(*LINE_COLUMNS) if has_duplicates else self.lines
        return derive.with_order_key(df, self._raw_rows)

    def _storing(self, name: str, df: DataFrame) -> "SalesModel":
        return SalesModel(
            self.raw, self.counting, {**self.stored, name: materialize(df)}
        )

    def _table(self, name: str) -> DataFrame:
        return (
            self.stored[name]
            if name in self.stored
            else derive.TABLE_BUILDERS[name](self.raw)
        )

    def _with_copies(self, dimension: DataFrame) -> DataFrame:
        if self.is_keyed:
            return dimension.withColumn("copies", F.lit(1))
        non_null_df = dimension.dropna(subset=dimension.columns[0])
        return non_null_df.groupBy(*dimension.columns).agg(F.count("*").alias("copies"))

    def _with_sales(self, groups: DataFrame) -> DataFrame:
        # In keyed mode both sides are unique and co-partitioned by id, so the join needs no shuffle.
        hot_keys, task_count = (
            ({}, None) if self.is_keyed else (self.hot_customers, self._tasks)
        )
        return (
            salted_join(
                groups,
                self.customer_sales,
                "customer_id",
                hot_keys=hot_keys,
                tasks=task_count,
            )
            .withColumns(
                {
                    name: multiply_by_copies(name)
                    for name in ("total_sales", "total_profit")
                }
            )
            .drop("copies")
        )


def read_model(
    spark: SparkSession, data_dir: str, counting_mode: Counting = Counting.KEYED
) -> SalesModel:
    """Build the sales model from the ``sales_raw`` table in ``data_dir``."""
    return SalesModel(read_input(spark, data_dir), counting_mode)
