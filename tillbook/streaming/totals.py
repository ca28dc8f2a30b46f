"""Streaming jobs that maintain running totals. Each deduplicates order lines across batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.schema import LINE_COLUMNS
from tillbook.sources.warehouse import (
    BY_ORDER_MONTH,
    Partitioning,
    Warehouse,
    hash_partitioning,
)
from tillbook.star.derive import build_order_lines, round_amounts
from tillbook.streaming.base import StreamJob


class CustomerTotalsStream(StreamJob):
    """Maintain each customer's line count, exact order count, sales, profit and last order date.

    Each micro-batch looks up only its own orders and customers, and upserts only those totals.
    """

    name = "live_customer_totals"

    def process(self, batch: DataFrame, label: str) -> None:
        spark = self.warehouse.spark
        new_lines = self.state("lines").append_unseen(
            build_order_lines(batch.dropna(subset=["customer_id"])),
            label,
            BY_ORDER_MONTH,
        )
        new_orders = self.state("orders").append_unseen(
            new_lines.select("customer_id", "order_id").dropna().distinct(),
            label,
            hash_partitioning(spark, "order_id"),
        )
        increments = new_lines.select(
            "customer_id",
            F.lit(1).alias("lines"),
            F.lit(0).alias("total_orders"),
            F.col("sales").alias("total_sales"),
            F.col("profit").alias("total_profit"),
            F.col("order_date").alias("last_order_date"),
        ).unionByName(
            new_orders.select("customer_id", F.lit(1).alias("total_orders")),
            allowMissingColumns=True,
        )
        if self.output.exists():
            increments = increments.unionByName(self.output.matching(new_lines))
        self.output.upsert(self._add_up(increments), "customer_id", label)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        sum_columns = ("lines", "total_orders", "total_sales", "total_profit")
        return df.groupBy("customer_id").agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.max("last_order_date").alias("last_order_date"),
        )


class DailyRegionSalesStream(StreamJob):
    """Aggregate line count, sales and profit by ``placed_at`` date and delivery region.

    Rows delayed beyond ``allowed_delay`` or missing a timestamp are quarantined in ``set_aside``.
    Lateness is computed from each row's own timestamps, so results do not depend on batching.
    """

    name = "daily_region_sales"

    def __init__(
        self, warehouse: Warehouse, allowed_delay: timedelta = timedelta(hours=48)
    ):
        super().__init__(warehouse)
        self.allowed_delay = allowed_delay
        self.set_aside = self.table("late_deliveries")

    def process(self, batch: DataFrame, label: str) -> None:
        delay = F.col("received_at") - F.col("placed_at")
        is_on_time = F.coalesce(delay <= F.lit(self.allowed_delay), F.lit(False))
        self.set_aside.append(batch.filter(~is_on_time), label)
        lines = round_amounts(batch.filter(is_on_time)).select(
            "placed_at", "region", *LINE_COLUMNS
        )
        new_lines = self.state("lines").append_unseen(
            lines.distinct(),
            label,
            Partitioning("month", "trunc(date(placed_at), 'month')"),
        )
        increments = new_lines.select(
            F.to_date("placed_at").alias("day"),
            "region",
            F.lit(1).alias("lines"),
            F.col("sales").alias("total_sales"),
            F.col("profit").alias("total_profit"),
        )
        self.output.merge(self._add_up(increments), self._add_up, label)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        sum_columns = ("lines", "total_sales", "total_profit")
        return df.groupBy("day", "region").agg(
            *[F.sum(name).alias(name) for name in sum_columns]
        )


class TopCustomersStream(StreamJob):
    """Maintain the top ``places`` customers by sales for each order month.

    Refunds reduce totals, so any customer can re-enter the top N. All monthly totals are therefore
    kept in state, and rankings are recomputed from them for the months affected by each batch.
    """

    name = "monthly_top_customers"
    _BY_MONTH = Partitioning("order_month", "month")

    def __init__(self, warehouse: Warehouse, places: int = 5):
        super().__init__(warehouse)
        self.places = places

    def process(self, batch: DataFrame, label: str) -> None:
        valid_lines = build_order_lines(
            batch.dropna(subset=["customer_id", "order_date", "sales"])
        )
        increments = (
            self.state("lines")
            .append_unseen(valid_lines, label, BY_ORDER_MONTH)
            .select(
                F.trunc("order_date", "month").alias("month"),
                "customer_id",
                F.col("sales").alias("total_sales"),
            )
        )
        totals = self.state("totals")
        totals.merge(self._add_up(increments), self._add_up, label, self._BY_MONTH)
        affected_months = totals.partitions_of(increments)
        top_customers = self._boards(totals.read(affected_months))
        if not self.output.create_if_absent(top_customers, label, self._BY_MONTH):
            self.output.replace_partitions(top_customers, affected_months, label)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("month", "customer_id").agg(
            F.sum("total_sales").alias("total_sales")
        )

    def _boards(self, totals: DataFrame) -> DataFrame:
        # Spark applies the top-N filter per task before the shuffle, keeping window inputs small.
        month_window = Window.partitionBy("month")
        row_number = F.row_number().over(
            month_window.orderBy(F.desc("total_sales"), "customer_id")
        )
        top_customers = totals.withColumn("place", row_number).filter(
            F.col("place") <= self.places
        )
        rank = F.rank().over(month_window.orderBy(F.desc("total_sales")))
        return top_customers.select(*totals.columns, rank.alias("rank"))
