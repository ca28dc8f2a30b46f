"""Streaming jobs that compare incoming order lines with static historical data.

The required history is persisted per customer when the job is first initialized, and each
micro-batch looks up only the customers it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import MONEY, floored_mean
from tillbook.operators.selection import first_per_group, find_new_rows
from tillbook.operators.skew import find_hot_keys, salted_join
from tillbook.reports.lifecycle import single_order_customers
from tillbook.sources.warehouse import BY_ORDER_MONTH, Warehouse, hash_partitioning
from tillbook.star.derive import build_order_lines, round_amounts
from tillbook.streaming.base import StreamJob


class LargeLineAlerts(StreamJob):
    """Emit an alert for each new order line whose sales exceed the historical mean.

    ``is_record`` flags lines that also exceed ``previous_best``, the customer's historical maximum.
    """

    name = "large_line_alerts"

    def __init__(self, warehouse: Warehouse, history: DataFrame):
        super().__init__(warehouse)
        mean, self._known, self._bests = map(
            self.state, ("mean", "large_lines", "best_lines")
        )
        mean.create_if_absent(
            build_order_lines(history).agg(floored_mean("sales").alias("sales"))
        )
        self._threshold = F.lit(mean.read().first().sales).cast(MONEY)
        self._known.create_if_absent(
            self._large_lines(history), partitioning=BY_ORDER_MONTH
        )
        max_sales = round_amounts(history).groupBy("customer_id").agg(F.max("sales"))
        self._bests.create_if_absent(
            max_sales.toDF("customer_id", "previous_best"),
            partitioning=hash_partitioning(warehouse.spark, "customer_id"),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        large_lines = self._large_lines(batch)
        new_lines = find_new_rows(
            large_lines, self._known.read(self._known.partitions_of(batch))
        )
        hot_keys = find_hot_keys(batch, "customer_id")
        alerts = salted_join(
            new_lines, self._bests.matching(batch), "customer_id", "left", hot_keys
        )
        is_record = F.coalesce(F.col("sales") > F.col("previous_best"), F.lit(False))
        self.output.append_unseen(
            alerts.withColumn("is_record", is_record), label, BY_ORDER_MONTH
        )

    def _large_lines(self, df: DataFrame) -> DataFrame:
        return build_order_lines(df).filter(F.col("sales") > self._threshold)


class SecondPurchases(StreamJob):
    """Emit one row for each customer with a single historical order who orders again.

    The row holds the earliest new order and is updated if an earlier one arrives late.
    """

    name = "second_purchases"

    def __init__(self, warehouse: Warehouse, history: DataFrame):
        super().__init__(warehouse)
        self._watched = self.state("watched")
        self._watched.create_if_absent(
            single_order_customers(history).toDF(
                "customer_id", "first_order_id", "first_order_date"
            ),
            partitioning=hash_partitioning(warehouse.spark, "customer_id"),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        orders = batch.select(
            "customer_id",
            F.col("order_id").alias("second_order_id"),
            F.col("placed_at").alias("second_placed_at"),
        ).dropna()
        repeat_orders = salted_join(
            orders, self._watched.matching(orders), "customer_id"
        ).filter(F.col("second_order_id") != F.col("first_order_id"))
        if self.output.exists():
            repeat_orders = repeat_orders.unionByName(
                self.output.matching(orders).drop("days_between")
            )
        self.output.upsert(self._earliest(repeat_orders), "customer_id", label)

    @staticmethod
    def _earliest(repeat_orders: DataFrame) -> DataFrame:
        group_keys = ["customer_id", "first_order_id", "first_order_date"]
        earliest = first_per_group(
            repeat_orders, group_keys, ["second_placed_at", "second_order_id"]
        )
        return earliest.select(
            *group_keys,
            "second_order_id",
            "second_placed_at",
            F.datediff(F.to_date("second_placed_at"), "first_order_date").alias(
                "days_between"
            ),
        )
