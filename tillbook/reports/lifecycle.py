"""Customer lifecycle reports: acquisition, retention, migration and churn.

Windows partitioned by customer run only after aggregating to one row per day, month or year, so
the number of calendar periods bounds the window partition size, even for the largest customer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import percentage
from tillbook.functions.ordering import Descending, sort_struct
from tillbook.operators.ranking import tile_of
from tillbook.operators.running import running_totals
from tillbook.operators.selection import first_per_group
from tillbook.operators.skew import salted_join
from tillbook.schema import ADDRESS_COLUMNS, LINE_COLUMNS
from tillbook.sources.scratch import materialize
from tillbook.star.derive import build_order_lines
from tillbook.star.model import SalesModel


def order_id_range(df: DataFrame) -> DataFrame:
    """Return each customer's minimum and maximum order id and earliest order date."""
    return (
        df.dropna(subset=["customer_id", "order_id"])
        .groupBy("customer_id")
        .agg(
            F.min("order_id").alias("least_order_id"),
            F.max("order_id").alias("greatest_order_id"),
            F.min("order_date").alias("earliest_date"),
        )
    )


def single_order_customers(raw: DataFrame) -> DataFrame:
    """Return customers who have exactly one order, with its id and earliest date."""
    return (
        order_id_range(raw)
        .filter(F.col("least_order_id") == F.col("greatest_order_id"))
        .select(
            "customer_id",
            F.col("least_order_id").alias("order_id"),
            F.col("earliest_date").alias("order_date"),
        )
    )


def winback_candidates(model: SalesModel, feed: DataFrame) -> DataFrame:
    """Return win-back campaign targets: single-order customers with no new order in ``feed``.

    A replay of the original order does not count as a new purchase. Each row includes the product
    id of that order's highest-value line.
    """
    has_no_new_order = F.col("least_order_id").isNull() | (
        (F.col("least_order_id") == F.col("order_id"))
        & (F.col("greatest_order_id") == F.col("order_id"))
    )
    order_keys = ["customer_id", "order_id"]
    lapsed = (
        single_order_customers(model.raw)
        .join(order_id_range(feed), "customer_id", "left")
        .filter(has_no_new_order)
        .select("customer_id")
    )
    lines = model.raw.select(*LINE_COLUMNS).dropna(subset=order_keys)
    line_sort_key = sort_struct(Descending("sales"), "product_id")
    orders = (
        build_order_lines(
            salted_join(lines, lapsed, "customer_id", "semi", model.hot_customers)
        )
        .groupBy(*order_keys)
        .agg(
            F.min("order_date").alias("order_date"),
            F.sum("sales").alias("order_total"),
            F.min_by("product_id", line_sort_key).alias("top_product_id"),
        )
    )
    return (
        model.customer_ids("customer_name", "segment", "region")
        .drop("copies")
        .join(orders, "customer_id")
        .withColumn(
            "days_inactive", F.datediff(model.latest_order_date(), "order_date")
        )
    )


def cohort_retention(model: SalesModel) -> DataFrame:
    """Return active customers, retention and sales by month for each monthly acquisition cohort."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = (
        model.lines.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("sales").alias("sales"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales")
        )
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("bigint").alias("months_since"),
        "cohort_size",
        "active_customers",
        percentage(F.col("active_customers"), F.col("cohort_size")).alias(
            "retention_pct"
        ),
        "total_sales",
    )


def quartile_migration(model: SalesModel, tiles: int = 4) -> DataFrame:
    """Count customers for each year-over-year transition between sales quartiles.

    Quartile 0 represents a year in which the customer had no sales.
    """
    yearly_sales = materialize(
        model.lines.dropna(subset=["customer_id", "order_date", "sales"])
        .groupBy("customer_id", F.year("order_date").alias("year"))
        .agg(F.sum("sales").alias("sales"))
    )
    # One row per calendar year, so it is safe to broadcast.
    customers_per_year = yearly_sales.groupBy("year").count()
    quartiles = (
        running_totals(yearly_sales, ["year"], [Descending("sales"), "customer_id"])
        .join(F.broadcast(customers_per_year), "year")
        .withColumn("quartile", tile_of(F.col("position"), F.col("count"), tiles))
    )

    def transition(year: Column, start: Column, end: Column) -> Column:
        return F.struct(year.alias("year"), start.alias("start"), end.alias("end"))

    year = F.col("year")
    quartile = F.col("quartile")
    no_sales = F.lit(0).cast("bigint")
    transitions = F.array(
        transition(year, no_sales, quartile), transition(year + 1, quartile, no_sales)
    )
    year_range = yearly_sales.agg(F.array(F.min("year"), F.max("year"))).scalar()
    return (
        quartiles.select("customer_id", F.inline(transitions))
        .filter((year > year_range[0]) & (year <= year_range[1]))
        .groupBy("customer_id", "year")
        .agg(F.max("start").alias("from_quartile"), F.max("end").alias("to_quartile"))
        .groupBy("year", "from_quartile", "to_quartile")
        .agg(F.count("*").alias("customers"))
    )


def rolling_active_customers(
    raw: DataFrame, lookbacks: Sequence[int] = (1, 30, 365)
) -> DataFrame:
    """Return exact daily counts of customers who ordered within each lookback window (in days).

    Each order date starts an active interval that ends after the lookback or at the customer's
    next order date, whichever comes first. A cumulative sum of start (+1) and end (-1) events
    avoids joining each order to 365 days.
    """
    date_window = Window.partitionBy("customer_id").orderBy("order_date")
    order_dates = (
        raw.select("customer_id", "order_date")
        .dropna()
        .distinct()
        .select(
            "order_date",
            F.lead("order_date").over(date_window).alias("next_date"),
            F.lag("order_date")
            .over(date_window)
            .isNull()
            .cast("int")
            .alias("is_first"),
        )
    )

    def build_event(
        day: Column, new_customers: Column, deltas: dict[int, int]
    ) -> Column:
        delta_columns = [
            F.lit(deltas.get(days, 0)).alias(f"active_{days}") for days in lookbacks
        ]
        return F.struct(
            day.alias("day"), new_customers.alias("new_customers"), *delta_columns
        )

    start_event = build_event(
        F.col("order_date"), F.col("is_first"), dict.fromkeys(lookbacks, 1)
    )
    end_events = [
        build_event(
            F.least(F.date_add("order_date", days), "next_date"), F.lit(0), {days: -1}
        )
        for days in lookbacks
    ]
    active_columns = [f"active_{days}" for days in lookbacks]
    daily_deltas = (
        order_dates.select(F.inline(F.array(start_event, *end_events)))
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in ("new_customers", *active_columns)])
    )
    date_spine = (
        raw.dropna(subset=["customer_id"])
        .agg(F.sequence(F.min("order_date"), F.max("order_date")).alias("days"))
        .select(F.explode("days").alias("day"))
    )
    running_sums = [
        F.sum(name).over(Window.orderBy("day")).alias(name) for name in active_columns
    ]
    filled_deltas = date_spine.join(daily_deltas, "day", "left").fillna(0)
    return filled_deltas.select("day", "new_customers", *running_sums)


def customer_address_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer delivery addresses, with no gaps or overlaps.

    ``valid_to`` is exclusive, and null for the current version. If a customer has multiple
    addresses on one day, the first in ascending sort order is used.
    """
    daily_addresses = first_per_group(
        raw.dropna(subset=["customer_id", "order_date"]),
        by=["customer_id", "order_date"],
        order=ADDRESS_COLUMNS,
    )
    date_window = Window.partitionBy("customer_id").orderBy("order_date")
    version_window = Window.partitionBy("customer_id").orderBy("version")
    address = F.struct(*ADDRESS_COLUMNS)
    return (
        daily_addresses.withColumn(
            "moved", ~address.eqNullSafe(F.lag(address).over(date_window))
        )
        .withColumn("version", F.count_if("moved").over(date_window))
        .groupBy("customer_id", "version", *ADDRESS_COLUMNS)
        .agg(F.min("order_date").alias("valid_from"), F.count("*").alias("order_days"))
        .select(
            "customer_id",
            "version",
            *ADDRESS_COLUMNS,
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
            "order_days",
        )
    )
