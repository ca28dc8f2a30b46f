"""Customer value segmentation: the Pareto curve, RFM scores and above-average tiers."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import TOTAL, floored_mean, rounded_mean
from tillbook.functions.ordering import Descending
from tillbook.operators.ranking import order_statistics
from tillbook.operators.running import running_totals
from tillbook.sources.scratch import materialize
from tillbook.star.model import SalesModel


def lifetime_sales(model: SalesModel) -> DataFrame:
    """Return the ID and lifetime sales of each customer with non-null sales."""
    return model.sales_per_id().select("customer_id", "total_sales").dropna()


def rfm_metrics(model: SalesModel) -> DataFrame:
    """Return recency, order count and sales per customer, dropping rows with nulls.

    Recency is the number of days from the customer's last order to the extract's latest order date.
    """
    return (
        model.sales_per_id()
        .select(
            "customer_id",
            F.datediff(model.latest_order_date(), "last_order_date").alias(
                "recency_days"
            ),
            F.col("total_orders").alias("orders"),
            "total_sales",
        )
        .dropna()
    )


def _count_thresholds_exceeded(
    value: Column, thresholds: list[Decimal | None]
) -> Column:
    return sum(
        ((value > F.lit(threshold)).cast("int") for threshold in thresholds), F.lit(0)
    )


def customer_pareto(model: SalesModel, percent: int = 80) -> DataFrame:
    """Return cumulative revenue by descending customer sales, flagging the top ``percent`` of it.

    Only customers with positive sales are included, so the curve never decreases.
    """
    totals = materialize(lifetime_sales(model).filter(F.col("total_sales") > 0))
    grand_total = totals.agg(F.sum("total_sales").cast(TOTAL)).scalar()
    cumulative = F.col("cumulative_sales")
    return running_totals(
        totals,
        by=[],
        order=[Descending("total_sales"), "customer_id"],
        sums={"cumulative_sales": "total_sales"},
    ).withColumns(
        {
            "cumulative_share": cumulative.cast("double") / grand_total.cast("double"),
            f"in_top_{percent}": (cumulative - F.col("total_sales")) * 100
            < grand_total * percent,
        }
    )


def rfm_scores(model: SalesModel, num_buckets: int = 4) -> DataFrame:
    """Score each customer's recency, frequency and spend from 1 (worst) to ``num_buckets``.

    A score is 1 + floor(num_buckets * share of customers strictly worse), so ties get the same
    score. Bucket boundaries fall at fixed positions in the sorted values, so looking up the values
    at those positions avoids three global rankings.
    """
    customers = materialize(rfm_metrics(model))
    count = customers.count()
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("total_sales"),
    }
    positions = [
        (i * count + num_buckets - 1) // num_buckets for i in range(1, num_buckets)
    ]
    cutoffs = order_statistics(customers.withColumns(metrics), list(metrics), positions)
    return customers.withColumns(
        {
            name: 1 + _count_thresholds_exceeded(col, cutoffs[name])
            for name, col in metrics.items()
        }
    )


def customer_value_tiers(model: SalesModel) -> DataFrame:
    """Assign tiers by repeatedly splitting the top group at its mean sales (head/tail breaks).

    Each iteration runs one aggregation over the materialized totals to find a threshold; customers
    are then compared with all thresholds at once. Skewed sales converge in a few iterations.
    """
    totals = materialize(lifetime_sales(model))
    total = F.col("total_sales")
    thresholds, means = [], []
    candidates = totals
    while True:
        threshold, mean, max_sales = candidates.agg(
            floored_mean(total), rounded_mean(total), F.max(total)
        ).first()
        means.append(mean)
        if max_sales is None or max_sales <= threshold:
            break
        thresholds.append(threshold)
        candidates = totals.filter(total > F.lit(threshold))
    tier_means = F.array(*[F.lit(mean).cast(TOTAL) for mean in means])
    return totals.withColumn(
        "tier", 1 + _count_thresholds_exceeded(total, thresholds)
    ).withColumn("tier_mean", F.element_at(tier_means, F.col("tier")))
