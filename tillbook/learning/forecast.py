"""Forecasting monthly sales per sub-category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.learning.evaluation import Evaluated
from tillbook.reports.trends import monthly_sales
from tillbook.sources.scratch import materialize
from tillbook.star.model import SalesModel

# Damping exponent and clipping bounds for the year-over-year growth factor.
TREND_DAMPING = 0.5
GROWTH_LIMITS = (0.5, 2.0)


def _estimate_monthly_factors(
    history: DataFrame, steps: int
) -> tuple[list[float], int]:
    """Return each forecast month's multiplier of the trailing mean, and its window in months.

    Seasonality and growth are estimated from monthly totals pooled across sub-categories, since
    a single sub-category is too noisy. Less than a year of history gives a flat forecast.
    """
    total_sales = F.zeroifnull(F.sum("sales")).cast("double")
    sales_by_step = dict(history.groupBy("step").agg(total_sales).collect())
    history_months = -min(sales_by_step, default=-1)
    years = [
        [max(sales_by_step.get(start + month, 0.0), 0.0) for month in range(12)]
        for start in range(-12, -history_months - 1, -12)
    ]
    total = sum(map(sum, years))
    if total == 0:
        return [1.0] * steps, min(history_months, 12)
    growth = sum(years[0]) / sum(years[1]) if len(years) > 1 and sum(years[1]) else 1.0
    growth = min(max(growth, GROWTH_LIMITS[0]), GROWTH_LIMITS[1])
    seasonal = [12 * sum(month_sales) / total for month_sales in zip(*years)]
    return [
        seasonal[step % 12] * growth ** (TREND_DAMPING * (1 + step // 12))
        for step in range(steps)
    ], 12


def sales_forecast(model: SalesModel, horizon_months: int = 6) -> Evaluated:
    """Forecast each sub-category's sales in the last ``horizon_months`` months from earlier data.

    The forecast is the trailing twelve-month mean multiplied by seasonality and damped growth.
    The baseline is the unadjusted mean, and the evaluation metric is total absolute error.
    """
    monthly = materialize(monthly_sales(model).dropna(subset=["sub_category"]))
    (start_month,) = monthly.agg(
        F.add_months(F.max("month"), 1 - horizon_months)
    ).first()
    holdout_start = F.lit(start_month).cast("date")
    step = F.col("step")
    series = monthly.select(
        "sub_category",
        F.months_between("month", holdout_start).cast("int").alias("step"),
        F.col("total_sales").alias("sales"),
    )
    factors, trailing_months = _estimate_monthly_factors(
        series.filter(step < 0), horizon_months
    )
    trailing_sales = F.zeroifnull(F.sum(F.when(step.between(-12, -1), F.col("sales"))))
    predictions = (
        series.groupBy("sub_category")
        .agg((trailing_sales.cast("double") / trailing_months).alias("baseline"))
        .select("*", F.posexplode(F.lit(factors)).alias("step", "factor"))
        .join(series, ["sub_category", "step"], "left")
        .select(
            "sub_category",
            F.add_months(holdout_start, step).alias("month"),
            F.zeroifnull("sales").alias("actual_sales"),
            F.greatest(F.col("baseline") * F.col("factor"), F.lit(0.0)).alias(
                "forecast_sales"
            ),
            "baseline",
        )
    )
    return Evaluated.measure(
        predictions,
        absolute_error=F.sum(F.abs(F.col("forecast_sales") - F.col("actual_sales"))),
        baseline_absolute_error=F.sum(F.abs(F.col("baseline") - F.col("actual_sales"))),
    )
