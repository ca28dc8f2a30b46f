"""Order line profit prediction, for imputing missing values and detecting unexpected losses.

A discount lowers sales but not cost, so cost is modelled as a ratio of gross sales. The ratio is
estimated per product, falling back to the sub-category ratio and then the global ratio for products
with little or no sales history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.learning.evaluation import Evaluated
from tillbook.operators.skew import salted_join
from tillbook.sources.scratch import materialize
from tillbook.star.model import SalesModel

# Smoothing weight of the parent group's cost ratio, as a pseudo-count of order lines.
PRIOR_LINES = 1


def _gross_sales() -> Column:
    """Return sales before discount, or null if the discount is null or outside [0, 1)."""
    discount = F.col("discount").cast("double")
    return F.when((discount >= 0) & (discount < 1), F.col("sales") / (1 - discount))


def _cost_aggregates() -> list[Column]:
    """Return aggregates over lines with a derivable cost. Refunds count as sign-flipped sales."""
    sales = F.col("sales")
    profit = F.col("profit")
    gross_sales = _gross_sales()
    has_cost = gross_sales.isNotNull() & profit.isNotNull() & (sales != 0)
    return [
        F.count_if(has_cost).alias("lines"),
        F.sum(F.when(has_cost, (sales - profit) * F.signum(sales))).alias("cost"),
        F.sum(F.when(has_cost, F.abs(gross_sales))).alias("list_value"),
    ]


def _smoothed_cost_ratio(prior: Column) -> Column:
    """Return cost over gross sales, shrunk towards ``prior`` more strongly for small samples."""
    line_count = F.zeroifnull("lines")
    observed_ratio = F.zeroifnull(F.try_divide("cost", "list_value"))
    return (observed_ratio * line_count + prior * PRIOR_LINES) / (
        line_count + PRIOR_LINES
    )


def _estimate_cost_ratios(
    model: SalesModel, train_df: DataFrame, global_ratio: Column
) -> DataFrame:
    """Estimate each product's smoothed cost ratio, returned as ``cost_share``."""
    products = materialize(
        model.products("sub_category")
        .groupBy("product_id")
        .agg(F.min("sub_category").alias("sub_category"))
        .join(
            train_df.groupBy("product_id").agg(*_cost_aggregates()),
            "product_id",
            "left",
        )
    )
    sub_categories = (
        products.groupBy("sub_category")
        .agg(*[F.sum(name).alias(name) for name in ("lines", "cost", "list_value")])
        .select("sub_category", _smoothed_cost_ratio(global_ratio).alias("group_share"))
    )
    cost_ratio = _smoothed_cost_ratio(F.coalesce("group_share", global_ratio))
    return salted_join(products, sub_categories, "sub_category", "left").select(
        "product_id", cost_ratio.alias("cost_share")
    )


def line_profit_model(model: SalesModel) -> Evaluated:
    """Predict the profit of the latest year's order lines, training on earlier years.

    The baseline applies the global margin to every line. The metric is mean absolute error.
    """
    columns = ["order_id", "product_id", "sales", "discount", "profit"]
    valid_lines = model.lines.dropna(subset=["sales", "order_date"])
    lines = materialize(
        valid_lines.select(*columns, F.year("order_date").alias("year"))
    )
    (latest_year,) = lines.agg(F.max("year")).first()
    train_df = lines.filter(F.col("year") < F.lit(latest_year))
    test_df = lines.filter(F.col("year") == F.lit(latest_year))

    sales, profit = F.col("sales"), F.col("profit")
    stats = train_df.agg(
        *_cost_aggregates(),
        F.coalesce(F.avg(F.try_divide(_gross_sales(), sales)), F.lit(1.0)).alias(
            "markup"
        ),
        F.zeroifnull(F.try_divide(F.sum(profit).cast("double"), F.sum(sales))).alias(
            "margin"
        ),
    ).first()
    global_ratio = F.lit(
        stats.cost / stats.list_value if stats.lines else 1 - stats.margin
    )
    lines_with_ratios = salted_join(
        test_df,
        _estimate_cost_ratios(model, train_df, global_ratio),
        "product_id",
        "left",
        model.hot_products,
    )
    cost = F.coalesce("cost_share", global_ratio) * F.coalesce(
        _gross_sales(), sales * stats.markup
    )
    predictions = lines_with_ratios.select(
        *columns,
        (sales - cost).alias("predicted_profit"),
        (sales * stats.margin).alias("baseline"),
    )
    return Evaluated.measure(
        predictions,
        mean_absolute_error=F.avg(F.abs(F.col("predicted_profit") - profit)),
        baseline_mean_absolute_error=F.avg(F.abs(F.col("baseline") - profit)),
    )
