"""Repeat-purchase prediction and customer spend forecasting.

The last ``horizon`` days of the extract are held out. Training features are computed as of one
horizon before that cutoff, and labels cover the period up to it, so no later row leaks into either.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.learning.evaluation import Evaluated
from tillbook.sources.scratch import materialize
from tillbook.star.model import SalesModel

REGULARIZATION = 0.001
# Smoothing term for the span between a customer's first and last order, zero for a single order.
TYPICAL_GAP_DAYS = 90


def _log_scale(value: Column) -> Column:
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def _build_snapshots(model: SalesModel, horizon: int) -> tuple[DataFrame, DataFrame]:
    """Return train and test snapshots of customer features, labelled over the next ``horizon``."""
    daily_sales = (
        model.lines.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", "order_date")
        .agg(F.sum("sales").alias("sales"))
        .withColumn("days_back", F.explode(F.lit([2 * horizon, horizon])))
        .withColumn(
            "age",
            F.datediff(model.latest_order_date(), "order_date") - F.col("days_back"),
        )
    )
    age = F.col("age")
    in_history = age >= 0
    in_label_window = age.between(-horizon, -1)

    def sum_sales(in_period: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(in_period, F.col("sales"))))

    recency = F.min(F.when(in_history, age))
    tenure = F.max(age)
    order_days = F.count_if(in_history)
    previous_sales = sum_sales(age.between(0, horizon - 1))
    features = [
        recency,
        tenure,
        order_days,
        F.count_if(age.between(0, 89)),
        F.count_if(age.between(0, 364)),
        # Expected number of orders since the last one, at the customer's historical order rate.
        recency * order_days / (tenure - recency + TYPICAL_GAP_DAYS),
        F.try_divide(sum_sales(in_history), order_days),
        previous_sales,
    ]
    snapshots = materialize(
        daily_sales.groupBy("customer_id", "days_back")
        .agg(
            recency.alias("recency_days"),
            previous_sales.alias("previous_sales"),
            F.array(*map(_log_scale, features)).alias("features"),
            F.bool_or(in_label_window).alias("returned"),
            sum_sales(in_label_window).alias("actual_sales"),
        )
        .filter(F.col("recency_days").isNotNull())
    ).withColumn("features", array_to_vector("features"))
    at_cutoff = F.col("days_back") == horizon
    return snapshots.filter(~at_cutoff), snapshots.filter(at_cutoff)


def repeat_purchase_model(model: SalesModel, horizon: int = 180) -> Evaluated:
    """Predict each customer's probability of ordering again within ``horizon`` days.

    Uses logistic regression, evaluated by ROC AUC. If the training data does not contain both
    classes, every customer gets the same probability.
    """
    train_df, test_df = _build_snapshots(model, horizon)
    label = F.col("returned").cast("double")
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("returned")
    ).first()
    if 0 < num_positives < num_examples:
        fitted = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(
            train_df.withColumn("label", label)
        )
        test_df = fitted.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    predictions = test_df.select(
        "customer_id", "recency_days", probability.alias("probability"), "returned"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = (
        None
        if test_df.isEmpty()
        else evaluator.evaluate(predictions.withColumn("label", label))
    )
    return Evaluated(predictions, {"auc": auc})


def customer_value_forecast(model: SalesModel, horizon: int = 365) -> Evaluated:
    """Predict each customer's sales in the next ``horizon`` days with log-scale linear regression.

    The log scale keeps the largest accounts from dominating the fit, and makes a prediction a
    typical outcome, not a mean. The baseline, also the fallback for insufficient history, is the
    customer's sales in the previous period. The evaluation metric is RMSE on the log scale.
    """
    train_df, test_df = _build_snapshots(model, horizon)
    label = _log_scale(F.col("actual_sales"))
    (has_label_variance,) = train_df.agg(F.min(label) < F.max(label)).first()
    if has_label_variance:
        fitted = LinearRegression(regParam=REGULARIZATION).fit(
            train_df.withColumn("label", label)
        )
        test_df = fitted.transform(test_df)
        predicted_sales = F.expm1("prediction")
    else:
        predicted_sales = F.col("previous_sales").cast("double")

    def log_rmse(column: str) -> Column:
        return F.sqrt(F.avg((_log_scale(F.col(column)) - label) ** 2))

    predictions = test_df.select(
        "customer_id",
        "previous_sales",
        F.greatest(predicted_sales, F.lit(0.0)).alias("predicted_sales"),
        "actual_sales",
    )
    return Evaluated.measure(
        predictions,
        log_rmse=log_rmse("predicted_sales"),
        baseline_log_rmse=log_rmse("previous_sales"),
    )
