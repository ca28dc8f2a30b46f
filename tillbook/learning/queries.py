"""Entry points that train a model on a data directory's ``sales_raw`` and return its predictions.

Evaluation metrics for the held-out period are logged; call the model function directly to get them.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_output_numerics
from tillbook.learning import customers, forecast, profit, recommendations, segments
from tillbook.star.model import read_model


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, order count and spend."""
    return cast_output_numerics(segments.customer_segments(read_model(spark, data_dir)))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 180-day repeat-purchase probability and the actual outcome."""
    return cast_output_numerics(
        customers.repeat_purchase_model(read_model(spark, data_dir)).predictions
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual sales for the last year."""
    return cast_output_numerics(
        customers.customer_value_forecast(read_model(spark, data_dir)).predictions
    )


def line_profit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual profit of each order line in the latest year."""
    return cast_output_numerics(
        profit.line_profit_model(read_model(spark, data_dir)).predictions
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products that each customer has not bought yet."""
    model = read_model(spark, data_dir)
    return cast_output_numerics(
        recommendations.product_recommendations(model).predictions
    )


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual sales per sub-category for the last six months."""
    return cast_output_numerics(
        forecast.sales_forecast(read_model(spark, data_dir)).predictions
    )
