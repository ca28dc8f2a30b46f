"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.reports.value import rfm_metrics
from tillbook.sources.scratch import materialize
from tillbook.star.model import SalesModel


def materialize_deterministically(customers: DataFrame) -> DataFrame:
    """Materialize customers partitioned and sorted by id, so seeded training is reproducible.

    Expects one row per customer.
    """
    return materialize(
        customers.repartition("customer_id").sortWithinPartitions("customer_id")
    )


def with_k_means(df: DataFrame, k: int, output_col: str, **options) -> DataFrame:
    """Cluster rows by ``features`` into at most ``k`` clusters, adding the id as ``output_col``.

    MLlib fails unless initialization finds ``k`` distinct points, so more initialization steps are
    used when there are few distinct points.
    """
    distinct_limit = 10 * k
    num_distinct = len(
        df.select(F.xxhash64("features")).distinct().take(distinct_limit)
    )
    if num_distinct < 2:
        return df.withColumn(output_col, F.lit(0))
    steps = 2 if num_distinct == distinct_limit else k
    k_means = KMeans(
        k=min(k, num_distinct), initSteps=steps, predictionCol=output_col, **options
    )
    return k_means.fit(df).transform(df)


def customer_segments(model: SalesModel, k: int = 4, seed: int = 0) -> DataFrame:
    """Cluster the customers with positive sales using k-means; ``cluster`` ids are unordered.

    Order counts and sales are log-transformed so the largest accounts do not form their own
    segment, and all three features are standardized to have equal weight.
    """
    customers = materialize_deterministically(
        rfm_metrics(model).filter(F.col("total_sales") > 0)
    )
    if customers.isEmpty():
        return customers.withColumn("cluster", F.lit(0))
    features = F.array(
        F.col("recency_days").cast("double"), F.log1p("orders"), F.ln("total_sales")
    )
    features_df = customers.withColumn("measures", array_to_vector(features))
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    features_df = scaler.fit(features_df).transform(features_df)
    clustered = with_k_means(
        features_df, k, "cluster", seed=seed, tol=0.002, maxIter=100
    )
    return clustered.select(*customers.columns, "cluster")
