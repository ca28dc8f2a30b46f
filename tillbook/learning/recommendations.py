"""Product recommendations using cluster-based collaborative filtering.

Customers are clustered by purchase history, all products are ranked per cluster, and each customer
gets their cluster's top unpurchased products. This avoids a customer-product cross join: a customer
who has bought n products needs only the top n + k candidates.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.ordering import Descending
from tillbook.learning.evaluation import Evaluated
from tillbook.learning.segments import materialize_deterministically, with_k_means
from tillbook.operators.running import running_totals
from tillbook.operators.skew import salted_join
from tillbook.session import shuffle_partitions
from tillbook.sources.scratch import materialize
from tillbook.star.model import SalesModel

# Number of hash buckets for each clustering feature: purchased sub-categories and products.
FEATURE_HASH_BUCKETS = {"sub_category": 512, "product_id": 256}
# Counts in larger baskets are scaled down proportionally to sum to about this value.
BASKET_SCALE = 2000
NUM_CLUSTERS = 16
# Weight of the global popularity prior in a cluster's ranking, as a pseudo-count of purchases.
PRIOR_PURCHASES = 200
# A customer's candidate ranks are generated in chunks of this size to spread them across tasks.
RANKS_PER_CHUNK = 1000


def _hash_feature(column: str) -> Column:
    return F.concat_ws(
        ":",
        F.lit(column),
        F.pmod(F.xxhash64(column), F.lit(FEATURE_HASH_BUCKETS[column])),
    )


def _cluster_customers(purchases: DataFrame, seed: int) -> DataFrame:
    """Return each customer's cluster (``taste``) and number of products purchased (``bought``).

    Features are hash bucket counts over all of a customer's purchases, weighted by the inverse
    square root of each bucket's global frequency.
    """
    buckets = F.explode(F.array(*map(_hash_feature, FEATURE_HASH_BUCKETS))).alias(
        "slot"
    )
    bucket_counts = materialize(
        purchases.select("customer_id", buckets).groupBy("customer_id", "slot").count()
    )
    scale = F.least(BASKET_SCALE / F.sum("count"), F.lit(1.0))
    repeated_buckets = F.transform(
        F.collect_list(F.struct("slot", "count")),
        lambda x: F.array_repeat(x["slot"], F.ceil(x["count"] * scale).cast("int")),
    )
    customers = materialize_deterministically(
        bucket_counts.groupBy("customer_id").agg(
            (F.sum("count") / len(FEATURE_HASH_BUCKETS)).cast("long").alias("bought"),
            F.sort_array(F.flatten(repeated_buckets)).alias("basket"),
        )
    )
    bucket_totals = dict(bucket_counts.groupBy("slot").sum("count").collect())
    stages = []
    for column, num_buckets in FEATURE_HASH_BUCKETS.items():
        vocabulary = [f"{column}:{bucket}" for bucket in range(num_buckets)]
        weights = Vectors.dense(
            [bucket_totals.get(term, 1) ** -0.5 for term in vocabulary]
        )
        counts_col = f"{column}_counts"
        weighted_col = f"{column}_weighted"
        stages += [
            CountVectorizerModel.from_vocabulary(vocabulary, "basket", counts_col),
            ElementwiseProduct(
                inputCol=counts_col, outputCol=weighted_col, scalingVec=weights
            ),
            Normalizer(inputCol=weighted_col, outputCol=column),
        ]
    stages.append(
        VectorAssembler(inputCols=list(FEATURE_HASH_BUCKETS), outputCol="features")
    )
    features_df = PipelineModel(stages).transform(customers)
    clustered = with_k_means(features_df, NUM_CLUSTERS, "taste", seed=seed, maxIter=10)
    return materialize(clustered.select("customer_id", "bought", "taste"))


def _rank_products(
    purchases: DataFrame, popularity: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute each product's ``score`` and rank (``place``) per cluster.

    An extra, empty cluster is ranked by global popularity alone and serves as the baseline.
    """
    prior = popularity.select(
        F.explode(F.sequence(F.lit(0), F.lit(NUM_CLUSTERS))).alias("taste"),
        "product_id",
        F.lit(0).alias("own"),
        (F.col("buyers") * (PRIOR_PURCHASES / max(purchases.count(), 1))).alias(
            "prior"
        ),
    )
    scores = materialize(
        salted_join(purchases, customers, "customer_id")
        .select("taste", "product_id", F.lit(1).alias("own"))
        .unionByName(prior, allowMissingColumns=True)
        .groupBy("taste", "product_id")
        .agg((F.sum("own") + F.max("prior")).alias("score"))
    )
    return materialize(
        running_totals(
            scores, ["taste"], [Descending("score"), "product_id"], position="place"
        )
    )


def _top_k_unpurchased(
    customers: DataFrame, rankings: DataFrame, purchases: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unpurchased products for each (customer, cluster) row."""
    max_rank = F.col("bought") + k
    start = F.col("start")
    candidate_ranks = (
        customers.withColumn(
            "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_CHUNK)))
        )
        .repartition(shuffle_partitions(customers.sparkSession), "customer_id", "start")
        .select(
            "customer_id",
            "taste",
            F.explode(
                F.sequence(start, F.least(start + RANKS_PER_CHUNK - 1, max_rank))
            ).alias("place"),
        )
    )
    rank_window = Window.partitionBy("customer_id", "taste").orderBy("place")
    return (
        salted_join(candidate_ranks, rankings, ["taste", "place"])
        .join(purchases, ["customer_id", "product_id"], "anti")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= k)
    )


def product_recommendations(
    model: SalesModel, k: int = 5, horizon: int = 180, seed: int = 0
) -> Evaluated:
    """Recommend ``k`` unpurchased products per customer, holding out the last ``horizon`` days.

    A hit is a recommended product that the customer buys in the held-out period. The baseline
    recommends the products with the most buyers overall.
    """
    is_held_out = F.datediff(model.latest_order_date(), "order_date") < horizon
    first_purchases = materialize(
        model.raw.dropna(subset=["customer_id", "product_id", "order_date"])
        .withColumn("sub_category", F.when(~is_held_out, F.col("sub_category")))
        .groupBy("customer_id", "product_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.min("sub_category").alias("sub_category"),
        )
        .select(
            "customer_id", "product_id", "sub_category", is_held_out.alias("held_out")
        )
    )
    purchases = first_purchases.filter("NOT held_out").drop("held_out")
    popularity = materialize(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    customers = _cluster_customers(purchases, seed)
    rankings = _rank_products(purchases, popularity, customers)

    with_baseline = customers.withColumn(
        "taste", F.explode(F.array("taste", F.lit(NUM_CLUSTERS)))
    )
    top_k = materialize(_top_k_unpurchased(with_baseline, rankings, purchases, k))
    is_baseline = F.col("taste") == NUM_CLUSTERS
    metrics_row = (
        top_k.join(
            first_purchases.filter("held_out"), ["customer_id", "product_id"], "semi"
        )
        .agg(
            F.count_if(~is_baseline).alias("hits"),
            F.count_if(is_baseline).alias("baseline_hits"),
        )
        .first()
    )
    recommended = top_k.filter(~is_baseline).select(
        "customer_id", "position", "product_id", "score"
    )
    return Evaluated(recommended, metrics_row.asDict())
