"""Rule-based identity resolution for buyers registered under multiple customer ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.names import match_name
from tillbook.operators.components import connected_components, link_to_min_node
from tillbook.sources.scratch import materialize


def with_clusters(customers: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the minimum id and size of each customer's cluster; unlinked ids are singletons."""
    clusters = connected_components(edges).withColumnRenamed("node", "customer_id")
    return customers.join(clusters, "customer_id", "left").select(
        *customers.columns,
        F.coalesce("least", "customer_id").alias("master_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def customer_identity_clusters(raw: DataFrame) -> DataFrame:
    """Transitively cluster customer ids that share a ``match_name`` and postal code."""
    registrations = materialize(
        raw.select("customer_id", "customer_name", "postal_code")
        .dropna(subset=["customer_id"])
        .withColumn("customer_name", match_name(F.col("customer_name")))
        .distinct()
    )
    matchable = registrations.filter("customer_name != '' AND postal_code != ''")
    edges = link_to_min_node(matchable, "customer_id").select("customer_id", "hub")
    return with_clusters(registrations.select("customer_id").distinct(), edges)
