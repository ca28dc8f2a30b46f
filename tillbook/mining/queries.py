"""Entry points for basket analysis and identity resolution over a data folder's ``sales_raw``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_output_numerics
from tillbook.mining import baskets, identity, matching
from tillbook.sources.inputs import read_input
from tillbook.star.model import read_model


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together in at least three orders, with confidence and lift."""
    return baskets.product_pairs(read_input(spark, data_dir))


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of sub-categories bought in the same order."""
    return cast_output_numerics(
        baskets.frequent_subcategory_sets(read_input(spark, data_dir))
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster customer ids that share a name and postal code."""
    return identity.customer_identity_clusters(read_input(spark, data_dir))


def fuzzy_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids into buyers by probabilistic matching and sum their lifetime sales."""
    return cast_output_numerics(
        matching.fuzzy_customer_matching(read_model(spark, data_dir))
    )
