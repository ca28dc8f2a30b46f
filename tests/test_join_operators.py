"""Test salted joins, connected components and pair counting against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, collect_rows, settings
from tillbook.operators.components import connected_components
from tillbook.operators.cooccurrence import frequent_pairs
from tillbook.operators.skew import find_hot_keys, salted_join

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_two_column_df(spark, pairs, *column_names):
    return spark.createDataFrame(pa.table(list(map(list, zip(*pairs))), column_names))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = spark.range(3000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS key",
        "id",
    )
    dim_df = spark.range(2000).selectExpr("nullif(id DIV 2, 0) AS key", "id AS version")
    assert len(find_hot_keys(fact_df, "key")) == 3
    assert row_multiset(salted_join(fact_df, dim_df, "key", how)) == row_multiset(
        fact_df.join(dim_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    fact_df = spark.range(90_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    dim_df = spark.range(90_000).selectExpr("id AS key", "-id AS value")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        partition_ids_df = salted_join(fact_df, dim_df, "key").select(
            F.spark_partition_id()
        )
        assert max(row_multiset(partition_ids_df).values()) < 90_000 / 8


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1500)],
        *[
            (3000, 3001),
            (3001, 3002),
            (3002, 3000),
            (3001, 3000),
            (4000, 4000),
            (5000, None),
        ],
    ]
    components = [range(200), [*range(1000, 1500), 2000], range(3000, 3003)]
    expected = [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]
    assert (
        sorted(
            collect_rows(
                connected_components(make_two_column_df(spark, edges, "x", "y"))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("min_shared", "bulk_size"), [(1, 4), (3, 1), (3, 6), (4, 1000)]
)
def test_frequent_pairs_match_brute_force(spark, min_shared, bulk_size):
    rng = random.Random(min_shared)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 5, 7, 7, 25])) for _ in range(40)
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_shared
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = frequent_pairs(
        make_two_column_df(spark, rows, "basket", "item"), min_shared, bulk_size
    )
    assert sorted(collect_rows(pairs_df)) == expected


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    # Enumerating all item pairs in either large basket would produce five billion rows.
    large_df = spark.range(200_000).selectExpr("id % 2 AS basket", "id DIV 2 AS item")
    small_df = make_two_column_df(
        spark, [(2, 5), (2, 99_999), (2, -1)], "basket", "item"
    )
    assert collect_rows(frequent_pairs(large_df.union(small_df), 3)) == [(5, 99_999, 3)]


def test_hot_key_matches_when_join_key_types_differ(spark):
    fact_df = spark.range(1000).selectExpr("id", "7L AS key")
    assert (
        salted_join(fact_df, spark.range(1).selectExpr("7 AS key"), "key").count()
        == 1000
    )
