"""Distributed ranks and running totals must match Spark's window functions and avoid skew."""

import random
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import support
from tests.support import row_multiset, collect_rows
from tillbook.functions.ordering import Descending
from tillbook.operators.blocks import BLOCK_COLUMN, Blocks
from tillbook.operators.running import running_totals
from tillbook.operators.selection import first_per_group, top_n, top_ranked

# Runs of (value, length): few values and long runs, so that ties cross block boundaries.
run_length_lists = st.lists(
    st.tuples(st.none() | st.integers(-20, 20), st.integers(1, 60)), max_size=25
)


def make_values_df(spark, values, groups=("hot", "hot", "é", "", None)):
    rng = random.Random(0)
    group_keys = [rng.choice([*groups, f"g{rng.randrange(40)}"]) for _ in values]
    amounts = [None if value is None else Decimal(value) / 4 for value in values]
    data = {
        "id": pa.array(range(len(values)), pa.int64()),
        "group": pa.array(group_keys, pa.string()),
        "value": pa.array(amounts, pa.decimal128(18, 2)),
    }
    return spark.createDataFrame(pa.table(data))


def expand_runs(value_runs):
    return [value for value, length in value_runs for _ in range(length)]


@pytest.mark.parametrize("by", [["group"], []])
@pytest.mark.parametrize("partitions", ["1", "8", "200"])
def test_running_totals_match_window_functions(spark, by, partitions):
    rng = random.Random(1)
    df = make_values_df(
        spark, [None] * 400 + [rng.choice([None, *range(-5, 9)]) for _ in range(900)]
    )
    window = Window.partitionBy(*by).orderBy("id")
    expected = df.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    with support.settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        actual = running_totals(
            df, by, ["id"], sums={"s": "value"}, greatest_before={"g": "value"}
        )
        assert row_multiset(actual) == row_multiset(expected)


def test_block_boundaries_sampled_from_different_data_give_exact_results(spark):
    df = make_values_df(spark, list(range(600)))
    sampling_df = make_values_df(spark, list(range(2000)), groups=("hot", "absent"))
    sparse_df = df.filter("id < 50 OR id > 550")
    expected = sparse_df.select(
        "id", F.row_number().over(Window.partitionBy("group").orderBy("id"))
    )
    actual = running_totals(sparse_df, ["group"], ["id"], like=sampling_df)
    assert row_multiset(actual.select("id", "position")) == row_multiset(expected)


def test_skewed_group_is_split_into_small_blocks(spark):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS group")
    block_sizes = (
        Blocks.sample(df, ["group"], ["id"]).assign(df).groupBy(BLOCK_COLUMN).count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < 90_000 / 12


def test_query_planning_handles_max_block_boundaries(spark):
    df = spark.range(300_000).selectExpr("id", "id % 3 AS group")
    with support.settings(spark, {"spark.sql.shuffle.partitions": "10000"}):
        result = running_totals(df, ["group"], ["id"])
    assert result.filter("position = id DIV 3 + 1").count() == 300_000


def test_top_n_truncates_ties_and_top_ranked_keeps_them(spark):
    df = make_values_df(spark, [None, 5, 9, 5, 5, 1, None])
    top_df = top_n(df, Descending("value"), ["id"], 3, "rank")
    assert sorted(collect_rows(top_df.select("id", "rank"))) == [(1, 2), (2, 1), (3, 2)]

    def get_ranks(k):
        return dict(
            collect_rows(
                top_ranked(df, Descending("value"), k, "rank").select("id", "rank")
            )
        )

    assert get_ranks(3) == {2: 1, 1: 2, 3: 2, 4: 2}
    assert get_ranks(6) == get_ranks(3) | {5: 5, 0: 6, 6: 6}


def test_first_per_group_sorts_nulls_last_and_keeps_rows_intact(spark):
    data = {
        "key": list("aaab"),
        "size": [None, 2, 1, None],
        "name": ["x", None, "y", "z"],
    }
    df = spark.createDataFrame(pa.table(data))
    result = first_per_group(df, ["key"], [Descending("size"), "name"])
    assert sorted(collect_rows(result)) == [("a", 2, None), ("b", None, "z")]
