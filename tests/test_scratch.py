"""Test retention and cleanup of materialized intermediates in the shared scratch directory."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from tillbook.sources.scratch import materialize, materialize_steps, get_checkpoint_root


@pytest.fixture
def stored_tables(spark):
    root = Path(get_checkpoint_root(spark))
    existing_markers = set(root.rglob("_SUCCESS"))
    return lambda: len(set(root.rglob("_SUCCESS")) - existing_markers)


def test_materialize_steps_retains_only_input_and_latest_result(spark, stored_tables):
    input_df = materialize(spark.range(3))
    table_counts = []

    def add_one(df):
        table_counts.append(stored_tables())
        return materialize(df.withColumn("id", F.col("id") + 1))

    result = materialize_steps(input_df, [add_one] * 4)
    assert [*table_counts, stored_tables()] == [1, 2, 2, 2, 2]
    assert sorted(collect_rows(result)) == [(4,), (5,), (6,)]
    assert sorted(collect_rows(input_df)) == [(0,), (1,), (2,)]
