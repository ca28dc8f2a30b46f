"""Test that corpus query results are unchanged when lost shuffle output is partially recomputed."""

import pytest

from tests.support import row_multiset, settings
from tests.test_lost_executors import lose_every_other_map_output
from tillbook.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.balanced_shards,
        queries.repeated_passages,
        queries.simhash_components,
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    result_df = query(spark, small_dir)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        baseline = row_multiset(result_df)
        assert lose_every_other_map_output(spark) > 0
        assert row_multiset(result_df) == baseline
