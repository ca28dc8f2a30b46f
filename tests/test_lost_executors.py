"""Recomputing only the shuffle output lost in an executor failure must not change results."""

import pytest

from tests.support import row_multiset, settings
from tillbook.reports import queries


def lose_every_other_map_output(spark):
    """Unregister every other map output of each shuffle and return the number removed."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    manager_id = spark_env.blockManager().blockManagerId()
    shuffles = tracker.shuffleStatuses().iterator()
    num_removed = 0
    while shuffles.hasNext():
        status = shuffles.next()._2()
        num_available = status.numAvailableMapOutputs()
        for index in range(0, len(status.mapStatuses()), 2):
            status.removeMapOutput(index, manager_id)
        num_removed += num_available - status.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return num_removed


@pytest.mark.parametrize(
    "query",
    [queries.customer_scorecard],
)
@pytest.mark.usefixtures("as_if_large")
def test_results_are_unchanged_after_shuffle_output_loss(spark, medium_dir, query):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = query(spark, medium_dir)
        expected = row_multiset(result)
        assert lose_every_other_map_output(spark) > 0
        assert row_multiset(result) == expected
        assert lose_every_other_map_output(spark) > 0
