"""Spark session defaults for the CLI and local development."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results; the library also works with an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming and iterative jobs reuse plans and need more than the default 100 cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each application runs a single job, so per-session class loaders are unnecessary.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Approximate maximum number of rows that one task should group, sort or join.
ROWS_PER_TASK_SETTING = "spark.tillbook.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tillbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the session's approximate maximum number of rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def _compute_required_tasks(
    spark: SparkSession, row_count: int, multiple_of: int
) -> int:
    return multiple_of * max(
        1, math.ceil(row_count / (multiple_of * rows_per_task(spark)))
    )


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` rows, a multiple of the shuffle partition count."""
    return _compute_required_tasks(spark, row_count, shuffle_partitions(spark))


def get_fixed_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for a shuffle whose partitions Spark must not coalesce.

    Uses fewer tasks than ``get_task_count`` if they stay within the per-task row limit and still
    use every core.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(
        get_task_count(spark, row_count),
        _compute_required_tasks(spark, row_count, cores),
    )
