"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import shuffle_partitions

# Tables at or below this row count cannot overload a task, so they are never salted.
MIN_ROWS_SETTING = "spark.tillbook.skew.minRows"
DEFAULT_MIN_ROWS = 500_000
SAMPLES_PER_TASK = 200

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = Mapping[int, int]


def _as_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def find_hot_keys(
    df: DataFrame,
    key: str | Sequence[str],
    row_count: int | None = None,
    tasks: int | None = None,
) -> HotKeys:
    """Sample ``df`` to find keys with more than a quarter of the average rows per task.

    Returns at most ``4 * tasks`` keys; ``tasks`` defaults to the number of shuffle partitions.
    Sampling affects only how work is distributed, never query results. Pass ``row_count``, if
    known, to skip counting ``df``.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    if row_count <= int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS))):
        return {}
    tasks = tasks or shuffle_partitions(spark)
    sample_size = min(row_count, tasks * SAMPLES_PER_TASK)
    rows_per_bucket = max(sample_size / (4 * tasks), 1)
    hot_key_counts = (
        df.select(F.xxhash64(*_as_list(key)).alias("key_hash"))
        .sample(sample_size / row_count, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(F.col("count") > rows_per_bucket)
        .orderBy(F.desc("count"))
        .take(4 * tasks)
    )
    return {
        key_hash: math.ceil(count / rows_per_bucket)
        for key_hash, count in hot_key_counts
    }


def is_hot(key: str | Sequence[str], hot_keys: HotKeys) -> Column:
    """Return a predicate that is true when the hash of a row's ``key`` is in ``hot_keys``."""
    return F.xxhash64(*_as_list(key)).isin(list(hot_keys))


def deduplicate_hot_rows(df: DataFrame, row_count: int, tasks: int) -> DataFrame:
    """Deduplicate heavily repeated rows, passing all other rows through without a shuffle."""
    hot_keys = find_hot_keys(df, df.columns, row_count, tasks)
    if not hot_keys:
        return df
    is_hot_row = is_hot(df.columns, hot_keys)
    return df.filter(~is_hot_row).unionByName(df.filter(is_hot_row).distinct())


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
    salt_by: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to ``dimension``, salting hot join keys.

    Equivalent to ``facts.join(dimension, key, how)`` for inner, left, semi and anti joins.

    Fact rows with a hot key are salted with a hash of their values and input partition id. This
    also spreads exact duplicates and, unlike a random salt, is deterministic across task retries.
    Dimension rows are replicated for hot keys only. Spark's own size check decides whether to
    broadcast the dimension.

    Hot key detection scans ``facts`` twice. If that is expensive, pass ``hot_keys`` computed from a
    materialized table with the same distribution. ``salt_by`` selects the columns to hash, for
    when others are wide or unhashable. ``tasks`` raises the parallelism of a non-broadcast join
    above the session's shuffle partition count.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        # Spark shuffles the facts to match the dimension's partitioning, or not at all if it
        # broadcasts the dimension.
        if tasks and tasks > shuffle_partitions(facts.sparkSession):
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    keys = _as_list(key)
    if hot_keys is None:
        hot_keys = find_hot_keys(facts, keys, tasks=tasks)
    if not hot_keys:
        return join(facts, dimension, keys)

    # Spark optimizes the IN list into a hash set, so rows without a hot key skip the map lookup.
    num_buckets = F.expr(
        f"if(_hash IN ({', '.join(f'{key_hash}L' for key_hash in hot_keys)}), "
        f"map({', '.join(f'{key_hash}L, {n}' for key_hash, n in hot_keys.items())})[_hash], 1)"
    )

    # Equal keys must have the same hash on both sides, even if one side has a narrower type.
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(facts.schema[name].dataType) for name in keys]
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.withColumn("_hash", key_hash).withColumn("_ways", num_buckets)
        return df.withColumn("_salt", salt).drop("_hash", "_ways")

    row_hash = F.hash(F.spark_partition_id(), *(salt_by or facts.columns))
    row_salt = F.when(F.col("_ways") > 1, F.pmod(row_hash, F.col("_ways"))).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    joined = join(
        add_salt(facts, row_salt), add_salt(dimension, all_salts), [*keys, "_salt"]
    )
    return joined.drop("_salt")
