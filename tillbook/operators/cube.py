"""Cube aggregation with exact distinct counts, without replicating each row per grouping set."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _distinct_counts(
    df: DataFrame, dimensions: Sequence[str], key: str, output_col: str
) -> DataFrame:
    """Count the distinct ``key`` values in every cell of every grouping set.

    Each key is reduced to the set of finest-grained cells it occurs in, which is bounded by the
    size of the cube. Keys with the same cell set contribute to the same counts, so they are rolled
    up together.
    """
    cell_sets = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(F.struct(*dimensions))).alias("cells"))
        .groupBy("cells")
        .count()
    )

    def roll_up_cell(cell: Column) -> Column:
        fields = []
        for bit, dimension in zip(reversed(range(len(dimensions))), dimensions):
            in_grouping_set = F.getbit("level", F.lit(bit)) == 0
            fields.append(F.when(in_grouping_set, cell[dimension]).alias(dimension))
        return F.struct(*fields)

    grouping_ids = F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1))
    return (
        cell_sets.withColumn("level", F.explode(grouping_ids))
        .select(
            "level",
            "count",
            F.inline(F.array_distinct(F.transform("cells", roll_up_cell))),
        )
        .withColumnRenamed("count", output_col)
    )


def cube_with_distinct_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    distinct_counts: Mapping[str, str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Compute a cube over low-cardinality ``dimensions``, with the grouping id as ``level``.

    ``distinct_counts`` and ``sums`` map output columns to source columns. With four dimensions and
    two distinct counts, Spark's native plan expands each input row 48 times; this function
    pre-aggregates and expands only the much smaller result. ``df`` is scanned once per distinct
    count and once for the sums.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    partial_aggs = (
        df.groupBy(*dimensions)
        .agg(*[F.sum(source).alias(name) for name, source in sums.items()])
        .cube(*dimensions)
        .agg(F.grouping_id().alias("level"), *sum_exprs)
    )
    for name, key in distinct_counts.items():
        counts = _distinct_counts(df, dimensions, key, name)
        partial_aggs = partial_aggs.unionByName(counts, allowMissingColumns=True)
    return partial_aggs.groupBy("level", *dimensions).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in distinct_counts], *sum_exprs
    )
