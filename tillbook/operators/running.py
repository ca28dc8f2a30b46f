"""Row numbers and running aggregates over groups too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import TOTAL
from tillbook.functions.ordering import Order, sort_columns
from tillbook.operators.blocks import BLOCK_COLUMN, Blocks


def _null_safe_add(left_col: str, right_col: str) -> Column:
    left = F.col(left_col).cast(TOTAL)
    right = F.col(right_col).cast(TOTAL)
    return F.coalesce(left + right, left, right)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    *,
    position: str = "position",
    sums: Mapping[str, str] | None = None,
    greatest_before: Mapping[str, str] | None = None,
    like: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add row numbers and running aggregates within each ``by`` group, sorted by ``order``.

    ``position`` names the 1-based row number column. ``sums`` maps each output column to an amount
    or count column to sum up to and including the current row. ``greatest_before`` maps each output
    column to a column whose maximum is taken over the preceding rows. Both ignore nulls. If ``by``
    is empty, the whole table is one group.

    The window is evaluated per block. Groups that span blocks are then adjusted with offsets
    aggregated from their preceding blocks. The offsets table has one row per block, which bounds
    the broadcast size.

    Computing block boundaries scans ``df`` twice. If that is expensive, pass as ``like`` a cheaper
    DataFrame with a similar distribution of the ``by`` and ``order`` columns.

    If ``distinct`` is set, rows are deduplicated first, reusing the shuffle the window requires.
    All duplicates of a row go to the same task, so no row should be heavily duplicated.
    """
    sums, greatest_before = sums or {}, greatest_before or {}
    blocks = Blocks.sample(df if like is None else like, by, order)
    with_blocks = blocks.assign(df)
    if distinct:
        with_blocks = with_blocks.repartition(BLOCK_COLUMN).distinct()

    preceding_blocks = (
        Window.partitionBy("_run")
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_offset(name: str, agg_func: Callable[[str], Column]) -> Column:
        offset = F.when(
            F.col("_run").isNotNull(), agg_func(name).over(preceding_blocks)
        )
        return offset.alias(f"_carried_{name}")

    block_offsets = (
        with_blocks.groupBy(BLOCK_COLUMN)
        .agg(
            F.count("*").alias(position),
            *[F.sum(source).alias(name) for name, source in sums.items()],
            *[F.max(source).alias(name) for name, source in greatest_before.items()],
        )
        .withColumn("_run", blocks.split_run())
        .select(
            BLOCK_COLUMN,
            *[compute_offset(name, F.sum) for name in (position, *sums)],
            *[compute_offset(name, F.max) for name in greatest_before],
        )
    )

    block_window = Window.partitionBy(BLOCK_COLUMN, *by).orderBy(*sort_columns(*order))
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    block_aggs = {
        position: F.row_number().over(block_window),
        **{
            name: F.sum(source).over(cumulative_window) for name, source in sums.items()
        },
        **{
            name: F.max(source).over(preceding_window)
            for name, source in greatest_before.items()
        },
    }
    group_aggs = {
        position: F.zeroifnull(f"_carried_{position}") + F.col(position),
        **{name: _null_safe_add(f"_carried_{name}", name) for name in sums},
        **{name: F.greatest(f"_carried_{name}", name) for name in greatest_before},
    }
    return (
        with_blocks.withColumns(block_aggs)
        .join(F.broadcast(block_offsets), BLOCK_COLUMN, "left")
        .withColumns(group_aggs)
        .drop(*block_offsets.columns)
    )
