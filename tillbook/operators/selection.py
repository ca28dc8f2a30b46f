"""Row selection: first per group, top N, above-mean filtering and new-row detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import floored_mean, rounded_mean
from tillbook.functions.ordering import (
    Order,
    SortKey,
    sort_columns,
    sort_struct,
    unpack_sort_struct,
)


def first_per_group(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the ``by`` and ``order`` columns of the first row in each ``by`` group.

    Uses an aggregate instead of a window, so each task shuffles only one candidate per group.
    """
    first_rows = df.groupBy(*by).agg(F.min(sort_struct(*order)).alias("_first"))
    return first_rows.select(*by, *unpack_sort_struct("_first", *order))


def top_n(
    df: DataFrame, sort_key: SortKey, tie_breakers: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``sort_key`` and ``tie_breakers``, ranked by ``sort_key`` only.

    Ranks within a sorted prefix match the global ranks, so only ``n`` rows need to be ranked.
    """
    top_rows = df.orderBy(*sort_columns(sort_key, *tie_breakers)).limit(n)
    return top_rows.withColumn(
        rank_col, F.rank().over(Window.orderBy(*sort_columns(sort_key)))
    )


def top_ranked(df: DataFrame, sort_key: SortKey, k: int, rank_col: str) -> DataFrame:
    """Return all rows whose rank by ``sort_key`` is at most ``k``, including ties.

    The top ``k`` values are computed first and each row looks up its rank in that array, so tied
    rows are never shuffled into a single task.
    """
    key = sort_struct(sort_key)
    top_keys = (
        df.orderBy(*sort_columns(sort_key))
        .limit(k)
        .agg(F.sort_array(F.collect_list(key)))
    )
    return df.withColumn(rank_col, F.array_position(top_keys.scalar(), key)).filter(
        F.col(rank_col) > 0
    )


def above_mean(
    df: DataFrame, amount_col: str, mean_col: str, *, rounded: bool = False
) -> DataFrame:
    """Return rows where ``amount_col`` strictly exceeds its mean, adding the mean as ``mean_col``.

    ``mean_col`` is always rounded to the cent. The comparison uses the rounded mean only if
    ``rounded`` is set.
    """
    threshold = rounded_mean(amount_col) if rounded else floored_mean(amount_col)
    stats = df.agg(
        F.struct(
            threshold.cast(df.schema[amount_col].dataType).alias("threshold"),
            rounded_mean(amount_col).alias("mean"),
        )
    ).scalar()
    return df.filter(F.col(amount_col) > stats["threshold"]).withColumn(
        mean_col, stats["mean"]
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of ``incoming`` that are not in ``existing``, using null-safe equality.

    Duplicates within ``incoming`` are not removed.

    An anti join can only broadcast its right side. Filtering ``existing`` with a semi join first
    lets Spark broadcast a small incoming batch instead of shuffling the large existing table.
    """
    condition = F.expr(
        " AND ".join(f"new.`{name}` <=> old.`{name}`" for name in incoming.columns)
    )
    new = incoming.alias("new")
    old = existing.alias("old")
    return new.join(old.join(new, condition, "semi"), condition, "anti")
