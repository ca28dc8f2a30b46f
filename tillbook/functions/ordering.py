"""Sort orders in which nulls always come last.

An order is a sequence of column names, any of which may be wrapped in ``Descending``. The same
order can be used in a sort, a window, or an aggregate that selects a group's first row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Descending:
    """Sort a numeric column in descending order."""

    name: str


SortKey = str | Descending
Order = Sequence[SortKey]


def key_name(key: SortKey) -> str:
    """Return the column name of a sort key."""
    return key.name if isinstance(key, Descending) else key


def sort_columns(*sort_keys: SortKey) -> list[Column]:
    """Convert sort keys to nulls-last expressions for ``orderBy``."""
    return [
        (
            F.desc_nulls_last(key.name)
            if isinstance(key, Descending)
            else F.asc_nulls_last(key)
        )
        for key in sort_keys
    ]


def sort_struct(*sort_keys: SortKey) -> Column:
    """Pack sort keys into a struct whose minimum corresponds to the first row in sort order."""
    fields = []
    for index, key in enumerate(sort_keys):
        column = "`{}`".format(key_name(key).replace("`", "``"))
        sign = "-" if isinstance(key, Descending) else ""
        fields.append(
            f"{column} IS NULL AS missing_{index}, {sign}{column} AS value_{index}"
        )
    return F.expr(f"struct({', '.join(fields)})")


def unpack_sort_struct(struct_column: str, *sort_keys: SortKey) -> list[Column]:
    """Extract the original columns from the ``sort_struct`` stored in ``struct_column``."""
    columns = []
    for index, key in enumerate(sort_keys):
        value = F.col(f"{struct_column}.value_{index}")
        columns.append(
            (-value if isinstance(key, Descending) else value).alias(key_name(key))
        )
    return columns
