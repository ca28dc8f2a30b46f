"""An optimization barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def optimization_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so downstream steps reuse its result. Use only as a top-level output column.

    Spark inlines a projected expression at every reference in filters and join keys. It does not
    inline through a generator, so this explodes a single-element array.
    """
    return F.explode(F.array(expr))
