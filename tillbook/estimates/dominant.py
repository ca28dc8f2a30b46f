"""Heavy-hitter detection for customer and product ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_KINDS = {"customer": "customer_id", "product": "product_id"}


def find_heavy_hitters(raw: DataFrame, min_support: float = 0.004) -> DataFrame:
    """Return the customer and product ids whose fraction of all rows is at least ``min_support``.

    A frequent-items sketch yields at most 1 / ``min_support`` candidates per id column, with no
    false negatives. A second pass counts only those, so shuffle size is independent of cardinality.
    """
    candidates = raw.freqItems(list(ID_KINDS.values()), min_support).first()
    candidate_columns = [
        F.when(F.col(key).isin(ids), F.col(key)).alias(kind)
        for (kind, key), ids in zip(ID_KINDS.items(), candidates)
    ]
    total_rows = raw.count()
    return (
        raw.select(*candidate_columns)
        .unpivot([], list(ID_KINDS), "kind", "id")
        .dropna()
        .groupBy("kind", "id")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= min_support * total_rows)
        .withColumn("total_rows", F.lit(total_rows))
    )
