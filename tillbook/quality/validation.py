"""Validate raw sales rows and split them into clean and quarantine tables."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import salted_join
from tillbook.schema import SALES_COLUMNS
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLEAN_TABLE = "sales_clean"
QUARANTINE_TABLE = "sales_quarantine"


def _any_null(*columns: str) -> Column:
    return F.greatest(*[F.isnull(name) for name in columns])


def conflicting_row_ids(raw: DataFrame) -> DataFrame:
    """Return row ids shared by rows with different values. Exact duplicates are not conflicts.

    Only ids are shuffled to find duplicates; full rows are compared only for the duplicated ids.
    """
    duplicate_ids = materialize(
        raw.groupBy("row_id").count().filter("count > 1").select("row_id")
    )
    candidate_rows = salted_join(
        raw.select(*SALES_COLUMNS), duplicate_ids, "row_id", "semi"
    )
    version_counts = candidate_rows.distinct().groupBy("row_id").count()
    return version_counts.filter(F.col("count") > 1).select("row_id")


def with_failed_checks(raw: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of comma-separated failed checks, empty for valid rows.

    Negative amounts and quantities represent refunds and are valid.
    """
    checks = {
        "missing_id": _any_null("order_id", "customer_id", "product_id"),
        "missing_date": F.isnull("order_date"),
        "missing_measure": _any_null("sales", "quantity", "discount", "profit"),
        "shipped_early": F.col("ship_date") < F.col("order_date"),
        "bad_discount": ~F.col("discount").between(0, 1),
        "row_id_conflict": F.col("_conflict"),
    }
    # Materialize for size statistics, so Spark can broadcast a small result and avoid a shuffle.
    conflicts = materialize(conflicting_row_ids(raw)).withColumn(
        "_conflict", F.lit(True)
    )
    reasons = F.concat_ws(
        ",", *[F.when(failed, name) for name, failed in checks.items()]
    )
    return salted_join(raw, conflicts, "row_id", "left").select(
        *raw.columns, reasons.alias("reasons")
    )


def validate_sales_rows(raw: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Write each row to the clean or quarantine table and return the failure count per check."""
    checked_df = materialize(with_failed_checks(raw))
    is_valid = F.col("reasons") == ""
    warehouse.table(CLEAN_TABLE).replace(checked_df.filter(is_valid).drop("reasons"))
    quarantine = warehouse.table(QUARANTINE_TABLE)
    quarantine.replace(checked_df.filter(~is_valid))
    failed_checks = quarantine.read().select(
        F.explode(F.split("reasons", ",")).alias("check")
    )
    failure_counts = dict(failed_checks.groupBy("check").count().collect())
    log.info("rows failing each check: %s", failure_counts)
    return failure_counts
