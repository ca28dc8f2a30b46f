"""Column definitions for the denormalized sales table and the tables derived from it."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# The columns of one exported order line, in export order.
SALES_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
)

# All columns outside these three groups are strings.
INTEGER_COLUMNS = ("row_id", "quantity")
DATE_COLUMNS = ("order_date", "ship_date")
AMOUNT_COLUMNS = ("sales", "discount", "profit")

ADDRESS_COLUMNS = ("city", "state", "region", "country")
CUSTOMER_ATTRIBUTES = ("customer_name", "segment", *ADDRESS_COLUMNS)
PRODUCT_ATTRIBUTES = ("product_name", "category", "sub_category")
LINE_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
    "sales",
    "quantity",
    "discount",
    "profit",
)


class SchemaError(ValueError):
    """Raised when an input has missing or duplicate columns."""


def require_columns(
    df: DataFrame, expected: Iterable[str] = SALES_COLUMNS
) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``SchemaError`` listing the missing columns."""
    present = set(df.columns)
    missing = [name for name in expected if name not in present]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    return df
