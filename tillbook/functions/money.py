"""Exact money arithmetic.

Amounts stay decimals from the scan to the last step, so results do not depend on the order in
which tasks sum them. Ties always round away from zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

MONEY = DecimalType(18, 2)
# Wide enough for any total, with headroom so a ratio's intermediate results lose no precision.
TOTAL = DecimalType(30, 2)


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places: 1.005 gives 1.01 and -1.005 gives -1.01."""
    return F.round(amount, 2).cast(MONEY)


def _floor_divide(dividend: Column, positive_divisor: Column) -> Column:
    return (dividend - F.pmod(dividend, positive_divisor)) / positive_divisor


def exact_ratio(dividend: Column, divisor: Column, places: int = 2) -> Column:
    """Divide totals or counts and round once. Return null if either is null or the divisor is zero.

    Spark's decimal division already rounds, so rounding its result would cause double rounding.
    """
    dividend = dividend.cast(TOTAL)
    divisor = divisor.cast(TOTAL)
    scale = 10**places
    units = _floor_divide(
        F.abs(dividend) * (2 * scale) + F.abs(divisor), F.abs(divisor) * 2
    )
    sign = F.when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return F.when(divisor != 0, units * sign / scale).cast(DecimalType(34, places))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, to one decimal place; null for a zero total."""
    return exact_ratio(part.cast(TOTAL) * 100, total, places=1)


def rounded_mean(amount: Column | str) -> Column:
    """Aggregate the non-null amounts to their mean, rounded to the cent."""
    return exact_ratio(F.sum(amount), F.count(amount))


def floored_mean(amount: Column | str) -> Column:
    """Aggregate the non-null amounts to their mean, rounded down to the cent.

    An amount in whole cents exceeds the exact mean if and only if it exceeds this value.
    """
    count = F.count(amount)
    cents = _floor_divide(F.sum(amount).cast(TOTAL) * 100, count)
    return F.when(count > 0, cents / 100).cast(TOTAL)


def cast_output_numerics(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double and integer columns to bigint for final output."""
    output_types = {DecimalType: "double", IntegerType: "bigint"}
    casts = {
        field.name: F.col(field.name).cast(output_types[type(field.dataType)])
        for field in df.schema
        if type(field.dataType) in output_types
    }
    return df.withColumns(casts) if casts else df
