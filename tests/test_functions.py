"""Test monetary arithmetic and name normalization."""

import math
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tillbook.functions import money, names

amounts = st.decimals(-(10**20), 10**20, places=2) | st.decimals(-3, 3, places=2)


def apply(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def check(spark, column_fn, expected):
    assert dict(zip(expected, apply(spark, column_fn, expected))) == expected


def round_half_up(value, scale):
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value > 0 else -unscaled, 10**scale)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(pairs=st.lists(st.tuples(amounts, amounts), min_size=20, max_size=60))
@example(
    pairs=[
        (Decimal("4999999999999.99"), Decimal(10**15)),
        (Decimal("-0.01"), Decimal(2)),
    ]
)
def test_ratios_round_half_up_without_double_rounding(spark, pairs):
    columns = [pa.array(column, pa.decimal128(28, 2)) for column in zip(*pairs)]
    dividend_col = F.col("top")
    divisor_col = F.col("bottom")
    ratios_df = spark.createDataFrame(pa.table(columns, ["top", "bottom"])).select(
        money.exact_ratio(dividend_col, divisor_col),
        money.percentage(dividend_col, divisor_col),
    )
    for (dividend, divisor), result in zip(pairs, ratios_df.collect()):
        if divisor == 0:
            assert result == (None, None)
        else:
            exact = Fraction(dividend) / Fraction(divisor)
            assert result == (round_half_up(exact, 2), round_half_up(100 * exact, 1))


@pytest.mark.parametrize(
    ("values", "floored", "nearest"),
    [
        (["1.00", "1.01", "1.01"], "1.00", "1.01"),
        (["-1.00", "-1.00", "-1.01"], "-1.01", "-1.00"),
    ],
)
def test_floored_and_rounded_means(spark, values, floored, nearest):
    decimals = [*map(Decimal, values), None]
    assert apply(spark, money.floored_mean, decimals) == [Decimal(floored)]
    assert apply(spark, money.rounded_mean, decimals) == [Decimal(nearest)]


def test_match_name_normalizes_only_ascii_letters_and_spaces(spark):
    check(spark, names.match_name, {" ÉVA\xa0Elm, Jr\n": "Évaelm,jr\n"})


def test_name_variants_have_same_canonical_form(spark):
    # Synthetic names; the last variant is UTF-8 deliberately decoded as Latin-1.
    mojibake = "Renée\xa0Großfeld".encode().decode("latin-1")
    variants = ["Renée Großfeld", "GROSSFELD,  RENÉE ", "renee\xa0grossfeld", mojibake]
    assert set(apply(spark, names.canonical_name, variants)) == {"grossfeld renee"}
    check(spark, names.canonical_name, {"Ωdi Ãlm": "alm ωdi", "?!": "", None: None})
    check(
        spark,
        names.name_skeleton,
        {"grossfeld renee": "grsfldrn", "grosfield rene": "grsfldrn"},
    )
