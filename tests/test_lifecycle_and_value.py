"""Test lifecycle and value reports against hand-computed results for four synthetic customers."""

from datetime import date

import pytest

from tests.support import make_dataframe, row, collect_rows
from tillbook.reports import lifecycle, value
from tillbook.star.model import SalesModel

# Lifetime sales are A 100, B 60, C 30 and D 10. The latest order date is 10 January 2017.
ORDERS = [
    ("A", "2016-11-05", 50, "Alder", "East"),
    ("A", "2016-12-01", 20, "Birch", "West"),
    ("A", "2017-01-10", 30, "Alder", "East"),
    ("B", "2016-11-20", 20, "Birch", "West"),
    ("B", "2017-01-05", 40, "Birch", "West"),
    ("C", "2016-12-01", 30, "Alder", "East"),
    ("D", "2017-01-01", 10, "Alder", "East"),
]
NOVEMBER = date(2016, 11, 1)
DECEMBER = date(2016, 12, 1)
JANUARY = date(2017, 1, 1)


@pytest.fixture(scope="module")
def model(spark):
    columns = ("customer_id", "order_date", "sales", "city", "region")
    rows = [
        row(order_id=f"O{n}", **dict(zip(columns, order)))
        for n, order in enumerate(ORDERS)
    ]
    return SalesModel(make_dataframe(spark, rows).coalesce(1))


def collect_sorted_rows(report, *columns):
    return sorted(collect_rows(report.select(*columns or report.columns)))


def test_cohort_retention(model):
    assert collect_sorted_rows(lifecycle.cohort_retention(model)) == [
        (NOVEMBER, 0, 2, 2, 100, 70),
        (NOVEMBER, 1, 2, 1, 50, 20),
        (NOVEMBER, 2, 2, 2, 100, 70),
        (DECEMBER, 0, 1, 1, 100, 30),
        (JANUARY, 0, 1, 1, 100, 10),
    ]


def test_quartile_migration(model):
    transitions = [(0, 3), (1, 2), (2, 0), (3, 1)]
    assert collect_sorted_rows(lifecycle.quartile_migration(model)) == [
        (2017, *pair, 1) for pair in transitions
    ]


def test_customer_is_active_for_30_days_including_order_date(model):
    daily = {
        record[0]: record[1:]
        for record in collect_rows(lifecycle.rolling_active_customers(model.raw))
    }
    assert len(daily) == 67 and daily[DECEMBER] == (1, 2, 3, 3)
    assert (daily[date(2016, 12, 19)], daily[date(2016, 12, 20)]) == (
        (0, 0, 3, 3),
        (0, 0, 2, 3),
    )


def test_returning_to_previous_address_creates_new_version(model):
    history = lifecycle.customer_address_history(model.raw).filter(
        "customer_id IN ('A', 'B')"
    )
    assert collect_sorted_rows(
        history, "customer_id", "version", "city", "valid_to", "order_days"
    ) == [
        ("A", 1, "Alder", DECEMBER, 1),
        ("A", 2, "Birch", date(2017, 1, 10), 1),
        ("A", 3, "Alder", None, 1),
        ("B", 1, "Birch", None, 2),
    ]


def test_winback_candidates_ignore_replayed_orders(spark, model):
    new_batch = make_dataframe(
        spark,
        [row(customer_id="C", order_id="O5"), row(customer_id="D", order_id="O9")],
    )
    candidates = lifecycle.winback_candidates(model, new_batch)
    assert collect_sorted_rows(
        candidates, "customer_id", "order_total", "days_inactive"
    ) == [("C", 30, 40)]


def test_pareto_top_group_ends_when_share_reaches_exactly_80_percent(model):
    assert collect_sorted_rows(
        value.customer_pareto(model), "position", "cumulative_share", "in_top_80"
    ) == [
        (1, 0.5, True),
        (2, 0.8, True),
        (3, 0.95, False),
        (4, 1, False),
    ]


def test_equal_order_counts_get_same_frequency_score(model):
    assert collect_sorted_rows(value.rfm_scores(model)) == [
        ("A", 0, 3, 100, 4, 4, 4),
        ("B", 5, 2, 60, 3, 3, 3),
        ("C", 40, 1, 30, 1, 1, 2),
        ("D", 9, 1, 10, 2, 1, 1),
    ]


def test_value_tiers(model):
    tiers = collect_sorted_rows(
        value.customer_value_tiers(model), "customer_id", "tier", "tier_mean"
    )
    assert tiers == [("A", 3, 100), ("B", 2, 80), ("C", 1, 50), ("D", 1, 50)]
