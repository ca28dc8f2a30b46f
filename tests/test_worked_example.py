"""Test reports against hand-computed results for thirteen synthetic rows.

C1 has three addresses in two regions and P2 has two names. Rows 7 and 8 are deduplicated after
rounding. C3 ties with C4 and C5 with C6; C2 and C4 each have two orders tied for highest sales;
C1 and C6 share a name.
"""

import csv

import pytest

from tests.support import row_multiset, make_dataframe, row, collect_rows
from tillbook.plans.analysis import REPORTS
from tillbook.reports import customers, summaries
from tillbook.star.model import Counting, SalesModel

COLUMNS = (
    "order_id order_date customer_id customer_name segment city region "
    "product_id category sub_category product_name sales quantity profit"
).split()
ROWS = """\
O01,2015-02-01,C1,Ada,Household,Alder,East,P1,Interiors,Tables,Desk,100,1,10
O01,2015-02-01,C1,Ada,Household,Alder,East,P2,Electronics,Phones,Phone,50,1,5
O02,2015-11-08,C1,Ada,Household,Birch,East,P3,Stationery,Paper,Ream,30,3,-6
O03,2016-01-15,C1,Ada,Household,Cedar,West,P3,Stationery,Paper,Ream,20,2,4
O04,2015-03-01,C2,Bo,Business,Cedar,West,P1,Interiors,Tables,Desk,250,2,-25
O05,2016-03-01,C2,Bo,Business,Cedar,West,P2,Electronics,Phones,Phone II,250,5,75
O06,2016-06-01,C3,Cy,Household,Alder,East,P1,Interiors,Tables,Desk,150.001,1,15
O06,2016-06-01,C3,Cy,Household,Alder,East,P1,Interiors,Tables,Desk,150.004,1,15
O07,2016-07-04,C4,Di,Freelance,Dune,South,P3,Stationery,Paper,Ream,75,5,7.5
O08,2016-07-04,C4,Di,Freelance,Dune,South,P3,Stationery,Paper,Ream,75,5,7.5
O09,2017-01-01,C5,Ed,Business,Elm,North,P3,Stationery,Paper,Ream,1.005,1,-1.005
O10,2017-12-31,C6,Ada,Household,Dune,South,P3,Stationery,Paper,Ream,1.01,1,0.5
O11,2017-05-05,C7,Flo,Household,Elm,North,P4,Stationery,Labels,Sample,0,1,-2
"""


@pytest.fixture(scope="module")
def raw(spark):
    records = csv.DictReader(ROWS.splitlines(), COLUMNS)
    return make_dataframe(
        spark,
        [row(**record | {"quantity": int(record["quantity"])}) for record in records],
    )


@pytest.fixture(scope="module")
def keyed(raw):
    return SalesModel(raw)


@pytest.fixture(scope="module")
def as_written(raw):
    return SalesModel(raw, Counting.AS_WRITTEN)


def columns(report, *names):
    return [list(values) for values in zip(*collect_rows(report.select(*names)))]


def test_customer_totals(keyed, as_written):
    assert columns(customers.customer_totals(keyed), "customer_id", "total_sales") == [
        ["C2", "C1", "C3", "C4", "C5", "C6", "C7"],
        [500, 200, 150, 150, 1.01, 1.01, 0],
    ]
    assert collect_rows(customers.customer_totals(as_written))[0] == (
        "C1",
        "Ada",
        "Household",
        600,
        3,
    )


def test_excess_over_average(keyed, as_written):
    output_cols = ("customer_id", "avg_customer_sales", "above_avg_by", "rank")
    assert columns(customers.customer_excess_over_average(keyed), *output_cols) == [
        ["C2", "C1", "C3", "C4"],
        [143.15] * 4,
        [356.85, 56.85, 6.85, 6.85],
        [1, 2, 3, 3],
    ]
    assert collect_rows(
        customers.customer_excess_over_average(as_written).select(*output_cols)
    ) == [
        ("C1", 200.29, 399.71, 1),
        ("C2", 200.29, 299.71, 2),
    ]


def test_ranking(keyed, as_written):
    assert columns(
        customers.customer_ranking(keyed), "sales_rank", "dense_rank", "quartile"
    ) == [
        [1, 2, 3, 3, 5, 5, 7],
        [1, 2, 3, 3, 4, 4, 5],
        [1, 1, 2, 2, 3, 3, 4],
    ]
    per_region = customers.customer_ranking(as_written).filter("customer_id = 'C1'")
    assert columns(per_region, "region", "total_sales") == [
        ["East", "West"],
        [400, 200],
    ]


def test_scorecard(keyed, as_written):
    def get_first_c1_row(model):
        return collect_rows(
            customers.customer_scorecard(model).filter("customer_id = 'C1'")
        )[0][3:]

    assert get_first_c1_row(keyed) == ("East", 3, 50, 200, 13, 2, 4, 1)
    assert get_first_c1_row(as_written) == ("East", 3, 50, 400, 26, 2, 2, 1)


def test_top_bottom_and_single_order_customers(keyed, as_written):
    def format_ids(report):
        return " ".join(columns(report, "customer_id")[0])

    assert format_ids(customers.top_customers(keyed)) == "C2 C1 C3 C4 C5"
    assert format_ids(customers.top_customers(as_written)) == "C1 C2 C3 C4 C5"
    assert (
        format_ids(customers.top_ranked_customers(keyed).orderBy("customer_id"))
        == "C1 C2 C3 C4"
    )
    assert format_ids(customers.single_order_customers(keyed)) == "C3 C5 C6 C7"
    assert columns(
        customers.bottom_customers(keyed), "customer_id", "rank_from_bottom"
    ) == [
        ["C7", "C5", "C6", "C3", "C4"],
        [1, 2, 2, 4, 4],
    ]


def test_summaries(keyed):
    assert collect_rows(summaries.line_sales_summary(keyed)) == [(12, 83.5, 4, 33.3)]
    assert collect_rows(summaries.largest_line_gap(keyed)) == [
        ("Bo", "O04", 250, 250, 1)
    ]
    assert collect_rows(summaries.customer_value_summary(keyed)) == [
        (7, 143.15, 150, 500, 3.49, 4)
    ]
    assert collect_rows(summaries.revenue_concentration(keyed)) == [(4, 57.1, 99.8)]


def test_exact_and_rounded_means_are_different_thresholds(spark):
    totals = {"A": "1.00", "B": "1.01", "C": "1.01"}
    model = SalesModel(
        make_dataframe(spark, [row(customer_id=c, sales=s) for c, s in totals.items()])
    )
    assert customers.customers_above_average(model).count() == 2
    assert customers.customer_excess_over_average(model).count() == 0


@pytest.mark.parametrize("report", REPORTS.values())
def test_counting_modes_match_when_ids_are_unique(raw, report):
    unique_df = raw.filter("order_id NOT IN ('O02', 'O03', 'O05')")
    assert row_multiset(report(SalesModel(unique_df))) == row_multiset(
        report(SalesModel(unique_df, Counting.AS_WRITTEN))
    )
