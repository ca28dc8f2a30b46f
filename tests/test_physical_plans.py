"""Test that physical plans retain the optimizations needed to scale."""

import re

import pytest

from tests.support import make_dataframe, row
from tillbook.plans.analysis import REPORTS
from tillbook.quality import audits, validation
from tillbook.reports import customers
from tillbook.star.model import SalesModel, read_model

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, medium_dir, capsys):
    def explain(report):
        report(read_model(spark, medium_dir)).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_prune_columns_and_push_down_filters(plan_of):
    plan = plan_of(customers.customer_totals)
    scans = re.findall(r"ReadSchema: (.*)", plan)
    assert len(scans) == 2 and not re.search(
        "product_name|postal_code|row_id", "".join(scans)
    )
    assert plan.count("PushedFilters: [IsNotNull(customer_id)]") == 2


def test_top_customers_pushes_down_customer_id_filter(plan_of):
    assert re.search(
        r"PushedFilters: .*In\(customer_id", plan_of(customers.top_customers)
    )


@pytest.mark.parametrize("order_id", ["O1", None])
def test_hot_key_duplicates_are_reduced_before_shuffle(spark, order_id):
    unique_rows = [row(order_id=f"O{i}", sales=i) for i in range(1000)]
    model = SalesModel(
        make_dataframe(spark, unique_rows + [row(order_id=order_id)] * 500)
    )
    assert model.lines_by_order.sameSemantics(model.lines)


@pytest.mark.parametrize(
    ("check", "costly_step"),
    [
        (audits.order_conflicts, "Expand"),
        (validation.conflicting_row_ids, "HashAggregate"),
    ],
)
def test_expensive_comparisons_run_after_semi_join_filter(plan_of, check, costly_step):
    plan_tree = plan_of(lambda model: check(model.raw)).split("\n\n")[0]
    above_join, below_join = plan_tree.split("LeftSemi")
    assert costly_step in above_join and costly_step not in below_join
