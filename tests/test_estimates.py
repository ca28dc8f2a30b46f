"""Test that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_matches_sql, collect_rows, run_sql
from tillbook.estimates import queries, sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = collect_rows(run_sql(sql.EXACT_DISTINCT_COUNTS_SQL, data_dir))
    exact_counts = {row[:4]: row[4:] for row in exact_rows}
    estimates = collect_rows(queries.approx_distinct_rollup(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[4:] == pytest.approx(exact_counts[row[:4]], rel=0.05, abs=2)


def test_quartiles_are_within_half_a_percent(spark, data_dir):
    quartiles_df = queries.approx_customer_quartiles(spark, data_dir)
    assert_matches_sql(quartiles_df.drop("quartile"), sql.LIFETIME_SALES_SQL, data_dir)
    rows = collect_rows(quartiles_df)
    totals = sorted(total for _, total, _ in rows)
    n = len(rows)
    rank_tolerance = 0.005 * n + 1
    for _, total, quartile in rows:
        assert n - bisect_right(totals, total) <= quartile * n / 4 + rank_tolerance
        assert n - bisect_left(totals, total) >= (quartile - 1) * n / 4 - rank_tolerance
    assignments = sorted({row[1:] for row in rows})
    assert all(
        a[0] < b[0] and a[1] >= b[1] for a, b in zip(assignments, assignments[1:])
    )


def test_percentiles_are_input_values_within_rank_tolerance(spark, data_dir):
    amounts = dict(collect_rows(run_sql(sql.SORTED_LINE_SALES_SQL, data_dir)))
    estimates = collect_rows(queries.approx_line_percentiles(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (key, len(values)) for key, values in amounts.items()
    }
    for key, n, *percentiles in estimates:
        for quantile, value in zip([0.5, 0.9, 0.99], percentiles):
            low_rank = bisect_left(amounts[key], value)
            high_rank = bisect_right(amounts[key], value)
            assert low_rank < high_rank
            assert (
                low_rank - (0.002 * n + 1)
                <= quantile * n
                <= high_rank + (0.002 * n + 1)
            )


def test_dominant_ids_match_exact_result(spark, data_dir):
    assert_matches_sql(
        queries.approx_dominant_ids(spark, data_dir), sql.DOMINANT_IDS_SQL, data_dir
    )
