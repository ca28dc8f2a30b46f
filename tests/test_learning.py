"""Models must beat their baselines on holdout data, avoid data leakage, and handle edge cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    make_dataframe,
    row,
    collect_rows,
    run_sql,
    write_data_dir,
)
from tillbook.learning import (
    customers,
    forecast,
    profit,
    queries,
    recommendations,
    segments,
    sql,
)
from tillbook.sources.inputs import read_input
from tillbook.star.model import SalesModel, read_model
from tillbook.star.sql import WITH_STAR

# Maps each model to its prediction columns and the reference SQL for its remaining columns.
DETERMINISTIC_OUTPUTS = {
    queries.customer_segments: (["cluster"], sql.SEGMENTED_CUSTOMERS_SQL),
    queries.repeat_purchase_model: (["probability"], sql.RETURNS_AFTER_CUTOFF_SQL),
    queries.customer_value_forecast: (["predicted_sales"], sql.SALES_AROUND_CUTOFF_SQL),
    queries.line_profit_model: (["predicted_profit"], sql.LATEST_YEAR_LINES_SQL),
    queries.product_recommendations: (
        ["score", "product_id"],
        sql.RECOMMENDATION_POSITIONS_SQL,
    ),
    queries.sales_forecast: (["forecast_sales"], sql.HELD_OUT_MONTHS_SQL),
}


@pytest.fixture(scope="module")
def one_buyer_dir(tmp_path_factory):
    rows = [row(order_date="2016-01-01"), row(order_date="2017-03-01", product_id="P2")]
    return write_data_dir(tmp_path_factory.mktemp("one_buyer"), sales_raw=rows)


@pytest.mark.parametrize("query", DETERMINISTIC_OUTPUTS)
@pytest.mark.parametrize("tables", ["awkward_dir", "one_buyer_dir", "empty_dir"])
@pytest.mark.usefixtures("as_if_large")
def test_returns_expected_rows_with_finite_predictions(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    prediction_cols, expected_sql = DETERMINISTIC_OUTPUTS[query]
    result = query(spark, data_dir)
    assert_matches_sql(result.drop(*prediction_cols), expected_sql, data_dir)
    assert np.isfinite(result.toPandas()[prediction_cols[0]].astype(float)).all()


def test_segments_are_compact_and_converged(spark, medium_dir):
    result = queries.customer_segments(spark, medium_dir).toPandas()
    points = np.c_[
        result.recency_days, np.log1p(result.orders), np.log(result.total_sales)
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[result.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((points - centroids[result.cluster]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert (nearest == result.cluster).mean() >= 0.95


def test_fewer_distinct_customers_than_segments(spark):
    raw = make_dataframe(
        spark, [row(customer_id=f"C{n}", sales=10 ** (n % 3)) for n in range(9)]
    )
    result = segments.customer_segments(SalesModel(raw))
    assert sorted(collect_rows(result.groupBy("cluster").count())) == [
        (0, 3),
        (1, 3),
        (2, 3),
    ]


def test_repeat_purchase_model_scores_returning_customers_higher(spark, medium_dir):
    result = customers.repeat_purchase_model(read_model(spark, medium_dir))
    scored = result.predictions.toPandas()
    churned, returning = (
        group.values for _, group in scored.groupby("returned").probability
    )
    auc = (np.sign(returning[:, None] - churned).mean() + 1) / 2
    assert scored.probability.between(0, 1).all() and auc >= 0.8
    assert result.quality["auc"] == pytest.approx(auc, abs=0.005)


def test_value_forecast_beats_previous_year_baseline(spark, medium_dir):
    result = customers.customer_value_forecast(read_model(spark, medium_dir))
    sales = result.predictions.toPandas().set_index("customer_id").astype(float)
    log_sales = np.log1p(sales.clip(lower=0))
    rmse = log_sales.sub(log_sales.actual_sales, axis=0).pow(2).mean().pow(0.5)
    assert sales.predicted_sales.min() >= 0
    assert rmse.predicted_sales <= 0.9 * rmse.previous_sales
    assert result.quality == pytest.approx(
        {"log_rmse": rmse.predicted_sales, "baseline_log_rmse": rmse.previous_sales}
    )


def test_profit_model_halves_constant_margin_baseline_error(spark, medium_dir):
    result = profit.line_profit_model(read_model(spark, medium_dir))
    lines = result.predictions.select("sales", "profit", "predicted_profit").toPandas()
    lines = lines.dropna().astype(float)
    ((margin,),) = collect_rows(
        run_sql(
            f"""{WITH_STAR} SELECT sum(profit) / sum(sales) FROM order_lines
            WHERE sales + profit IS NOT NULL
                AND year(order_date) < (SELECT max(year(order_date)) FROM order_lines)""",
            medium_dir,
        )
    )
    mae = (lines.predicted_profit - lines.profit).abs().mean()
    assert mae <= (margin * lines.sales - lines.profit).abs().mean() / 2
    assert result.quality["mean_absolute_error"] == pytest.approx(mae)


def test_profit_model_predicts_loss_for_deep_discount(spark):
    history = [row(order_id=f"O{n}", sales=100, profit=30) for n in range(3)]
    latest = [row(order_date="2017-01-01", sales=50, discount="0.5", profit=None)]
    result = profit.line_profit_model(
        SalesModel(make_dataframe(spark, history + latest))
    )
    assert result.predictions.first().predicted_profit == pytest.approx(-20)


def test_sales_forecast_beats_mean_baseline(spark, large_dir):
    result = forecast.sales_forecast(read_model(spark, large_dir))
    months = result.predictions.toPandas()
    cutoff = months.month.min()
    baseline = run_sql(
        f"""{WITH_STAR} SELECT sub_category, sum(sales)::DOUBLE / 12 AS flat
        FROM order_lines JOIN keyed_products USING (product_id)
        WHERE order_date < DATE '{cutoff}' AND order_date >= DATE '{cutoff}' - INTERVAL 1 YEAR
        GROUP BY sub_category""",
        large_dir,
    )
    months = months.merge(baseline.to_pandas())
    errors = months[["forecast_sales", "flat"]].sub(
        months.actual_sales.astype(float), axis=0
    )
    error, baseline_error = errors.abs().sum()
    assert error <= 0.8 * baseline_error
    assert result.quality["absolute_error"] == pytest.approx(error)


def test_purely_seasonal_series_is_forecast_exactly(spark):
    months = [
        date(year, month, 5) for year in (2015, 2016, 2017) for month in range(1, 13)
    ]
    raw = make_dataframe(
        spark, [row(order_date=day, sales=10 * day.month) for day in months]
    )
    assert forecast.sales_forecast(SalesModel(raw)).quality == pytest.approx(
        {"absolute_error": 0, "baseline_absolute_error": 180}, abs=1e-9
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, medium_dir
):
    result = recommendations.product_recommendations(read_model(spark, medium_dir))
    recs = result.predictions.toPandas().sort_values(["customer_id", "position"])
    purchases = run_sql(sql.PURCHASES_SQL, medium_dir).to_pandas()
    train = purchases[purchases.known]
    holdout = purchases[~purchases.known]
    assert (
        recs.merge(train).empty
        and not recs.duplicated(["customer_id", "product_id"]).any()
    )
    assert recs.groupby("customer_id").score.is_monotonic_decreasing.all()

    buyer_counts = train.groupby("product_id").size()
    best_sellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = (
        train.groupby("customer_id")
        .product_id.agg(set)
        .map(
            lambda purchased: [
                product for product in best_sellers if product not in purchased
            ][:5]
        )
    )
    hits = len(recs.merge(holdout))
    baseline_hits = len(baseline.explode().reset_index().merge(holdout))
    assert hits > 1.3 * baseline_hits
    assert result.quality == {"hits": hits, "baseline_hits": baseline_hits}


def test_niche_customers_get_recommendations_from_same_niche(spark):
    rng = np.random.default_rng(0)
    rows = [
        row(customer_id=f"C{customer}", product_id=f"P{product}")
        for customer in range(300)
        for product in rng.choice(300, 25, replace=False)
    ]
    rows += [
        row(
            customer_id=f"{niche}{customer}",
            product_id=f"{niche}{product}",
            sub_category=niche,
        )
        for niche in "XY"
        for customer in range(15)
        for product in rng.choice(12, 4, replace=False)
    ]
    raw = make_dataframe(spark, [*rows, row(order_date="2017-12-31")])
    recs = recommendations.product_recommendations(
        SalesModel(raw)
    ).predictions.collect()
    prefix_pairs = {(rec.customer_id[0], rec.product_id[0]) for rec in recs}
    assert prefix_pairs == {("C", "P"), ("X", "X"), ("Y", "Y")}


def test_recommends_remaining_products_when_nearly_all_are_purchased(spark):
    purchased = [row(product_id=f"P{n:04d}") for n in range(2500)]
    remaining = [
        row(customer_id="C2", product_id=product_id) for product_id in ("Y", "Z")
    ]
    raw = make_dataframe(spark, [*purchased, *remaining, row(order_date="2017-12-31")])
    recs = recommendations.product_recommendations(SalesModel(raw)).predictions
    assert sorted(rec[1:3] for rec in collect_rows(recs) if rec[0] == "C1") == [
        (1, "Y"),
        (2, "Z"),
    ]


@pytest.mark.parametrize(
    ("job", "held_out_days", "scrambled", "columns"),
    [
        (
            customers.repeat_purchase_model,
            180,
            "customer_id",
            ["customer_id", "probability"],
        ),
        (
            customers.customer_value_forecast,
            365,
            "sales",
            ["customer_id", "predicted_sales"],
        ),
        (profit.line_profit_model, 365, "profit", ["order_id", "predicted_profit"]),
        (
            forecast.sales_forecast,
            184,
            "sales",
            ["sub_category", "month", "forecast_sales"],
        ),
        (
            recommendations.product_recommendations,
            180,
            "product_id",
            ["customer_id", "position", "product_id"],
        ),
    ],
)
def test_holdout_rows_do_not_affect_predictions(
    spark, small_dir, job, held_out_days, scrambled, columns
):
    last_day = date(2017, 12, 31)
    raw = read_input(spark, small_dir).unionByName(
        make_dataframe(spark, [row(order_date=last_day)])
    )
    replacement = (
        F.reverse(scrambled) if scrambled.endswith("_id") else -F.col(scrambled)
    )
    is_holdout = F.col("order_date") > last_day - timedelta(held_out_days)
    altered = raw.withColumn(
        scrambled, F.when(is_holdout, replacement).otherwise(F.col(scrambled))
    )
    expected, actual = (
        job(SalesModel(df)).predictions.select(*columns).orderBy(*columns).toPandas()
        for df in (raw, altered)
    )
    pd.testing.assert_frame_equal(expected, actual, rtol=1e-6)
