"""Tests for model accuracy on held-out data and for the absence of data leakage."""

from collections import defaultdict
from datetime import datetime
from math import isfinite
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tallyboard import Store
from tallyboard.plans.models.forecast import FORECAST_ERRORS, forecast_agent_sales
from tallyboard.plans.models.hostile_logins import classify_hostile_logins
from tallyboard.plans.models.outlook import predict_target_attainment
from tallyboard.plans.models.recommendations import recommend_products
from tallyboard.plans.models.segments import STYLE_FEATURES, segment_agents
from tallyboard.schema import INPUT_TABLES
from tests.support.compare import (
    assert_matches_sql,
    connect_duckdb,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.tables import write_source

SELLING_STYLES_SQL = """
    SELECT agent_id, avg(ln(quantity)) AS log_quantity,
           100 * (1 - sum(quantity::DOUBLE * unit_price) / sum(quantity::DOUBLE * list_price))
               AS discount_percent,
           count(*) / count(DISTINCT sale_ts) AS basket_size
    FROM agent_sales JOIN products USING (product_id)
    WHERE quantity > 0 AND list_price > 0
    GROUP BY agent_id
    HAVING count(*) >= 20
"""


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def copy_source_with_overrides(source: str, output_dir: Path, **overrides: str) -> str:
    """Copy a source directory, replacing the given tables with SQL query results."""
    for table in INPUT_TABLES:
        query = overrides.get(table.name, f"FROM {table.name}")
        connect_duckdb(source).sql(
            f"COPY ({query}) TO '{output_dir}/{table.name}.parquet'"
        )
    return str(output_dir)


def get_products_by_agent(source: str, condition: str) -> dict[int, set[int]]:
    result = connect_duckdb(source).sql(f"""
        SELECT agent_id, list(product_id) FROM agent_sales JOIN products USING (product_id)
        WHERE quantity > 0 AND {condition} GROUP BY agent_id""")
    return defaultdict(
        set, {agent: set(products) for agent, products in result.fetchall()}
    )


def test_attainment_prediction_beats_constant_baseline_without_leakage(
    spark, medium, tmp_path
):
    predictions_df = predict_target_attainment(spark, medium)
    pdf = predictions_df.toArrow().to_pandas()
    assert area_under_roc(pdf.reached, pdf.probability) >= 0.75
    assert ((pdf.probability - pdf.reached) ** 2).mean() < 0.85 * pdf.reached.var(
        ddof=0
    )

    truncated_source = copy_source_with_overrides(
        medium, tmp_path, agent_sales="FROM agent_sales WHERE sale_ts < '2025-07-01'"
    )
    truncated_df = predict_target_attainment(spark, truncated_source)
    assert collect_sorted_tuples(truncated_df.drop("reached")) == collect_sorted_tuples(
        predictions_df.drop("reached")
    )


def test_attainment_prediction_reports_actuals_for_edge_cases(spark, awkward):
    predictions_df = predict_target_attainment(spark, awkward)
    expected_sql = """
        SELECT t.agent_id, target_amount,
               coalesce(sum(amount) FILTER (month(sale_ts) <= 6), 0) AS half_year_sales,
               coalesce(sum(amount), 0) >= target_amount AS reached
        FROM sales_targets t
        LEFT JOIN (SELECT *, quantity::DECIMAL(20, 2) * unit_price AS amount FROM agent_sales) s
            ON s.agent_id = t.agent_id AND year(sale_ts) = 2025
        WHERE target_year = '2025-01-01'
        GROUP BY t.agent_id, target_amount"""
    assert_matches_sql(predictions_df.drop("probability"), expected_sql, awkward)
    assert all(0 <= row["probability"] <= 1 for row in collect_dicts(predictions_df))


def test_attainment_probability_is_half_without_prior_targets(spark, shop_with):
    folders = shop_with(sales_targets=[(1000, "2025-01-01", 100)])
    assert collect_sorted_tuples(predict_target_attainment(spark, folders)) == [
        (1000, 100, 500, True, 0.5)
    ]


def test_forecast_beats_prior_year_baseline_without_leakage(
    spark, medium, warehouse_on, tmp_path
):
    folders = warehouse_on(medium)
    forecast_df = forecast_agent_sales(spark, folders)
    pdf = forecast_df.toArrow().to_pandas().astype(float)
    error = (pdf.forecast - pdf.actual_sales).abs().sum()
    naive_error = (pdf.year_ago_sales - pdf.actual_sales).abs().sum()
    assert error <= 0.85 * naive_error
    assert pdf.forecast.sum() == pytest.approx(pdf.actual_sales.sum(), rel=0.1)
    (metrics,) = collect_sorted_tuples(Store(spark, folders).read(FORECAST_ERRORS))
    assert metrics[:3] == pytest.approx((2025, error, naive_error))

    truncated_source = copy_source_with_overrides(
        medium, tmp_path, agent_sales="FROM agent_sales WHERE sale_ts < '2025-01-01'"
    )
    truncated_df = forecast_agent_sales(spark, truncated_source)
    assert collect_sorted_tuples(
        truncated_df.drop("actual_sales")
    ) == collect_sorted_tuples(forecast_df.drop("actual_sales"))


def test_forecast_uses_oldest_sales_without_seasonal_bias_from_partial_year(
    spark, tmp_path
):
    def run_forecast(first_amount: int) -> list[float]:
        quarters = [datetime(2021 + n // 4, 1 + n % 4 * 3, 1) for n in range(16)]
        sales = [
            ("2020-10-01", 1, 1, 1, first_amount),
            *((day, 1, 1, 1, 100) for day in quarters),
        ]
        source = write_source(tmp_path / str(first_amount), agent_sales=sales)
        return [
            row[-1]
            for row in collect_sorted_tuples(forecast_agent_sales(spark, source))
        ]

    assert run_forecast(100) == pytest.approx([100] * 4)
    assert run_forecast(1000)[3] > 101


def test_forecast_reports_actuals_for_edge_cases(spark, awkward):
    forecast_df = forecast_agent_sales(spark, awkward)
    expected_sql = """
        SELECT agent_id, q::INT AS quarter_no,
               coalesce(sum(amount) FILTER (quarter_no = 20250 + q), 0) AS actual_sales,
               coalesce(sum(amount) FILTER (quarter_no = 20240 + q), 0) AS year_ago_sales
        FROM (SELECT agent_id, quantity::DECIMAL(20, 2) * unit_price AS amount,
                     10 * year(sale_ts) + quarter(sale_ts) AS quarter_no, unnest(range(1, 5)) AS q
              FROM agent_sales)
        GROUP BY agent_id, q
        HAVING bool_or(quarter_no // 10 = 2024)"""
    assert_matches_sql(forecast_df.drop("forecast"), expected_sql, awkward)
    assert all(
        isfinite(row["forecast"]) and row["forecast"] >= 0
        for row in collect_dicts(forecast_df)
    )


def test_segments_are_compact_and_numbered_by_lowest_agent_id(spark, medium):
    agents = segment_agents(spark, medium).toArrow().to_pandas().sort_values("agent_id")
    assert agents.segment.unique().tolist() == [0, 1, 2, 3]
    features = agents[list(STYLE_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(agents.segment).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == agents.segment).mean() >= 0.98
    inertia = squared_distances[np.arange(len(agents)), agents.segment].sum()
    assert inertia <= 0.25 * (scaled_features**2).to_numpy().sum()


def test_segment_features_match_sql_for_edge_cases(spark, awkward):
    assert_matches_sql(
        segment_agents(spark, awkward).drop("segment"), SELLING_STYLES_SQL, awkward
    )


def test_agents_with_identical_features_share_one_segment(spark, shop_with):
    folders = shop_with(
        agent_sales=[("2025-01-01", agent, 2000, 3, 90) for agent in range(5)]
    )
    assert {
        row[-1]
        for row in collect_sorted_tuples(segment_agents(spark, folders, min_sales=1))
    } == {0}


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_recommends_up_to_ten_new_products_per_agent_ranked_by_score(
    spark, request, data
):
    source = request.getfixturevalue(data)
    history = get_products_by_agent(source, "sale_ts < '2025-01-01'")
    all_sold_products = set().union(*history.values())
    recommendations = defaultdict(list)
    for agent, rank, product, score in collect_sorted_tuples(
        recommend_products(spark, source)
    ):
        recommendations[agent].append((-score, product))
        assert rank == len(recommendations[agent])
    assert recommendations.keys() <= history.keys()
    for agent, already_sold in history.items():
        products = {product for _, product in recommendations[agent]}
        assert recommendations[agent] == sorted(recommendations[agent])
        assert products <= all_sold_products - already_sold
        assert (
            len(products)
            == len(recommendations[agent])
            == min(10, len(all_sold_products - already_sold))
        )


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, medium, tmp_path
):
    history = get_products_by_agent(medium, "sale_ts < '2025-01-01'")
    held_out = get_products_by_agent(medium, "year(sale_ts) = 2025")
    seller_counts = pd.Series(
        [product for already_sold in history.values() for product in already_sold]
    ).value_counts()
    popular = sorted(
        seller_counts.index, key=lambda product: (-seller_counts[product], product)
    )
    baseline_hits = sum(
        len(
            held_out[agent].intersection(
                [product for product in popular if product not in already_sold][:10]
            )
        )
        for agent, already_sold in history.items()
    )
    recommendations = collect_sorted_tuples(recommend_products(spark, medium))
    hits = sum(product in held_out[agent] for agent, _, product, _ in recommendations)
    assert hits >= 1.5 * baseline_hits

    truncated_source = copy_source_with_overrides(
        medium, tmp_path, agent_sales="FROM agent_sales WHERE sale_ts < '2025-01-01'"
    )
    assert (
        collect_sorted_tuples(recommend_products(spark, truncated_source))
        == recommendations
    )


def test_hostile_login_classifier_is_accurate_and_reusable(
    spark, medium, warehouse_on, tmp_path
):
    scored_df = classify_hostile_logins(spark, warehouse_on(medium))
    held_out = scored_df.dropna().toArrow().to_pandas()
    assert area_under_roc(held_out.judged_hostile, held_out.score) >= 0.92
    scores = collect_sorted_tuples(scored_df.drop("judged_hostile"))

    flipped_labels_sql = """SELECT * REPLACE (judged_hostile = (year(requested_at) < 2026) AS judged_hostile)
                 FROM login_requests"""
    retrained_df = classify_hostile_logins(
        spark,
        copy_source_with_overrides(medium, tmp_path, login_requests=flipped_labels_sql),
    )
    assert collect_sorted_tuples(retrained_df.drop("judged_hostile")) == scores

    unlabelled_sql = (
        "SELECT * REPLACE (NULL::BOOLEAN AS judged_hostile) FROM login_requests"
    )
    unlabelled_folders = warehouse_on(
        copy_source_with_overrides(medium, tmp_path, login_requests=unlabelled_sql)
    )
    inference_df = classify_hostile_logins(spark, unlabelled_folders, train=False)
    assert collect_sorted_tuples(inference_df.drop("judged_hostile")) == scores


def test_scores_every_edge_case_login(spark, awkward):
    scored_df = classify_hostile_logins(spark, awkward)
    expected_sql = """SELECT DISTINCT request_id, judged_hostile FROM login_requests
                  WHERE requested_at >= '2026-01-01'"""
    assert_matches_sql(scored_df.drop("score"), expected_sql, awkward)
    assert all(0 <= row["score"] <= 1 for row in collect_dicts(scored_df))
