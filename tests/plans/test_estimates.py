"""Tests that approximations and samples stay within their error bounds of the exact results."""

from collections import defaultdict
from datetime import date
from math import sqrt
from statistics import variance

import numpy as np
import pytest

from tallyboard import Folders
from tallyboard.plans.pricing.discounts import QUANTILES, approx_discount_quantiles
from tallyboard.plans.pricing.effects import agent_discount_effects
from tallyboard.plans.products.ranking import approx_best_sellers
from tallyboard.plans.quality.entries import audit_sample
from tallyboard.plans.trends.company import approx_sales_reach, sales_reach_between
from tallyboard.schema import SALES
from tests.support.awkward import make_edge_case_rows
from tests.support.compare import connect_duckdb, collect_dicts, collect_sorted_tuples
from tests.support.tables import deliver

REACH_SQL = """
    count(*), count(DISTINCT agent_id), count(DISTINCT product_id),
    count(DISTINCT (agent_id, product_id))
"""
DISCOUNTS_SQL = """
    SELECT agent_id, product_id, 100 * (list_price - unit_price)::DOUBLE / list_price AS discount
    FROM agent_sales JOIN products USING (product_id)
    WHERE quantity > 0 AND list_price > 0
"""


@pytest.fixture(params=["medium", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_reach_estimates_are_within_tolerance_per_period_and_date_range(
    spark, source, warehouse_on
):
    folders = warehouse_on(source)
    estimates = {
        label: counts
        for label, *counts in collect_sorted_tuples(approx_sales_reach(spark, folders))
    }
    exact = connect_duckdb(source).sql(f"""
        SELECT label, {REACH_SQL}
        FROM (SELECT *, unnest([strftime(sale_ts, '%Y-%m'), year(sale_ts)::TEXT, 'all']) AS label
              FROM agent_sales)
        GROUP BY label""")
    assert len(estimates) == len(exact.fetchall())
    for label, *counts in exact.fetchall():
        assert estimates[label][0] == counts[0]
        assert estimates[label] == pytest.approx(counts, rel=0.05, abs=2)

    warehouse_only = Folders("nowhere", folders.warehouse)
    range_df = sales_reach_between(
        spark,
        warehouse_only,
        first_month=date(2022, 11, 15),
        last_month=date(2024, 2, 1),
    )
    range_filter = "sale_ts >= '2022-11-01' AND sale_ts < '2024-03-01'"
    (counts,) = (
        connect_duckdb(source)
        .sql(f"SELECT {REACH_SQL} FROM agent_sales WHERE {range_filter}")
        .fetchall()
    )
    assert collect_sorted_tuples(range_df) == [pytest.approx(counts, rel=0.05, abs=2)]


def test_quantiles_are_within_rank_error(spark, source):
    sorted_discounts_sql = f"SELECT agent_id, list(discount ORDER BY discount) FROM ({DISCOUNTS_SQL}) GROUP BY 1"
    discounts = dict(connect_duckdb(source).sql(sorted_discounts_sql).fetchall())
    agents = collect_dicts(approx_discount_quantiles(spark, source))
    assert {agent["agent_id"] for agent in agents} == set(discounts)
    for agent in agents:
        values = np.array(discounts[agent["agent_id"]])
        assert agent["sale_count"] == len(values)
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(np.isclose(values, agent[name], rtol=1e-12)) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.005 * len(values) + 1
            )


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = {-1: 50_000, -2: 300, -3: 224} | dict.fromkeys(range(99_476), 1)
    product_ids = np.random.default_rng(1).permutation(
        np.repeat(list(counts), list(counts.values()))
    )
    rows = [
        ("2024-01-01", agent, product, 0, 0)
        for agent, product in enumerate(product_ids.tolist())
    ]
    for part in range(4):
        deliver(tmp_path, SALES, rows[part::4])
    deliver(tmp_path, SALES, [("2099-01-01", 1, 2**40, -1, 0)])
    assert collect_sorted_tuples(approx_best_sellers(spark, str(tmp_path))) == [
        (2024, -2, pytest.approx(300, abs=37), 150_000),
        (2024, -1, pytest.approx(50_000, abs=37), 150_000),
        (2099, 2**40, 1, 1),
    ]


def test_agent_effects_approximate_exact_ridge_solution(spark, source):
    plausible_discounts_sql = (
        f"{DISCOUNTS_SQL} AND unit_price BETWEEN 0.5 * list_price AND list_price"
    )
    agent_ids, product_ids, discounts = map(
        np.array, zip(*connect_duckdb(source).sql(plausible_discounts_sql).fetchall())
    )
    agents, agent_indices = np.unique(agent_ids, return_inverse=True)
    product_indices = np.unique(product_ids, return_inverse=True)[1] + len(agents)
    normal_matrix = 20 * np.eye(product_indices.max() + 1)
    rhs = np.zeros(product_indices.max() + 1)
    for row_indices in (agent_indices, product_indices):
        np.add.at(rhs, row_indices, discounts - discounts.mean())
        for col_indices in (agent_indices, product_indices):
            np.add.at(normal_matrix, (row_indices, col_indices), 1)
    exact_effects = np.linalg.solve(normal_matrix, rhs)

    assert collect_sorted_tuples(agent_discount_effects(spark, source)) == [
        (
            agent,
            (agent_indices == index).sum(),
            pytest.approx(discounts[agent_indices == index].mean()),
            pytest.approx(exact_effects[index], abs=0.04),
        )
        for index, agent in enumerate(agents)
    ]


def test_audit_sample_covers_every_stratum_and_estimates_total(spark, source):
    strata = defaultdict(dict)
    for sale_ts, agent, product, quantity, price in (
        connect_duckdb(source).sql("FROM agent_sales").fetchall()
    ):
        strata[agent, sale_ts.year][sale_ts, product] = float(quantity * price)
    samples = defaultdict(list)
    for sale in collect_dicts(audit_sample(spark, source)):
        samples[sale["agent_id"], sale["sale_year"]].append(sale)

    error = error_variance = 0.0
    for stratum, amounts in strata.items():
        sales, sample_size = samples[stratum], min(5, len(amounts))
        keys = {(sale["sale_ts"], sale["product_id"]) for sale in sales}
        assert sorted(sale["draw_no"] for sale in sales) == list(
            range(1, sample_size + 1)
        )
        assert len(keys) == sample_size and keys <= amounts.keys()
        assert {sale["weight"] for sale in sales} == {len(amounts) / sample_size}
        if sample_size < len(amounts):
            error += len(amounts) / sample_size * sum(
                amounts[key] for key in keys
            ) - sum(amounts.values())
            stratum_variance = variance(amounts.values())
            error_variance += (
                len(amounts)
                * (len(amounts) - sample_size)
                * stratum_variance
                / sample_size
            )
    assert abs(error) <= 5 * sqrt(error_variance)


def test_audit_sample_depends_on_seed_not_file_layout(spark, awkward, tmp_path):
    sales = make_edge_case_rows()["agent_sales"]
    for part in range(3):
        deliver(tmp_path, SALES, sales[::-1][part::3])
    sample = collect_sorted_tuples(audit_sample(spark, awkward, size=2, seed=8))
    assert sample == collect_sorted_tuples(
        audit_sample(spark, str(tmp_path), size=2, seed=8)
    )
    assert sample != collect_sorted_tuples(audit_sample(spark, awkward, size=2, seed=9))
