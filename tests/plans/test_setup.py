"""Tests for target planning, starter sales generation and end-to-end database setup."""

import os
from datetime import date, time, timedelta
from decimal import Decimal
from statistics import mean

import pytest

from tallyboard import Folders, Store
from tallyboard.plans.dashboard.figures import sales_dashboard
from tallyboard.plans.loading.rebuild import rebuild_sales_database
from tallyboard.plans.loading.registering import register_sales_database
from tallyboard.plans.loading.starter import generate_starter_sales, synthesize_sales
from tallyboard.plans.targets.planning import allocate_company_target, plan_targets
from tallyboard.schema import AGENTS, PRODUCTS, SALES, STORED_TABLES, TARGETS
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)

CHARACTER_PICKS_SQL = """
    WITH characters AS (
        SELECT *, unnest(range(1, length(rtrim(user_name, ' ')) + 1))::INT AS char_pos
        FROM sales_agents
    ), catalogue AS (
        SELECT *, (row_number() OVER (ORDER BY product_id) - 1)::INT AS code FROM products
    )
    SELECT agent_id, char_pos, product_id, list_price, DATE '2024-01-01' + code AS sale_date
    FROM characters JOIN catalogue ON code = unicode(user_name[char_pos])
"""


def test_plan_targets_preserves_exact_quotients_and_overwrites_stored_targets(
    spark, shop_with
):
    folders = shop_with()
    plan_targets(spark, folders, year=2030, base=Decimal("115762.5"), periods=4)
    amounts = {2027: 100000, 2028: 105000, 2029: 110250, 2030: 115762}
    assert collect_sorted_tuples(Store(spark, folders).read(TARGETS)) == [
        (agent_id, date(year, 1, 1), amount)
        for agent_id in range(1000, 1004)
        for year, amount in amounts.items()
    ]


@pytest.mark.parametrize(
    ("sold", "targets"),
    [
        ((10, 0, 0), (125, 90, 90)),
        ((1000, 10, 1), (125, 100, 90)),
        ((7, 7, 7), (105, 105, 105)),
    ],
)
def test_company_target_is_allocated_within_bounds(spark, shop_with, sold, targets):
    folders = shop_with(
        sales_targets=[(agent, "2025-01-01", 100) for agent in range(3)],
        agent_sales=[
            ("2025-05-05", agent, 2000, 1, amount) for agent, amount in enumerate(sold)
        ],
    )
    allocations = [
        row[-1]
        for row in collect_sorted_tuples(allocate_company_target(spark, folders))
    ]
    assert allocations == pytest.approx(targets)


def test_each_user_name_character_maps_to_product_and_date(
    spark, awkward, warehouse_on
):
    folders = warehouse_on(awkward)
    sales_df = synthesize_sales(spark, folders, year=2024)
    assert_matches_sql(
        sales_df.drop("sale_ts", "quantity", "unit_price"), CHARACTER_PICKS_SQL, awkward
    )
    assert_same_rows(Store(spark, folders).read(SALES), SALES.conform(sales_df))


def test_synthetic_sales_follow_expected_distributions_with_unique_keys(
    spark, shop_with
):
    # With this many identical characters, millisecond timestamp collisions are almost certain.
    folders = shop_with(
        sales_agents=[(1, "A", "A", "a" * 30_000, "made-up")],
        products=[(3 * i, str(i), "Desk", None, None, 1000) for i in range(100)],
    )
    sales = collect_dicts(synthesize_sales(spark, folders))
    assert len({sale["sale_ts"] for sale in sales}) == len(sales) == 30_000
    assert {sale["sale_ts"].date() for sale in sales} == {
        date(2026, 1, 1) + timedelta(ord("a"))
    }
    assert all(time(9) <= sale["sale_ts"].time() < time(17) for sale in sales)
    assert all(sale["sale_ts"].microsecond % 1000 == 0 for sale in sales)
    quantities = [float(sale["quantity"]) for sale in sales]
    discounts = [100 - float(sale["unit_price"]) / 10 for sale in sales]
    assert set(quantities) == set(range(1, 24))
    assert 0 <= min(discounts) and max(discounts) <= 10
    assert mean(quantities) == pytest.approx(15.41, abs=0.15)
    assert mean(discounts) == pytest.approx(6.67, abs=0.07)


def test_starter_sales_depend_on_seed_not_partitioning(spark, small):
    agents_df, products_df = (
        Store(spark, small).read(table) for table in (AGENTS, PRODUCTS)
    )
    sales = collect_sorted_tuples(
        generate_starter_sales(agents_df, products_df, 2026, seed=3)
    )
    assert sales == collect_sorted_tuples(
        generate_starter_sales(
            agents_df.repartition(5), products_df.repartition(3), 2026, 3
        )
    )
    assert sales != collect_sorted_tuples(
        generate_starter_sales(agents_df, products_df, 2026, seed=4)
    )


def test_interrupted_rebuild_produces_same_tables_on_retry(
    spark, small, warehouse_on, stop_before
):
    folders = warehouse_on(small)
    options = dict(namespace="rebuilt", year=2030, seed=5)

    def collect_tables() -> list:
        return [
            collect_sorted_tuples(spark.table(f"rebuilt.{table.name}"))
            for table in STORED_TABLES
        ]

    dashboard_df = rebuild_sales_database(spark, folders, **options)
    snapshot = collect_tables()
    expected_df = sales_dashboard(spark, folders).drop("first_name", "last_name")
    assert_same_rows(dashboard_df.drop("sale_count"), expected_df)
    assert collect_sorted_tuples(
        dashboard_df.groupBy("from_date").sum("sale_count")
    ) == [
        (date(2028, 1, 1), 0),
        (date(2029, 1, 1), 0),
        (date(2030, 1, 1), len(snapshot[-1])),
    ]

    stop_before(TARGETS.name)
    with pytest.raises(InterruptedError):
        rebuild_sales_database(spark, folders, **options)
    assert not spark.catalog.tableExists("rebuilt.sales_agents")
    rebuild_sales_database(spark, folders, **options)
    assert collect_tables() == snapshot and all(snapshot)


def test_catalog_view_matches_dashboard(spark, awkward):
    view_df = register_sales_database(spark, awkward, namespace="registered")
    assert_same_rows(view_df.drop("sale_count"), sales_dashboard(spark, awkward))


def test_supports_relative_warehouse_path_with_special_characters(
    spark, shop, tmp_path
):
    folders = Folders(shop, os.path.relpath(tmp_path / "Åsa's warehouse"))
    assert register_sales_database(spark, folders, namespace="relative").count() == 6


def test_dry_run_leaves_default_namespace_unchanged(spark, shop_with, small):
    register_sales_database(spark, shop_with())
    register_sales_database(spark, small)
    assert spark.table("tallyboard.sales_agents").count() == 4


def test_managed_table_is_never_dropped(spark, shop):
    spark.sql("CREATE DATABASE occupied")
    spark.range(2).write.saveAsTable("occupied.products")
    with pytest.raises(ValueError, match="not an external table"):
        register_sales_database(spark, shop, namespace="occupied")
    assert spark.table("occupied.products").count() == 2


def test_rejects_invalid_namespace(spark, shop):
    with pytest.raises(ValueError, match="not a valid namespace"):
        register_sales_database(spark, shop, namespace="a`; b")
