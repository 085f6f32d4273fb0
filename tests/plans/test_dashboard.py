"""Tests for the dashboard jobs against hand-calculated expected values."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyboard import Store
from tallyboard.plans.dashboard.documents import (
    STATEMENTS,
    dashboard_tiles,
    render_statements,
)
from tallyboard.plans.dashboard.figures import (
    DASHBOARD,
    current_dashboard,
    sales_dashboard,
    target_status,
)
from tallyboard.plans.dashboard.history import page_of_sales, sales_details
from tallyboard.plans.dashboard.questions import agent_page_queries, run_statement_batch
from tallyboard.plans.dashboard.upkeep import (
    PRICED_SALES,
    publish_priced_sales,
    refresh_dashboard,
)
from tallyboard.plans.loading.corrections import apply_sale_corrections
from tallyboard.plans.loading.products import upsert_products
from tallyboard.plans.loading.sales import load_sales
from tallyboard.plans.loading.targets import merge_targets
from tallyboard.schema import SALES, SALES_FEED
from tallyboard.sources.statements import Parameter
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.tables import deliver

Y2021, Y2022, Y2023 = (date(year, 1, 1) for year in (2021, 2022, 2023))
OPEN_END_DATE = date(2099, 12, 31)


def test_dashboard_metrics_per_period(spark, shop):
    sales_dashboard(spark, shop)
    view = spark.table("sales_dashboard").drop("user_name", "first_name", "last_name")
    assert collect_sorted_tuples(view) == [
        (1000, Y2021, Y2022, 1000, 900, 0, 10.0),
        (1000, Y2022, Y2023, 1000, None, 900, None),
        (1000, Y2023, OPEN_END_DATE, 1000, 1000, None, 0.0),
        (1001, Y2021, Y2023, 500, 110, 0, -10.0),
        (1001, Y2023, OPEN_END_DATE, 500, Decimal("200.01"), 110, pytest.approx(33.33)),
        (1002, Y2023, OPEN_END_DATE, 100, 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("warn_ratio", "colors"),
    [
        (Decimal("0.9"), "orange red green red red red"),
        (Decimal("0.40002"), "orange red green red orange red"),
        (None, "orange orange green orange orange orange"),
    ],
)
def test_target_status_per_period(spark, shop, warn_ratio, colors):
    status_df = target_status(spark, shop, warn_ratio=warn_ratio)
    assert [row[-1] for row in collect_sorted_tuples(status_df)] == colors.split()


@pytest.mark.parametrize(
    ("user_name", "as_of", "periods"),
    [
        ("EVA.berg  ", datetime(2022, 1, 1), [(1000, Y2022)]),
        ("eva.berg", None, [(1000, Y2023)]),
        ("åsa", datetime(2099, 12, 31), [(1002, Y2023)]),
        ("asa", datetime(2024, 1, 1), []),
        (None, datetime(2021, 12, 31, 23, 59, 59), [(1000, Y2021), (1001, Y2021)]),
    ],
)
def test_current_dashboard_selects_effective_period(
    spark, shop, user_name, as_of, periods
):
    dashboard_df = current_dashboard(spark, shop, as_of=as_of, user_name=user_name)
    assert (
        collect_sorted_tuples(dashboard_df.select("agent_id", "from_date")) == periods
    )


def test_dashboard_tiles(spark, shop):
    assert collect_sorted_tuples(dashboard_tiles(spark, shop)) == [
        (1000, 2023, 2022, "1000.00", "0.00", "1000.00", "0.00%", "green"),
        (1001, 2023, 2022, "200.01", "110.00", "500.00", "33.33%", "red"),
        (1002, 2023, 2022, "0.00", "0.00", "100.00", None, "red"),
    ]


def test_agent_history_includes_sales_outside_any_period(spark, shop):
    history = sales_details(spark, shop, user_name="Eva.Berg")
    years = history.selectExpr("line_no", "year(sale_ts)")
    assert collect_sorted_tuples(years) == [(1, 2025), (2, 2023), (3, 2021), (4, 2020)]


def test_pagination_returns_each_sale_once(spark, shop):
    first_page, second_page = (
        page_of_sales(spark, shop, skip=offset, fetch=5) for offset in (0, 5)
    )
    assert_same_rows(
        first_page.union(second_page).drop("row_no"), Store(spark, shop).read(SALES)
    )


# The last user name is a synthetic SQL injection payload.
@pytest.mark.parametrize(
    ("user_name", "rows"),
    [
        ("ÅSA ", [(1, 1, 1002), (2, 1, 1002)]),
        ("bo", [(2, 1, 1003)]),
        (None, []),
        ("x' OR '1'='1' --", []),
    ],
)
def test_agent_page_preserves_result_set_numbers_and_prevents_sql_injection(
    spark, shop, user_name, rows
):
    page = agent_page_queries(spark, shop, user_name=user_name)
    assert (
        collect_sorted_tuples(page.select("result_set", "row_no", "agent_id")) == rows
    )


def test_statement_batch(spark, shop):
    statements = [
        "SELECT sku FROM products WHERE list_price > :least",
        "SELECT user_name, sales_prev_year FROM sales_dashboard WHERE sales > :least",
        "SELECT TIMESTAMP_NTZ '2025-03-09 02:30:00.123456' AS at",
    ]
    threshold = Parameter("least", "money", "900")
    results = run_statement_batch(
        spark, shop, statements=statements, parameters=[threshold]
    )
    assert collect_sorted_tuples(results) == [
        (1, "header", '[["sku", "string"]]'),
        (
            2,
            "header",
            '[["user_name", "string"], ["sales_prev_year", "decimal(38,4)"]]',
        ),
        (2, "row", '{"user_name":"eva.berg","sales_prev_year":null}'),
        (3, "header", '[["at", "timestamp_ntz"]]'),
        (3, "row", '{"at":"2025-03-09T02:30:00.123456"}'),
    ]


@pytest.mark.parametrize(
    "command",
    [
        "INSERT INTO sales_targets VALUES (999, DATE '2021-03-03', NULL)",
        "WITH t AS (FROM sales_targets) INSERT INTO sales_targets SELECT * FROM t",
        "FROM sales_targets INSERT INTO sales_targets SELECT *",
        "INSERT OVERWRITE DIRECTORY '{source}/products.parquet' USING parquet SELECT 1 AS n",
        "EXECUTE IMMEDIATE 'DROP VIEW products'",
        "SELECT 1; DROP VIEW products",
    ],
)
def test_statement_batch_rejects_non_queries(spark, shop_with, command):
    folders = shop_with()
    files_before = set(Path(folders.source).rglob("*"))
    statements = ["SELECT 1", command.format(source=folders.source)]
    with pytest.raises(ValueError, match="statement 2 is not a query"):
        run_statement_batch(spark, folders, statements=statements, parameters=[])
    with pytest.raises(AnalysisException):
        spark.sql("INSERT INTO sales_targets VALUES (999, DATE '2021-03-03', NULL)")
    assert set(Path(folders.source).rglob("*")) == files_before


def test_year_end_review(spark, shop_with):
    folders = shop_with(
        sales_targets=[(1000, "2025-01-01", 100), (1001, "2025-01-01", 100)],
        agent_sales=[
            ("2025-02-01", 1000, 2000, 1, 90),
            ("2025-03-01", 1003, 2000, -2, 5),
        ],
    )
    results = collect_sorted_tuples(
        run_statement_batch(spark, folders).filter("row_kind = 'row'").drop("row_kind")
    )
    assert [
        (result_set, list(json.loads(row).values())) for result_set, row in results
    ] == [
        (1, ["eva.lind", 100, None, None]),
        (2, ["00000001", "Desk", 2]),
        (3, ["bo", -10]),
    ]


def test_rendered_statements_are_paginated_and_overwrite_previous_output(
    spark, shop_with
):
    folders = shop_with(
        report_templates=[("statement", "<%=Status%>:<%=SalesDetails%>")]
    )
    render_statements(spark, folders, page_size=1)
    pages = collect_sorted_tuples(render_statements(spark, folders, page_size=3))
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{folders.warehouse}/{STATEMENTS.name}")
        )
        == pages
    )
    assert [page[:3] for page in pages] == [
        (1000, 1, 3),
        (1000, 2, 1),
        (1001, 1, 3),
        (1002, 1, 1),
    ]
    assert pages[1][3] == (
        "green:<tr><td>2020-12-31</td><td>Desk</td>"
        '<td class="number">1.0</td><td class="number">100.00</td></tr>'
    )


def test_publishing_one_year_overwrites_only_its_partition(spark, shop_with):
    folders = shop_with()
    publish_priced_sales(spark, folders)
    table_path = Path(folders.warehouse, PRICED_SALES.name)
    files_before = set(table_path.rglob("*.parquet"))
    deliver(
        folders.source,
        SALES,
        [(f"{year}-07-01", 1000, 2000, 1, 1) for year in (2021, 2022)],
    )
    publish_priced_sales(spark, folders, year=2024)
    published_df = publish_priced_sales(spark, folders, year=2022)
    yearly_counts = collect_sorted_tuples(published_df.groupBy("sale_year").count())
    assert yearly_counts == [
        (2020, 1),
        (2021, 1),
        (2022, 2),
        (2023, 4),
        (2025, 1),
        (2099, 1),
    ]
    assert_same_rows(
        spark.read.parquet(str(table_path)).select(published_df.columns), published_df
    )
    changed_files = files_before ^ set(table_path.rglob("*.parquet"))
    assert {file.parent for file in changed_files} == {table_path / "sale_year=2022"}
    all_file_names = {file.name for file in Path(folders.warehouse).rglob("*.parquet")}
    assert {file.name for file in files_before} < all_file_names


def test_refresh_is_idempotent_and_matches_full_recompute(spark, awkward, warehouse_on):
    folders = warehouse_on(awkward)
    refresh_dashboard(spark, folders)
    refreshed_df = Store(spark, folders).read(DASHBOARD)
    apply_sale_corrections(spark, folders)
    merge_targets(spark, folders)
    assert_same_rows(refreshed_df, sales_dashboard(spark, folders))
    rerun_df = refresh_dashboard(spark, folders)
    assert collect_sorted_tuples(rerun_df.select("refresh_result").distinct()) == [
        ("same",)
    ]
    assert_same_rows(Store(spark, folders).read(DASHBOARD), refreshed_df)


def test_refresh_includes_data_loaded_since_last_refresh(spark, shop_with):
    folders = shop_with(
        product_feed=[(1, "2026-01-01", "00000001", "Desk", None, None, 200)]
    )
    refresh_dashboard(spark, folders)
    for agent_id in (1000, 1001):
        feed_row = (agent_id, 1, "2026-01-05", "", agent_id, 2000, "9", "100")
        deliver(folders.source, SALES_FEED, [feed_row])
        load_sales(spark, folders)
        restated_df = refresh_dashboard(spark, folders).filter(
            "refresh_result = 'restated'"
        )
        assert collect_sorted_tuples(restated_df.select("agent_id", "from_date")) == [
            (agent_id, Y2023)
        ]
    upsert_products(spark, folders)
    refresh_dashboard(spark, folders)
    assert_same_rows(
        Store(spark, folders).read(DASHBOARD), sales_dashboard(spark, folders)
    )
