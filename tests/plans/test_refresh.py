"""Tests that the incremental dashboard refresh detects all data changes and no others."""

from pathlib import Path

import pytest

from tallyboard import Store
from tallyboard.plans.dashboard.figures import DASHBOARD, sales_dashboard
from tallyboard.plans.dashboard.upkeep import outdated_figures, refresh_dashboard
from tallyboard.plans.loading.products import upsert_products
from tallyboard.schema import AGENTS, CORRECTIONS, PRODUCTS, SALES, TARGETS, Table
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.shop import SHOP
from tests.support.tables import deliver

AGENT_ROWS, PRODUCT_ROWS, TARGET_ROWS, SALE_ROWS = SHOP.values()
CORRECTION = (1, "2026-01-01", "upsert", "2023-06-06", 1002, 2000, 1, 1)


def overwrite_table_file(source: str, table: Table, rows: list[tuple]) -> None:
    """Overwrite a table's only data file with the given rows, keeping the file name."""
    deliver(source, table, rows)
    old_file, new_file = sorted(Path(source, f"{table.name}.parquet").iterdir())
    new_file.replace(old_file)


@pytest.mark.parametrize(
    ("table", "rows", "touched"),
    [
        (SALES, SALE_ROWS[::-1], []),
        (SALES, [*SALE_ROWS[:5], (*SALE_ROWS[5][:4], "66.68"), *SALE_ROWS[6:]], [1001]),
        (TARGETS, TARGET_ROWS[:-1], [1002]),
        (
            AGENTS,
            [(1000, "Eva", "Ek", "eva.ek", ""), (*AGENT_ROWS[2][:4], "")],
            [1000, 1001, 1003],
        ),
        (PRODUCTS, PRODUCT_ROWS[:2], [1002]),
        (CORRECTIONS, [], [1002]),
    ],
    ids=[
        "reordered",
        "one cent",
        "last target",
        "agents",
        "lost product",
        "withdrawn correction",
    ],
)
def test_overwritten_file_restates_only_affected_agents(
    spark, shop_with, table, rows, touched
):
    folders = shop_with(sale_corrections=[CORRECTION] if table is CORRECTIONS else [])
    refresh_dashboard(spark, folders)
    overwrite_table_file(folders.source, table, rows)
    assert collect_sorted_tuples(outdated_figures(spark, folders)) == [
        (agent, table.name) for agent in touched
    ]
    refresh_dashboard(spark, folders)
    assert_same_rows(
        Store(spark, folders).read(DASHBOARD), sales_dashboard(spark, folders)
    )


def test_price_change_recomputes_only_agents_who_sold_the_product(spark, shop_with):
    folders = shop_with(
        product_feed=[
            (1, "2026-01-01", "00000003", "Sample", None, None, 4),
            (2, "2026-01-01", "00000001", "Desk under a new name", None, None, 100),
        ]
    )
    refresh_dashboard(spark, folders)
    store = Store(spark, folders)
    # Tag rows with a sentinel value that is overwritten if the row is recomputed.
    store.replace(DASHBOARD, store.read(DASHBOARD).replace(["Eva", "Åsa"], "kept"))
    upsert_products(spark, folders)
    refresh_dashboard(spark, folders)
    recomputed_df = Store(spark, folders).read(DASHBOARD).filter("first_name != 'kept'")
    assert collect_sorted_tuples(recomputed_df["agent_id", "discount_percent"]) == [
        (1002, 100.0)
    ]
    assert outdated_figures(spark, folders).isEmpty()


def test_interrupted_refresh_applies_pending_changes_on_retry(
    spark, shop_with, stop_before
):
    folders = shop_with()
    refresh_dashboard(spark, folders)
    deliver(folders.source, CORRECTIONS, [CORRECTION])
    stop_before("_committed")
    with pytest.raises(InterruptedError):
        refresh_dashboard(spark, folders)
    restated_df = refresh_dashboard(spark, folders).filter(
        "refresh_result = 'restated'"
    )
    assert collect_sorted_tuples(restated_df["agent_id", "old_sales", "sales"]) == [
        (1002, 0, 1)
    ]
