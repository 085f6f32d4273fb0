"""Tests for jobs that modify or copy all four tables. All people and secrets are synthetic."""

from datetime import date

import pytest

from tallyboard import Store
from tallyboard.functions.text import secret_column
from tallyboard.plans.dashboard.figures import sales_dashboard
from tallyboard.plans.loading.archiving import archive_closed_periods
from tallyboard.plans.loading.intake import quarantine_of
from tallyboard.plans.loading.masking import export_masked_copy
from tallyboard.plans.loading.migrating import migrate_mapped_database
from tallyboard.plans.loading.nightly import FEED_RUNS, apply_all_feeds
from tallyboard.schema import (
    AGENTS,
    FEEDS,
    PRODUCTS,
    SALES,
    STORED_TABLES,
    TARGET_FEED,
    archive_of,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import deliver


def read_table_rows(spark, location, tables=STORED_TABLES) -> list[list[tuple]]:
    store = Store(spark, location)
    return [collect_sorted_tuples(store.read(table)) for table in tables]


def test_nightly_run_is_atomic_and_does_not_reinsert_deleted_sales(
    spark, shop_with, stop_before
):
    retained_ts = "2026-01-05 09:00:00"
    deleted_ts = "2026-01-05 10:00:00"
    folders = shop_with(
        agent_roster=[(1, "Cy", "Orm"), (2, "Cy", "Orm")],
        product_feed=[(1, "2026-01-01", "NEW", "Lamp", None, None, 10)],
        target_feed=[(1, 1004, "2026-01-01", 50)],
        sales_feed=[
            (n, 1, retained_ts, ts, 1004, 2003, "2", "9")
            for n, ts in enumerate([retained_ts, deleted_ts, "x"])
        ],
        sale_corrections=[(1, deleted_ts, "delete", deleted_ts, 1004, 2003, None, None)]
        * 2,
    )
    stop_before("_committed")
    with pytest.raises(InterruptedError):
        apply_all_feeds(spark, folders)
    assert read_table_rows(spark, folders) == read_table_rows(spark, folders.source)

    (row,) = collect_sorted_tuples(
        apply_all_feeds(spark, folders).filter("agent_id = 1004")
    )
    assert row == (
        1004,
        "cy.orm",
        date(2026, 1, 1),
        date(2099, 12, 31),
        50,
        1,
        18,
        0,
        10.0,
    )
    tables = (*STORED_TABLES, *map(quarantine_of, FEEDS))
    snapshot = read_table_rows(spark, folders, tables)
    apply_all_feeds(spark, folders)
    assert collect_sorted_tuples(
        Store(spark, folders).read(FEED_RUNS).drop("checksum")
    ) == [
        (1, "agent_roster", 2, 1),
        (1, "product_feed", 1, 0),
        (1, "sale_corrections", 1, 0),
        (1, "sales_feed", 3, 1),
        (1, "target_feed", 1, 0),
    ]

    deliver(folders.source, TARGET_FEED, [(2, 1004, "2026-01-01", 50)])
    apply_all_feeds(spark, folders)
    assert Store(spark, folders).read(FEED_RUNS).count() == 10
    assert read_table_rows(spark, folders, tables) == snapshot


def test_archiving_keeps_each_row_once_and_does_not_split_periods(
    spark, shop_with, stop_before
):
    folders = shop_with()
    archives = list(map(archive_of, STORED_TABLES))
    snapshot = read_table_rows(spark, folders)
    stop_before(SALES.name)
    with pytest.raises(InterruptedError):
        archive_closed_periods(spark, folders)
    assert read_table_rows(spark, folders) == snapshot

    archive_closed_periods(spark, folders, cutoff=date(2022, 7, 1))
    assert list(map(len, read_table_rows(spark, folders, archives))) == [0, 0, 1, 2]
    for _ in range(2):
        report_df = archive_closed_periods(spark, folders)
        live, archived = read_table_rows(spark, folders), read_table_rows(
            spark, folders, archives
        )
        assert list(map(len, archived)) == [1, 0, 3, 4]
        assert [
            sorted(live_rows + archived_rows)
            for live_rows, archived_rows in zip(live, archived, strict=True)
        ] == snapshot
    assert collect_sorted_tuples(report_df.filter("owner_id = 1003")) == [
        ("agent_sales", 1003, 0, 1, 0, 100),
        ("sales_agents", 1003, 0, 1, None, None),
    ]
    before_df = sales_dashboard(spark, folders.source).drop("sales_prev_year")
    after_df = sales_dashboard(spark, folders).drop("sales_prev_year")
    assert collect_sorted_tuples(after_df) == collect_sorted_tuples(
        before_df.filter("from_date = '2023-01-01'")
    )


def test_masked_export_contains_no_pii_and_overwrites_previous_export(
    spark, shop, tmp_path
):
    destination = str(tmp_path / "copy")
    first = collect_sorted_tuples(
        export_masked_copy(spark, shop, secret="one", destination=destination)
    )
    second = collect_sorted_tuples(
        export_masked_copy(spark, shop, secret="two", destination=destination)
    )
    assert first != second and {row[2:] for row in first} == {row[2:] for row in second}
    agents, products, _, sales = read_table_rows(spark, destination)
    expected_agents = [(n, "Agent", str(n), f"agent.{n}") for n in range(1000, 1004)]
    assert [row[:4] for row in agents] == expected_agents
    assert len({row[4] for row in agents if "token" not in row[4]}) == 4
    assert products == read_table_rows(spark, shop)[1] and len(sales) == 9


def test_masked_export_requires_secret_and_dedicated_destination(spark, shop, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        export_masked_copy(spark, shop, destination=str(tmp_path))
    with pytest.raises(FileExistsError):
        export_masked_copy(spark, shop, secret="one", destination=shop)


def test_secret_is_not_exposed_in_query_plan(spark):
    df = spark.range(1).select(secret_column(spark, "hush").substr(1, 1))
    assert (
        collect_sorted_tuples(df) == [("h",)]
        and "hush" not in df._jdf.queryExecution().toString()
    )


def test_reader_sees_consistent_snapshot_across_transaction(spark, shop_with):
    folders = shop_with()
    reader = Store(spark, folders)
    with Store(spark, folders).transaction() as txn:
        txn.open(AGENTS).clear()
        txn.open(PRODUCTS).clear()
        assert txn.read(AGENTS).isEmpty() and reader.read(AGENTS).count() == 4
    assert reader.read(PRODUCTS).count() == 3
    assert read_table_rows(spark, folders, [AGENTS, PRODUCTS]) == [[], []]
