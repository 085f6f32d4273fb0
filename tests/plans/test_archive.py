"""Tests for key, ID, name and referential integrity across the archive. All people are fictional."""

import shutil
from datetime import datetime

import pytest

from tallyboard import Folders, Store
from tallyboard.plans.dashboard.figures import DASHBOARD, sales_dashboard
from tallyboard.plans.dashboard.upkeep import refresh_dashboard
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.agents import load_agents, onboard_agents
from tallyboard.plans.loading.archiving import (
    archive_closed_periods,
    load_across_archive,
    restore_archived,
)
from tallyboard.plans.loading.batches import commit_sales_batches
from tallyboard.plans.loading.corrections import apply_sale_corrections
from tallyboard.plans.loading.inserting import insert_rows, insert_select
from tallyboard.plans.loading.intake import quarantine_of
from tallyboard.plans.loading.products import upsert_products
from tallyboard.plans.loading.rebuild import rebuild_sales_database
from tallyboard.plans.loading.sales import load_sales
from tallyboard.plans.loading.targets import load_targets, merge_targets
from tallyboard.plans.quality.archived import check_against_archive
from tallyboard.plans.quality.backups import compare_with_backup, export_backup
from tallyboard.plans.quality.incoming import (
    check_foreign_key,
    check_primary_key,
    check_unique,
)
from tallyboard.plans.quality.stored import BrokenRulesError, verify_stored_tables
from tallyboard.plans.targets.planning import plan_targets
from tallyboard.schema import (
    AGENTS,
    CORRECTIONS,
    PRODUCTS,
    RETIRED_NAMES,
    ROSTER,
    SALES,
    SALES_FEED,
    STORED_TABLES,
    TARGET_FEED,
    TARGETS,
    archive_of,
)
from tallyboard.streaming.tills import stream_load_sales
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.plans import count_files_read
from tests.support.shop import SHOP
from tests.support.tables import deliver, write_source

NOW = "2026-01-05 09:00:00"
THEN = "2023-05-05 12:00:00"
# Agent Bo and the stool, which only Bo sold, have the highest IDs in their tables. Both get archived.
OLD_PRODUCT = (2003, "Old-1", "Stool", None, None, 9)
OLD_SALE = (THEN, 1003, 2003)
ARCHIVABLE_SHOP = SHOP | dict(
    products=[*SHOP["products"], OLD_PRODUCT],
    agent_sales=[*SHOP["agent_sales"], (*OLD_SALE, 1, 9)],
)
FACT_ARCHIVES = (archive_of(TARGETS), archive_of(SALES))


@pytest.fixture(scope="module")
def first_archive(spark, tmp_path_factory) -> Folders:
    base_dir = tmp_path_factory.mktemp("archived")
    folders = Folders(
        write_source(base_dir / "source", **ARCHIVABLE_SHOP),
        str(base_dir / "warehouse"),
    )
    archive_closed_periods(spark, folders)
    return folders


@pytest.fixture
def archived_with(first_archive, shop_with):
    """Return a factory that builds the shop as of the first archive run, with the given feeds."""

    def build(**feeds) -> Folders:
        folders = shop_with(**ARCHIVABLE_SHOP | feeds)
        shutil.copytree(first_archive.warehouse, folders.warehouse)
        return folders

    return build


def read_table_rows(spark, location, *tables) -> list[list[tuple]]:
    store = Store(spark, location)
    return [
        collect_sorted_tuples(store.read(table).drop("credential")) for table in tables
    ]


def get_archived_parent_ids(spark, location) -> list[int]:
    agents, products = read_table_rows(
        spark, location, archive_of(AGENTS), archive_of(PRODUCTS)
    )
    return [row[0] for row in agents + products]


def find_constraint_violations(spark, location) -> list[tuple]:
    return collect_sorted_tuples(
        verify_stored_tables(spark, location).filter("violating_rows > 0")
    )


def make_sales_feed_row(line_id: int, *sale_key, quantity: str = "7") -> tuple:
    return (line_id, line_id, NOW, *sale_key, quantity, "9")


@pytest.mark.parametrize(
    ("load", "outcome"),
    [
        (load_sales, "duplicate"),
        (commit_sales_batches, "key_stored"),
        (stream_load_sales, "duplicate"),
    ],
)
def test_replayed_archived_sale_is_rejected_without_restoring_parents(
    spark, first_archive, archived_with, load, outcome
):
    folders = archived_with(sales_feed=[make_sales_feed_row(1, *OLD_SALE)])
    load(spark, folders)
    rejected_df = Store(spark, folders).read(quarantine_of(SALES_FEED))
    assert collect_sorted_tuples(rejected_df["line_id", "outcome"]) == [(1, outcome)]
    tables = (SALES, *map(archive_of, STORED_TABLES))
    assert read_table_rows(spark, folders, *tables) == read_table_rows(
        spark, first_archive, *tables
    )


def test_key_check_prunes_files_by_incoming_dates(spark, first_archive):
    keys = [
        (*OLD_SALE, 0, 0),
        ("2025-06-01 12:00:00", 1000, 2001, 0, 0),
        (NOW, 1000, 2001, 0, 0),
    ]
    existing_df = ArchivableTable(Store(spark, first_archive), SALES).holding(
        SALES.of(spark, keys)
    )
    assert collect_sorted_tuples(existing_df["agent_id", "is_archived"]) == [
        (1000, False),
        (1003, True),
    ]
    assert (
        count_files_read(existing_df, SALES.name),
        count_files_read(existing_df, archive_of(SALES).name),
    ) == (2, 1)


def test_streamed_sale_is_not_overwritten_after_archiving(spark, shop_with):
    late_key = ("2020-01-01 08:00:00", 1000, 2000)
    folders = shop_with(sales_feed=[make_sales_feed_row(9, *late_key, quantity="9")])
    stream_load_sales(spark, folders)
    archive_closed_periods(spark, folders)
    rows_before = read_table_rows(spark, folders, SALES, archive_of(SALES))
    deliver(
        folders.source,
        SALES_FEED,
        [
            make_sales_feed_row(2, *late_key),
            make_sales_feed_row(9, *late_key, quantity="9"),
        ],
    )
    stream_load_sales(spark, folders)
    assert read_table_rows(spark, folders, SALES, archive_of(SALES)) == rows_before
    rejected_df = Store(spark, folders).read(quarantine_of(SALES_FEED))
    assert collect_sorted_tuples(rejected_df["line_id", "outcome"]) == [
        (2, "duplicate")
    ]


def test_archived_sales_and_targets_are_immutable(spark, first_archive, archived_with):
    folders = archived_with(
        target_feed=[(1, 1000, "2021-01-01", 5), (2, 1003, "2026-01-01", 5)],
        sale_corrections=[
            (1, NOW, "upsert", *OLD_SALE, 7, 9),
            (2, NOW, "delete", "2021-01-01", 1000, 2000, None, None),
            (3, NOW, "upsert", NOW, 1000, 2003, 1, 8),
        ],
    )
    refresh_dashboard(spark, folders)
    merge_targets(spark, folders)
    apply_sale_corrections(spark, folders)
    store = Store(spark, folders)
    assert collect_sorted_tuples(
        store.read(quarantine_of(TARGET_FEED))["line_id", "outcome"]
    ) == [(1, "archived")]
    rejected_df = store.read(quarantine_of(CORRECTIONS))["change_id", "outcome"]
    assert collect_sorted_tuples(rejected_df) == [(1, "archived"), (2, "archived")]
    assert read_table_rows(spark, folders, *FACT_ARCHIVES) == read_table_rows(
        spark, first_archive, *FACT_ARCHIVES
    )
    assert get_archived_parent_ids(spark, folders) == []
    assert_same_rows(store.read(DASHBOARD), sales_dashboard(spark, folders))


def test_archiving_rejects_key_in_both_active_and_archive_tables(
    spark, first_archive, archived_with
):
    folders = archived_with()
    Store(spark, folders).open(SALES).append(SALES.of(spark, [(*OLD_SALE, 7, 9)]))
    with pytest.raises(BrokenRulesError, match="agent_sales: 1 keys"):
        archive_closed_periods(spark, folders)
    assert read_table_rows(spark, folders, *FACT_ARCHIVES) == read_table_rows(
        spark, first_archive, *FACT_ARCHIVES
    )
    assert find_constraint_violations(spark, folders) == [
        ("agent_sales", "foreign_key(agent_id)", 1),
        ("agent_sales", "foreign_key(product_id)", 1),
        ("agent_sales", "primary_key", 2),
    ]


def test_table_overwrite_rejects_archived_keys_and_names(
    spark, first_archive, archived_with
):
    folders = archived_with(agent_roster=[(1, "BO", "Nyman")])
    with pytest.raises(BrokenRulesError, match="user_name are retired"):
        load_agents(spark, folders)
    with pytest.raises(BrokenRulesError, match="sales_targets: 1 keys"):
        plan_targets(spark, folders, year=2024)
    original_rows = read_table_rows(spark, first_archive, AGENTS, TARGETS)
    assert read_table_rows(spark, folders, AGENTS, TARGETS) == original_rows
    assert plan_targets(spark, folders).count() == 9


def test_new_agents_and_products_do_not_reuse_archived_ids_or_names(
    spark, archived_with
):
    folders = archived_with(
        agent_roster=[(1, "Bo", "Nyman"), (2, "Cy", "Orm")],
        product_feed=[
            (1, NOW, "OLD-1 ", *OLD_PRODUCT[2:]),
            (2, NOW, "New-1", "Lamp", None, None, 5),
        ],
    )
    expected = [(1, "added", 1004, "bo.nyman"), (2, "added", 1005, "cy")]
    assert collect_sorted_tuples(onboard_agents(spark, folders)) == expected
    merged_df = upsert_products(spark, folders).filter("product_id > 2002")
    assert collect_sorted_tuples(merged_df["product_id", "sku", "merge_result"]) == [
        (2003, "Old-1", "unchanged"),
        (2004, "New-1", "inserted"),
    ]
    assert get_archived_parent_ids(spark, folders) == [1003, 2003]


def test_ids_and_names_remain_reserved_after_archived_rows_are_deleted(
    spark, archived_with
):
    folders = archived_with(agent_roster=[(1, "Bo", "Nyman"), (2, "Cy", "Orm")])
    Store(spark, folders).open(archive_of(AGENTS)).clear()
    expected = [(1, "taken", None, "bo"), (2, "added", 1004, "cy")]
    assert collect_sorted_tuples(onboard_agents(spark, folders)) == expected

    store = Store(spark, folders)
    ArchivableTable(store, AGENTS).replace(store.read(AGENTS).filter("agent_id < 1004"))
    assert collect_sorted_tuples(onboard_agents(spark, folders))[1] == (
        2,
        "added",
        1005,
        "cy",
    )


def test_insert_enforces_constraints_against_archive(spark, archived_with):
    folders = archived_with()

    def insert_product(sku: str):
        values_sql = f"VALUES ('{sku}', 'Bin', 1) AS t (sku, product_name, list_price)"
        return insert_select(spark, folders, table="products", statement=values_sql)

    with pytest.raises(BrokenRulesError, match=r"unique\(sku\)"):
        insert_product("old-1")
    assert insert_product("New-1").first().product_id == 2004

    with pytest.raises(BrokenRulesError, match="primary_key"):
        insert_rows(Store(spark, folders), SALES, SALES.of(spark, [(*OLD_SALE, 7, 9)]))
    new_sale_df = SALES.of(spark, [(NOW, 1000, 2003, 1, 9)])
    with pytest.raises(BrokenRulesError, match=r"foreign_key\(product_id\)"):
        insert_rows(Store(spark, folders), SALES, new_sale_df, restore=False)
    insert_rows(Store(spark, folders), SALES, new_sale_df)
    assert get_archived_parent_ids(spark, folders) == [1003]


@pytest.mark.parametrize("load", [load_sales, commit_sales_batches, stream_load_sales])
def test_new_sale_restores_archived_parents_with_original_ids(
    spark, archived_with, load
):
    folders = archived_with(sales_feed=[make_sales_feed_row(1, NOW, 1003, 2003)])
    load(spark, folders)
    store = Store(spark, folders)
    assert collect_sorted_tuples(store.read(AGENTS)) == SHOP["sales_agents"]
    assert (
        collect_sorted_tuples(store.read(PRODUCTS))[-1] == OLD_PRODUCT
        and get_archived_parent_ids(spark, folders) == []
    )
    assert collect_sorted_tuples(store.read(RETIRED_NAMES)) == [
        ("products", 2003, "Old-1", False, True),
        ("sales_agents", 1003, "bo", False, True),
    ]


def test_parent_restore_is_atomic_with_child_load_and_can_be_disabled(
    spark, archived_with, stop_before
):
    folders = archived_with(
        sales_feed=[make_sales_feed_row(1, NOW, 1000, 2003)],
        target_feed=[(1, 1003, "2026-01-01", 5)],
    )
    assert (
        load_sales(spark, folders, restore=False).first().outcome == "unknown_product"
    )
    assert (
        load_targets(spark, folders, restore=False).first().outcome == "unknown_agent"
    )
    stop_before(TARGETS.name)
    with pytest.raises(InterruptedError):
        load_targets(spark, folders)
    assert get_archived_parent_ids(spark, folders) == [1003, 2003]
    assert load_targets(spark, folders).first().outcome == "loaded"
    assert (
        get_archived_parent_ids(spark, folders) == [2003]
        and find_constraint_violations(spark, folders) == []
    )


def test_parent_restored_by_name_is_rearchived_if_unreferenced(spark, archived_with):
    folders = archived_with()
    restored_df = restore_archived(
        spark, folders, user_names=["BO ", "eva.berg", "nobody"]
    )
    assert collect_sorted_tuples(restored_df) == [("sales_agents", 1003, "bo")]
    assert get_archived_parent_ids(spark, folders) == [2003]
    archive_closed_periods(spark, folders)
    assert collect_sorted_tuples(Store(spark, folders).read(RETIRED_NAMES)) == [
        ("products", 2003, "Old-1", True, False),
        ("sales_agents", 1003, "bo", True, True),
    ]


def test_feed_quality_checks_treat_archived_rows_as_existing(spark, archived_with):
    folders = archived_with(
        agent_roster=[(1, "Bo", "Nyman")],
        product_feed=[(1, NOW, "OLD-1 ", *OLD_PRODUCT[2:])],
        target_feed=[(1, 1000, "2021-01-01", 5)],
        sales_feed=[make_sales_feed_row(1, *OLD_SALE)] * 2,
    )
    assert collect_sorted_tuples(check_primary_key(spark, folders)) == [
        ("agent_sales", 1, datetime.fromisoformat(THEN), 1003, 2003, 1, 1),
        ("sales_targets", 1, datetime(2021, 1, 1), 1000, None, 1, 1),
    ]
    collisions = [("sku", "old-1", 1, 1, 2), ("user_name", "bo", 1, 1, 1)]
    assert collect_sorted_tuples(check_unique(spark, folders)) == collisions
    assert check_foreign_key(spark, folders).isEmpty()
    assert collect_sorted_tuples(check_against_archive(spark, folders)) == [
        ("product_feed", 1, "retired_name", 2003),
        ("sales_feed", 1, "archived_agent", 1003),
        ("sales_feed", 1, "archived_key", 1003),
        ("sales_feed", 1, "archived_product", 2003),
        ("target_feed", 1, "archived_key", 1000),
    ]


def test_load_across_archive_is_restartable_and_idempotent(
    spark, first_archive, shop_with, stop_before
):
    late_sale = make_sales_feed_row(2, "2024-02-02 10:00:00", 1004, 2000)
    folders = shop_with(
        **ARCHIVABLE_SHOP,
        agent_roster=[(1, "Cy", "Orm")],
        product_feed=[(1, NOW, "old-1", "Stool", "red", None, 9)],
        target_feed=[(1, 1003, "2026-01-01", 5)],
        sales_feed=[make_sales_feed_row(1, *OLD_SALE), late_sale],
    )
    stop_before(quarantine_of(SALES_FEED).name)
    with pytest.raises(InterruptedError):
        load_across_archive(spark, folders)
    tables = (*STORED_TABLES, *FACT_ARCHIVES)
    assert read_table_rows(spark, folders, *tables) == read_table_rows(
        spark, first_archive, *tables
    )

    for _ in range(2):
        report_df = load_across_archive(spark, folders).filter(
            "owner_id IN (1003, 1004, 2003)"
        )
        assert collect_sorted_tuples(report_df) == [
            ("agent_sales", 1003, None, False, 0, 2, 0, 109),
            ("agent_sales", 1004, None, False, 0, 1, 0, 63),
            ("products", 2003, "Old-1", True, 0, 1, None, None),
            ("sales_agents", 1003, "bo", True, 1, 0, None, None),
            ("sales_agents", 1004, "cy", False, 0, 1, None, None),
            ("sales_targets", 1003, None, False, 1, 0, None, None),
        ]
    assert find_constraint_violations(spark, folders) == []


def test_backup_includes_archive_and_archiving_produces_no_diff(
    spark, first_archive, tmp_path
):
    backup_path = str(tmp_path / "backup")
    report_df = export_backup(spark, first_archive, destination=backup_path)
    assert collect_sorted_tuples(report_df.groupBy("is_verified").count()) == [
        (True, 10)
    ]
    assert compare_with_backup(
        spark, backup_path, backup=first_archive.source
    ).isEmpty()
    deliver(backup_path, ROSTER, [(1, "Bo", "Nyman")])
    assert collect_sorted_tuples(onboard_agents(spark, backup_path)) == [
        (1, "added", 1004, "bo.nyman")
    ]


def test_rebuild_starts_with_empty_archive(spark, archived_with):
    folders = archived_with(agent_roster=[(1, "Bo", "Nyman")])
    rebuild_sales_database(spark, folders, namespace="anew")
    assert read_table_rows(spark, folders, *FACT_ARCHIVES, RETIRED_NAMES) == [
        [],
        [],
        [],
    ]
    new_agent_df = spark.sql("VALUES ('Cy', 'Orm', 'cy', 'made-up')").toDF(
        *list(AGENTS.columns)[1:]
    )
    assert (
        insert_rows(Store(spark, folders), AGENTS, new_agent_df).first().agent_id
        == 1001
    )
