"""Tests for restoring from a backup. All people, credentials and tampered rows are synthetic."""

import pytest

from tallyboard import Store
from tallyboard.plans.identities import next_id, get_archived_names
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.restoring import restore_from_backup
from tallyboard.plans.loading.sales import load_sales
from tallyboard.schema import AGENTS, SALES, archive_of
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.shop import SHOP

NEW_AGENT = (1004, "Nils", "Ny", "nils", "token-1004")
SALES_FEED_ROW = (
    1,
    1,
    "2026-01-05 10:00:00",
    "2026-01-05 09:00:00",
    1000,
    2000,
    "1",
    "99.00",
)


def test_restore_changes_only_affected_partitions_and_allows_feed_reload(
    spark, shop, shop_with
):
    folders = shop_with(sales_feed=[SALES_FEED_ROW])
    load_sales(spark, folders)
    partitions_before = set(Store(spark, folders).open(SALES).version.folders)
    assert collect_sorted_tuples(restore_from_backup(spark, folders, backup=shop)) == [
        ("agent_sales", 9, True, 1),
        ("products", 3, True, 0),
        ("sales_agents", 4, True, 0),
        ("sales_targets", 6, True, 0),
    ]
    partitions_after = set(Store(spark, folders).open(SALES).version.folders)
    assert partitions_after == {
        path for path in partitions_before if not path.endswith("2026-01-05")
    }
    load_sales(spark, folders)
    assert Store(spark, folders).read(SALES).count() == 10


def test_restore_is_atomic_includes_archive_and_does_not_reuse_ids(
    spark, shop, shop_with, stop_before
):
    sales = SHOP["agent_sales"]
    folders = shop_with(
        sales_agents=[*SHOP["sales_agents"], NEW_AGENT],
        agent_sales=[(None, *sales[0][1:]), *sales[1:], sales[1]],
    )
    store = Store(spark, folders)
    agents_df = store.read(AGENTS)
    ArchivableTable(store, AGENTS).archive(agents_df, agents_df.agent_id == 1003)

    stop_before(SALES.name)
    with pytest.raises(InterruptedError):
        restore_from_backup(spark, folders, backup=shop)
    live_ids = collect_sorted_tuples(
        Store(spark, folders).read(AGENTS).select("agent_id")
    )
    assert live_ids == [(1000,), (1001,), (1002,), (1004,)]

    restore_from_backup(spark, folders, backup=shop)
    store = Store(spark, folders)
    for table in (AGENTS, SALES):
        assert_same_rows(store.read(table), Store(spark, shop).read(table))
    assert (
        store.read(archive_of(AGENTS)).isEmpty()
        and get_archived_names(store, AGENTS).isEmpty()
    )
    assert next_id(store, AGENTS) == 1005


def test_restore_rejects_backup_with_missing_tables(
    spark, shop, warehouse_on, tmp_path
):
    with pytest.raises(FileNotFoundError, match=SALES.name):
        restore_from_backup(spark, warehouse_on(shop), backup=str(tmp_path))
