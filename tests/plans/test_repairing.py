"""Tests for repairing stored tables. All people, credentials and invalid rows are synthetic."""

from datetime import datetime
from random import Random

import pytest

from tallyboard import Store
from tallyboard.plans.identities import next_id
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.repairing import removed_from, repair_stored_tables
from tallyboard.plans.quality.stored import require_no_violations, verify_stored_tables
from tallyboard.schema import AGENTS, SALES, STORED_TABLES, archive_of
from tallyboard.specs import load_spec_sql
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_tuples,
)
from tests.support.plans import build_cluster_like_session
from tests.support.shop import SHOP

NOW = "2026-01-05 09:00:00"
THEN = "2023-05-05 12:00:00"


def make_invalid_tables() -> dict[str, list[tuple]]:
    """Generate low-cardinality random rows that violate every constraint.

    The sales are skewed: a third of them share one key.
    """
    rng = Random(1)

    def sample_rows(count: int, *column_values: list) -> list[tuple]:
        return [tuple(map(rng.choice, column_values)) for _ in range(count)]

    ids = [None, *range(1, 13)]
    amounts = [None, *range(1, 9)]
    names = [None, "x" * 200, "ÅSA", "åsa ", *"abcdefghij"]
    years = [None, "2024-01-01", "2025-01-01", "2025-02-01"]
    timestamps = [None, NOW, THEN, f"{NOW}.001", f"{NOW}.0001"]
    return dict(
        sales_agents=sample_rows(40, ids, ["Al", "Bo"], ["Ek"], names, ["token"]),
        products=sample_rows(40, ids, names, ["Desk"], [None, "red"], [None], amounts),
        sales_targets=sample_rows(80, ids, years, amounts),
        agent_sales=sample_rows(800, timestamps, ids, ids, amounts, [5])
        + sample_rows(400, [NOW], [1], [1], amounts, amounts),
    )


def test_repair_resolves_all_violations_without_data_loss(spark, shop_with):
    folders = shop_with(**make_invalid_tables())
    report_df = repair_stored_tables(build_cluster_like_session(spark), folders)
    assert (
        assert_matches_sql(
            report_df, load_spec_sql("repair_stored_tables"), folders.source
        )
        == 20
    )
    require_no_violations(verify_stored_tables(spark, folders))
    store = Store(spark, folders)
    for table in STORED_TABLES:
        removed_df = store.read(removed_from(table)).selectExpr(
            "*", "explode(sequence(1, copies))"
        )
        combined_df = store.read(table).union(table.conform(removed_df))
        assert_same_rows(combined_df, Store(spark, folders.source).read(table))


def test_repair_rewrites_only_affected_partitions_and_is_idempotent(
    spark, shop, warehouse_on
):
    folders = warehouse_on(shop)
    sales_table = Store(spark, folders).open(SALES)
    sales_table.append(SALES.of(spark, [(THEN, 1003, 2000, 7, 100)] * 2))
    partitions_before = set(sales_table.version.folders)
    assert ("agent_sales", "repeated_key", 2) in collect_sorted_tuples(
        repair_stored_tables(spark, folders)
    )

    store = Store(spark, folders)
    repaired_version = store.open(SALES).version
    assert [
        path[-10:] for path in partitions_before ^ set(repaired_version.folders)
    ] == [THEN[:10]] * 2
    assert not store.open(AGENTS).written
    assert_same_rows(store.read(SALES), Store(spark, shop).read(SALES))

    assert {
        outcome
        for _, outcome, _ in collect_sorted_tuples(repair_stored_tables(spark, folders))
    } == {"kept"}
    assert store.open(SALES).version == repaired_version
    assert collect_sorted_tuples(store.read(removed_from(SALES))) == [
        (datetime.fromisoformat(THEN), 1003, 2000, 7, 100, "repeated_key", 2)
    ]


def test_repair_respects_archived_keys_and_names_and_restores_parents(
    spark, shop, warehouse_on
):
    folders = warehouse_on(shop)
    store = Store(spark, folders)
    for table in (SALES, AGENTS):
        df = store.read(table)
        ArchivableTable(store, table).archive(df, df.agent_id == 1003)
    archived = collect_sorted_tuples(store.read(archive_of(SALES)))
    conflicting_agents = [
        (7, "Bo", "Ny", "BO ", "token"),
        (5000, "Eva", "Ny", "Eva.Berg", "token"),
    ]
    store.open(AGENTS).append(AGENTS.of(spark, conflicting_agents))
    sales = [(THEN, 1003, 2000, 0, 1), (NOW, 1003, 2000, 1, 1), (NOW, 5000, 2000, 1, 1)]
    store.open(SALES).append(SALES.of(spark, sales))

    assert collect_sorted_tuples(repair_stored_tables(spark, folders)) == [
        ("agent_sales", "archived_key", 1),
        ("agent_sales", "kept", 9),
        ("agent_sales", "unknown_parent", 1),
        ("products", "kept", 3),
        ("sales_agents", "kept", 3),
        ("sales_agents", "restored", 1),
        ("sales_agents", "taken_name", 2),
        ("sales_targets", "kept", 6),
    ]
    store = Store(spark, folders)
    assert collect_sorted_tuples(store.read(archive_of(SALES))) == archived
    assert collect_sorted_tuples(store.read(AGENTS)) == SHOP["sales_agents"]
    assert next_id(store, AGENTS) == 5001


def test_interrupted_repair_leaves_tables_unchanged(spark, shop_with, stop_before):
    folders = shop_with(
        sales_agents=SHOP["sales_agents"] * 2, products=SHOP["products"] * 2
    )
    stop_before("products")
    with pytest.raises(InterruptedError):
        repair_stored_tables(spark, folders)
    store = Store(spark, folders)
    assert store.read(AGENTS).count() == 8 and not store.has(removed_from(AGENTS))
