"""Check incoming feed lines against archived records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.text import normalize_text
from tallyboard.operators.joins import lookup, union_all
from tallyboard.plans.identities import get_archived_names
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.agents import assign_new_user_names
from tallyboard.plans.loading.sales import parse_lines
from tallyboard.schema import (
    AGENTS,
    CORRECTIONS,
    PRODUCT_FEED,
    PRODUCTS,
    ROSTER,
    SALES,
    SALES_FEED,
    TARGET_FEED,
    TARGETS,
    Table,
)
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

_ARCHIVED_PARENT_FINDINGS = {AGENTS: "archived_agent", PRODUCTS: "archived_product"}


def check_against_archive(spark: SparkSession, location: Location) -> DataFrame:
    """Report feed lines that reuse an archived key or name, or reference an archived parent.

    ``finding`` is ``archived_key`` or ``retired_name`` for values a load never assigns to a new row,
    or ``archived_agent`` or ``archived_product`` for parents a load restores. ``owner_id`` is the
    affected agent or product. Other validation errors are ignored, and no table is modified.
    """
    store = Store(spark, location)
    roster = assign_new_user_names(
        store.read(ROSTER), ArchivableTable(store, AGENTS).known()
    )
    findings = [
        _find_archived_name_conflicts(store, AGENTS, ROSTER, roster),
        _find_archived_name_conflicts(
            store, PRODUCTS, PRODUCT_FEED, store.read(PRODUCT_FEED)
        ),
    ]
    for feed, table in (
        (TARGET_FEED, TARGETS),
        (SALES_FEED, SALES),
        (CORRECTIONS, SALES),
    ):
        parsed = (
            parse_lines(store.read(feed)) if feed is SALES_FEED else store.read(feed)
        )
        lines = materialize(parsed.select(*feed.key, *table.key).distinct())
        key_conflicts = lookup(
            lines,
            ArchivableTable(store, table).archived_keys(lines),
            table.key,
            "left_semi",
        )
        findings.append(_found(feed, key_conflicts, "archived_key", "agent_id"))
        for parent in table.parents:
            archived_refs = lookup(
                lines, get_archived_names(store, parent), parent.key, "left_semi"
            )
            findings.append(
                _found(
                    feed, archived_refs, _ARCHIVED_PARENT_FINDINGS[parent], *parent.key
                )
            )
    return union_all(findings)


def _find_archived_name_conflicts(
    store: Store, table: Table, feed: Table, lines: DataFrame
) -> DataFrame:
    name_key = normalize_text(*table.unique).alias("name_key")
    owners = (
        get_archived_names(store, table)
        .groupBy(name_key)
        .agg(F.min(*table.key).alias("owner_id"))
    )
    conflicts = lookup(lines.select(*feed.key, name_key), owners, ["name_key"])
    return _found(feed, conflicts, "retired_name", "owner_id")


def _found(feed: Table, lines: DataFrame, finding: str, owner_col: str) -> DataFrame:
    findings = lines.select(F.lit(feed.name), *feed.key, F.lit(finding), owner_col)
    return findings.toDF("table_name", "line_id", "finding", "owner_id")
