"""Archive closed target periods, and load or restore data after archiving."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import REPORT_YEAR
from tallyboard.functions.money import as_total, net_amount, zero_if_null
from tallyboard.functions.text import normalize_text
from tallyboard.functions.times import date_literal
from tallyboard.operators.joins import lookup, union_all
from tallyboard.plans.identities import get_archived_names
from tallyboard.plans.ledger import IS_ARCHIVED, ArchivableTable
from tallyboard.plans.loading.agents import onboard_agents
from tallyboard.plans.loading.products import upsert_products
from tallyboard.plans.loading.sales import load_sales
from tallyboard.plans.loading.targets import load_targets
from tallyboard.schema import (
    AGENTS,
    PRODUCTS,
    RETIRED_NAMES,
    SALES,
    STORED_TABLES,
    TARGETS,
    TEXT,
    Table,
    days_between,
)
from tallyboard.sources.scratch import scratch_block
from tallyboard.sources.store import Location, Store

_SUMMARY_COLUMNS = ["live_rows", "archived_rows", "live_sales", "archived_sales"]


def archive_closed_periods(
    spark: SparkSession,
    location: Location,
    *,
    cutoff: date = date(REPORT_YEAR - 1, 1, 1),
) -> DataFrame:
    """Archive the periods that ended by ``cutoff``, and any parent rows only they reference.

    An agent's targets and sales are archived if they precede the agent's latest target on or
    before the cutoff (or the cutoff itself if there is none), so no period is split. An agent or
    product is archived once only archived rows reference it. All tables are updated atomically,
    and a later cutoff appends to the archive. A key that is both live and archived fails the job
    before anything changes. Returns live and archived totals per table for each agent and product.
    """
    store = Store(spark, location)
    _archive(store, cutoff)
    return _owners(store).select("table_name", "owner_id", *_SUMMARY_COLUMNS)


def load_across_archive(
    spark: SparkSession,
    location: Location,
    *,
    first_cutoff: date = date(REPORT_YEAR - 1, 1, 1),
    last_cutoff: date = date(REPORT_YEAR, 1, 1),
) -> DataFrame:
    """Archive, load the roster, products, targets and sales, then archive up to a later cutoff.

    The loads treat archived rows as existing: a resent sale or target is a duplicate, ids and
    names are never reused, and a referenced agent or product is restored with its original id.
    The loads and the second archive run share a transaction, so a restart gives the same result as
    an uninterrupted run. Returns each agent's and product's live and archived totals, its name,
    and whether it was ever restored.
    """
    store = Store(spark, location)
    _archive(store, first_cutoff)
    with store.transaction() as txn:
        for load in (onboard_agents, upsert_products, load_targets, load_sales):
            load(spark, txn.folders)
        _archive(txn, last_cutoff)
    join_keys = list(RETIRED_NAMES.key)
    restore_flags_df = store.read_or_empty(RETIRED_NAMES).select(*join_keys, "restored")
    summary_df = _owners(store).join(restore_flags_df, join_keys, "left")
    columns = ("table_name", "owner_id", "unique_name", "restored", *_SUMMARY_COLUMNS)
    return summary_df.fillna({"restored": False}).select(*columns)


def restore_archived(
    spark: SparkSession,
    location: Location,
    *,
    user_names: Sequence[str] = (),
    skus: Sequence[str] = (),
) -> DataFrame:
    """Restore archived agents and products by user name or SKU, and return those restored.

    Loads restore the rows they reference automatically. Use this job when an agent needs to sign
    in again before having a target or a sale.
    """
    restored_dfs = []
    with Store(spark, location).transaction() as store:
        for table, names in ((AGENTS, user_names), (PRODUCTS, skus)):
            name_filter = normalize_text(*table.unique).isin(
                [normalize_text(F.lit(name)) for name in names]
            )
            to_restore_df = get_archived_names(store, table).filter(name_filter)
            ArchivableTable(store, table).restore(to_restore_df)
            report_df = to_restore_df.select(F.lit(table.name), "*")
            restored_dfs.append(report_df.toDF("table_name", "owner_id", "unique_name"))
    return union_all(restored_dfs)


def _archive(store: Store, cutoff: date) -> None:
    with store.transaction() as txn, scratch_block(store.spark):
        targets_df = txn.read(TARGETS)
        started_targets_df = targets_df.filter(
            F.col("target_year") <= date_literal(cutoff)
        )
        boundaries_df = started_targets_df.groupBy("agent_id").agg(
            F.max("target_year").alias("boundary")
        )
        candidates = {
            TARGETS: (targets_df, "target_year"),
            SALES: (txn.read(SALES, days_between(last=cutoff)), "sale_ts"),
        }
        for table, (df, time_column) in candidates.items():
            with_boundary_df = lookup(df, boundaries_df, ["agent_id"], "left")
            is_closed = F.col(time_column) < F.coalesce(
                "boundary", date_literal(cutoff)
            )
            ArchivableTable(txn, table).archive(with_boundary_df, is_closed)
        for parent in (AGENTS, PRODUCTS):
            children = (
                ArchivableTable(txn, table)
                for table in candidates
                if parent in table.parents
            )
            references_by_parent = union_all(
                child.rows() for child in children
            ).groupBy(*parent.key)
            archive_flags_df = references_by_parent.agg(
                F.bool_and(IS_ARCHIVED).alias("is_released")
            )
            df = txn.read(parent).join(archive_flags_df, list(parent.key), "left")
            ArchivableTable(txn, parent).archive(df, F.col("is_released"))


def _owners(store: Store) -> DataFrame:
    return union_all(
        _summarize_live_and_archived(store, table) for table in STORED_TABLES
    )


def _summarize_live_and_archived(store: Store, table: Table) -> DataFrame:
    counts, amounts = [], []
    for predicate in (~F.col(IS_ARCHIVED), F.col(IS_ARCHIVED)):
        amount = (
            zero_if_null(F.sum(F.when(predicate, net_amount())))
            if table is SALES
            else F.lit(None)
        )
        counts.append(F.count_if(predicate))
        amounts.append(as_total(amount))
    id_column = "product_id" if table is PRODUCTS else "agent_id"
    unique_name = F.col(*table.unique) if table.unique else F.lit(None).cast(TEXT)
    grouped = (
        ArchivableTable(store, table)
        .rows()
        .groupBy(F.lit(table.name), id_column, unique_name)
    )
    return grouped.agg(*counts, *amounts).toDF(
        "table_name", "owner_id", "unique_name", *_SUMMARY_COLUMNS
    )
