"""Restore a warehouse from a backup, for example after tampering or a bad feed."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.differences import compute_content_digests, diff_keys
from tallyboard.operators.joins import union_all
from tallyboard.plans.identities import advance_high_water_mark
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.intake import load_log_of
from tallyboard.plans.loading.nightly import FEED_RUNS
from tallyboard.plans.quality.backups import verify_copy
from tallyboard.schema import (
    AGENTS,
    DATABASE_TABLES,
    ID_HIGH_WATER_MARKS,
    PRODUCTS,
    STORED_TABLES,
    Table,
)
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store


def restore_from_backup(
    spark: SparkSession, location: Location, *, backup: str
) -> DataFrame:
    """Restore the stored tables and their archive from a backup, rewriting only what differs.

    ``backup`` can be any source folder and is not modified. All tables are updated in a single
    commit. Ids assigned since the backup are never reused. The load logs are cleared so that later
    feeds can be replayed; streams are not rewound automatically.

    Returns each table's row count as read back, whether its content matches the backup, and its
    ``differing_parts``. A part is a daily partition of sales, or the whole of any other table.
    """
    backup_store = Store(spark, backup)
    store = Store(spark, location)
    backup_store.require(*STORED_TABLES)
    with store.transaction() as txn:
        _preserve_high_water_marks(txn, backup_store)
        changed_counts = {
            table: _restore_changed_partitions(txn, backup_store, table)
            for table in DATABASE_TABLES
            if table is not ID_HIGH_WATER_MARKS
            and (backup_store.has(table) or txn.has(table))
        }
        _reset_load_logs(txn)
    return union_all(
        verify_copy(
            table, backup_store.read_or_empty(table), store.read_or_empty(table)
        ).withColumn("differing_parts", F.lit(count).cast("bigint"))
        for table, count in changed_counts.items()
    )


def _preserve_high_water_marks(store: Store, backup_store: Store) -> None:
    """Advance the id high-water marks to cover rows about to be removed and the backup's marks."""
    for table in (AGENTS, PRODUCTS):
        backup_mark = backup_store.read_or_empty(
            ID_HIGH_WATER_MARKS, F.col("table_name") == table.name
        ).select("last_id")
        advance_high_water_mark(
            store,
            table,
            ArchivableTable(store, table).rows().select(*table.key).union(backup_mark),
        )


def _restore_changed_partitions(store: Store, backup_store: Store, table: Table) -> int:
    """Overwrite partitions whose digests differ and return their count. Avoids a row-level join."""
    partition = table.partition
    salt = secrets.randbits(63)
    partition_expr = F.expr(partition.expression) if partition else F.lit(True)
    digests = (
        compute_content_digests(
            source.read_or_empty(table).withColumn("part", partition_expr),
            ["part"],
            salt,
        )
        for source in (backup_store, store)
    )
    changed_partitions = materialize(diff_keys(*digests, ["part"]))
    if count := changed_partitions.count():
        # Rows with a nulled timestamp belong to no daily partition but must still be removed.
        partition_filter = (
            partition.among(changed_partitions) | F.isnull(partition.name)
            if partition
            else F.lit(True)
        )
        store.open(table).replace(
            backup_store.read_or_empty(table, partition_filter), partition_filter
        )
    return count


def _reset_load_logs(store: Store) -> None:
    """Clear the load logs and record the restore as the latest nightly run."""
    for log in filter(store.has, map(load_log_of, STORED_TABLES)):
        store.open(log).clear()
    if store.has(FEED_RUNS):
        runs = store.open(FEED_RUNS)
        (latest_run_no,) = runs.read().agg(F.max("run_no")).first()
        runs.append(FEED_RUNS.of(store.spark, [(latest_run_no + 1, "backup", 0, 0, 0)]))
