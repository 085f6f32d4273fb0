"""Export full database backups and diff the current data against them."""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.differences import (
    compute_content_digests,
    diff_keys,
    diff_rows,
)
from tallyboard.operators.joins import union_all
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.schema import (
    DATABASE_TABLES,
    PRODUCTS,
    SALES,
    STORED_TABLES,
    TARGETS,
    TEXT,
    Table,
)
from tallyboard.sources.published import PublishedDatabase
from tallyboard.sources.scratch import materialize, new_scratch_path
from tallyboard.sources.store import Folders, Location, Store

_AMOUNT_TYPE = "decimal(25,4)"
DIFFERENCES = Table(
    "backup_differences",
    dict(
        table_name=TEXT,
        row_key=TEXT,
        difference=TEXT,
        changed_columns=TEXT,
        old_amount=_AMOUNT_TYPE,
        new_amount=_AMOUNT_TYPE,
        old_values=TEXT,
        new_values=TEXT,
    ),
    key=("table_name", "row_key"),
)
BLOCKS_PER_PARTITION = 4096

_AMOUNT_EXPRESSIONS = {
    PRODUCTS: "{0}.list_price",
    TARGETS: "{0}.target_amount",
    SALES: "{0}.quantity * {0}.unit_price",
}
_KEY_FORMAT = {"sep": "|", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def export_backup(
    spark: SparkSession,
    location: Location,
    *,
    destination: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Export a consistent snapshot of the stored tables and their archive, and verify it.

    ``destination`` becomes a standalone source folder that can receive new feeds. It must be new
    or contain a previous backup, in which case all tables are replaced atomically. Staged data and
    previous backups are kept in ``workspace``, which defaults to the parent folder. Returns each
    table's row count as read from the backup, and whether its content matches the original.
    """
    store = Store(spark, location)
    path = destination or new_scratch_path(spark, "backup")
    tables = (
        table for table in DATABASE_TABLES if table in STORED_TABLES or store.has(table)
    )
    snapshot = {table: store.read(table) for table in tables}
    PublishedDatabase(spark, path, "_backup", workspace).replace(snapshot)
    backup_store = Store(spark, path)
    return union_all(
        verify_copy(table, df, backup_store.read(table))
        for table, df in snapshot.items()
    )


def verify_copy(table: Table, original: DataFrame, copy: DataFrame) -> DataFrame:
    """Return one row with the table name, the copy's ``row_count`` and whether the digests match."""
    expected, actual = (
        compute_content_digests(df, []).select(F.struct("*")).scalar()
        for df in (original, copy)
    )
    digests = copy.sparkSession.range(1).select(
        expected.alias("expected"), actual.alias("found")
    )
    return digests.select(
        F.lit(table.name).alias("table_name"),
        "found.row_count",
        (F.col("found") == F.col("expected")).alias("is_verified"),
    )


def compare_with_backup(
    spark: SparkSession,
    location: Location,
    *,
    backup: str,
    backup_warehouse: str | None = None,
) -> DataFrame:
    """Return the rows inserted, deleted or updated in the four stored tables since a backup.

    ``backup`` is any source folder, optionally with its own warehouse. Only content is compared,
    so rewriting or archiving a row is not a change. Neither side is modified. The result is also
    written to ``backup_differences``, with each row's old and new values as JSON. A changed
    credential is listed in ``changed_columns``, but its value is never included.
    """
    backup_store = Store(spark, Folders(backup, backup_warehouse))
    current_store = Store(spark, location)
    for store in (backup_store, current_store):
        store.require(*STORED_TABLES)
    differences = union_all(
        _format_differences(
            table,
            find_changed_rows(
                table,
                ArchivableTable(backup_store, table),
                ArchivableTable(current_store, table),
            ),
        )
        for table in STORED_TABLES
    )
    return (
        current_store.published(DIFFERENCES)
        .replace(differences)
        .drop("old_values", "new_values")
    )


def find_changed_rows(
    table: Table, old: ArchivableTable, new: ArchivableTable
) -> DataFrame:
    """Compare two versions of a table with ``diff_rows``, shuffling only the blocks that differ.

    The first scan computes one digest per block (a hash bucket of keys within a partition) for each
    version. The second reads only partitions with a digest mismatch and keeps only changed blocks.
    """
    partition_cols = (
        [F.expr(table.partition.expression).alias("part")] if table.partition else []
    )
    block_id = F.struct(
        *partition_cols,
        F.pmod(F.xxhash64(*table.key), F.lit(BLOCKS_PER_PARTITION)).alias("n"),
    )

    def read_blocks(
        version: ArchivableTable, predicate: Column | None = None
    ) -> DataFrame:
        return version.rows(predicate).select(*table.columns, block_id.alias("block"))

    salt = secrets.randbits(63)
    digests = (
        compute_content_digests(read_blocks(version), ["block"], salt)
        for version in (old, new)
    )
    changed_blocks = materialize(diff_keys(*digests, ["block"]))
    partition_filter = (
        table.partition.among(changed_blocks.select("block.part"))
        if table.partition
        else None
    )
    candidates = (
        read_blocks(version, partition_filter).join(
            changed_blocks, "block", "left_semi"
        )
        for version in (old, new)
    )
    return diff_rows(*(df.drop("block") for df in candidates), table.key)


def _format_differences(table: Table, changed_rows: DataFrame) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    value_cols = [name for name in table.columns if name not in table.key]
    changed_cols = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in value_cols
    )
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    columns = {
        "table_name": F.lit(table.name),
        "row_key": F.to_csv(F.struct(*table.key), _KEY_FORMAT),
        "difference": change_type,
        "changed_columns": F.when(
            change_type == "updated", F.concat_ws(",", *changed_cols)
        ),
    }
    for side in ("old", "new"):
        redacted = F.struct(
            *(f"{side}.{name}" for name in value_cols if name != "credential")
        )
        values_json = F.to_json(redacted, {"ignoreNullFields": "false"})
        columns[f"{side}_values"] = F.when(F.isnotnull(side), values_json)
        columns[f"{side}_amount"] = F.expr(
            _AMOUNT_EXPRESSIONS.get(table, "NULL").format(side)
        )
    return DIFFERENCES.conform(changed_rows.withColumns(columns))
