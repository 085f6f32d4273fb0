"""Repair constraint violations in the stored tables caused by rows that bypassed the load jobs.

As long as violations are rare, finding suspect rows only shuffles keys, names and id counts.
Only those rows are resolved, and only the daily partitions that contain them are rewritten.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.columns import any_null, any_of
from tallyboard.functions.text import any_too_long, normalize_text
from tallyboard.operators.constraints import find_orphan_keys, find_duplicate_keys
from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.key_filter import KeyFilter
from tallyboard.operators.screening import OUTCOME
from tallyboard.plans.identities import advance_high_water_mark
from tallyboard.plans.ledger import IS_ARCHIVED, ArchivableTable
from tallyboard.schema import COUNT, STORED_TABLES, TEXT, Table
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

_COPIES = "copies"
_IS_SUSPECT = "is_suspect"


def removed_from(table: Table) -> Table:
    """Return the audit table for rows removed by repairs, with their outcome and copy count."""
    columns = {**table.columns, OUTCOME: TEXT, _COPIES: COUNT}
    return Table(f"removed_{table.name}", columns, table.key)


def repair_stored_tables(spark: SparkSession, location: Location) -> DataFrame:
    """Move invalid live rows to ``removed_<table>`` and return outcome counts per table.

    Each row gets the first matching outcome: ``missing_value``, ``too_long``, ``failed_check``,
    ``unknown_parent``, ``archived_key``, ``repeated_key``, ``taken_name``, or else ``kept``.
    Otherwise valid rows are deduplicated by key, keeping one copy of the row that sorts first. A
    duplicate name goes to its archived owner, or else to the lowest id. Parent tables are repaired
    first, so removing a parent id cascades to its child rows.

    Archived parents referenced by live rows are restored and counted as ``restored``. The archive
    is otherwise unchanged, and removed ids are never reused. All tables are updated in a single
    commit, and tables without violations are not rewritten.
    """
    store = Store(spark, location)
    store.require(*STORED_TABLES)
    with store.transaction() as txn:
        repairs = {table: _repair_table(txn, table) for table in STORED_TABLES}
    return union_all(
        _build_report(store, table, *repair) for table, repair in repairs.items()
    )


def _repair_table(store: Store, table: Table) -> tuple[DataFrame, DataFrame]:
    """Repair a table and return its kept and removed rows. Its parents must already be valid."""
    validated = _validate_live_rows(store, table)
    removed = removed_from(table).empty(store.spark)
    grouped_suspects = validated.filter(_IS_SUSPECT).groupBy(*table.columns, OUTCOME)
    suspects = materialize(grouped_suspects.agg(F.count("*").alias(_COPIES)))
    if not suspects.isEmpty():
        retained, removed = _resolve_suspect_rows(
            ArchivableTable(store, table), table, suspects
        )
        partition_filter = table.partitions_of(suspects)
        if table.partition is not None:
            partition_filter |= F.isnull(table.partition.name)
        clean_rows = validated.filter(partition_filter & ~F.col(_IS_SUSPECT))
        store.open(table).replace(union_all([clean_rows, retained]), partition_filter)
        store.open(removed_from(table)).append(removed)
        if table.first_id is not None:
            advance_high_water_mark(store, table, removed)
    valid_rows = store.read(table)
    for parent in table.parents:
        ArchivableTable(store, parent).restore(valid_rows)
    return valid_rows, removed


def _validate_live_rows(store: Store, table: Table) -> DataFrame:
    """Return the live rows with the outcome of checks that don't depend on the table's other rows.

    A row is suspect if it fails a check, or shares its key or name with a live or archived row.
    """
    df = store.scan(table)
    live_and_archived = ArchivableTable(store, table).rows()
    violations = {
        "shares_key": find_duplicate_keys(
            live_and_archived, [F.col(name) for name in table.key]
        )
    }
    for parent in table.parents:
        orphan_keys = find_orphan_keys(
            store.read(table), ArchivableTable(store, parent).known(), *parent.key
        )
        violations[f"lacks_{parent.name}"] = orphan_keys.withColumnRenamed(
            "missing_id", *parent.key
        )
    for name in table.unique:
        name_key = normalize_text(name).alias(f"{name}_key")
        df = df.select("*", name_key)
        violations[f"shares_{name}"] = find_duplicate_keys(
            live_and_archived, [name_key]
        )
    df = _with_violation_flags(
        df, {flag: keys.drop("row_count") for flag, keys in violations.items()}
    )
    failure_reason = (
        F.when(any_null(table.required), "missing_value")
        .when(any_too_long(table.widths), "too_long")
        .when(
            any_of(~F.expr(condition) for condition in table.checks.values()),
            "failed_check",
        )
        .when(
            any_of(F.col(f"lacks_{parent.name}") for parent in table.parents),
            "unknown_parent",
        )
    )
    has_duplicate = any_of(F.col(f"shares_{name}") for name in ("key", *table.unique))
    return df.withColumns(
        {
            OUTCOME: failure_reason,
            _IS_SUSPECT: F.isnotnull(failure_reason) | has_duplicate,
        }
    )


def _resolve_suspect_rows(
    archivable: ArchivableTable, table: Table, suspects: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split suspects into retained and removed rows, deduplicating with aggregates, not windows."""
    flagged = _with_match_flag(
        suspects, archivable.archived_keys(suspects).distinct(), table.key, IS_ARCHIVED
    )
    valid_rows = flagged.filter(F.isnull(OUTCOME) & ~F.col(IS_ARCHIVED))
    first_per_key = valid_rows.groupBy(*table.key).agg(
        F.min(F.struct(*table.columns)).alias("row")
    )
    retained = materialize(first_per_key.select("row.*"))
    conflict_reason = F.when(F.col(IS_ARCHIVED), "archived_key").otherwise(
        "repeated_key"
    )
    # Count every valid suspect as a duplicate, then subtract the one copy retained per key.
    removed_parts = [
        flagged.withColumn(OUTCOME, F.coalesce(OUTCOME, conflict_reason)),
        retained.withColumns(_outcome_columns("repeated_key", copies=-1)),
    ]
    for name in table.unique:
        candidates = union_all([retained, archivable.rows().filter(IS_ARCHIVED)])
        owner_id = F.min_by(
            *table.key, F.struct(F.isnull(IS_ARCHIVED), *table.key)
        ).alias(*table.key)
        with_owner_flag = _with_match_flag(
            retained,
            candidates.groupBy(normalize_text(name)).agg(owner_id),
            table.key,
            "is_owner",
        )
        removed_parts.append(
            with_owner_flag.filter("NOT is_owner").withColumns(
                _outcome_columns("taken_name")
            )
        )
        retained = table.conform(with_owner_flag.filter("is_owner"))
    totals = (
        union_all(removed_parts)
        .groupBy(*table.columns, OUTCOME)
        .agg(F.sum(_COPIES).alias(_COPIES))
    )
    return retained, materialize(totals.filter(F.col(_COPIES) > 0))


def _build_report(
    store: Store, table: Table, valid_rows: DataFrame, removed: DataFrame
) -> DataFrame:
    parts = [valid_rows.withColumns(_outcome_columns("kept")), removed]
    if table.first_id is not None and ArchivableTable(store, table).has_archive:
        restored = store.read(table).join(
            valid_rows.select(*table.key), list(table.key), "left_anti"
        )
        parts.append(restored.withColumns(_outcome_columns("restored")))
    counts = union_all(parts).groupBy(OUTCOME).agg(F.sum(_COPIES).alias("row_count"))
    return counts.select(F.lit(table.name).alias("table_name"), "*")


def _with_violation_flags(
    df: DataFrame, violations: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a flag per DataFrame of distinct violating keys, true where the row matches one.

    Rows are prefiltered so that only possible matches are joined. The rest are never shuffled.
    """
    keys_by_flag = {flag: materialize(keys) for flag, keys in violations.items()}
    for flag, keys in keys_by_flag.items():
        df = KeyFilter(keys, keys.columns).marked(df, flag)
    is_candidate = any_of(map(F.col, keys_by_flag))
    candidates = df.filter(is_candidate).drop(*keys_by_flag)
    for flag, keys in keys_by_flag.items():
        joined = lookup(
            candidates, keys.withColumn(flag, F.lit(True)), keys.columns, "left"
        )
        candidates = joined.withColumn(flag, F.isnotnull(flag))
    clean_rows = df.filter(~is_candidate).withColumns(
        dict.fromkeys(keys_by_flag, F.lit(False))
    )
    return union_all([clean_rows, candidates])


def _with_match_flag(
    df: DataFrame, keys: DataFrame, on: Sequence[str], flag: str
) -> DataFrame:
    """Flag the rows whose join key appears in ``keys``, which must be distinct.

    The keys are usually few. Materializing them lets Spark see their size and skip the shuffle.
    """
    flagged_keys = materialize(keys.select(*on, F.lit(True).alias(flag)))
    return lookup(df, flagged_keys, on, "left").withColumn(flag, F.isnotnull(flag))


def _outcome_columns(outcome: str, copies: int = 1) -> dict[str, Column]:
    return {OUTCOME: F.lit(outcome), _COPIES: F.lit(copies)}
