"""Validate stored tables against their declared constraints, which Parquet does not enforce."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import zero_if_null
from tallyboard.functions.text import normalize_text, trimmed_length
from tallyboard.operators.constraints import (
    BrokenRulesError,
    find_orphan_keys,
    find_duplicate_keys,
)
from tallyboard.operators.joins import union_all
from tallyboard.plans.ledger import IS_ARCHIVED, ArchivableTable
from tallyboard.schema import STORED_TABLES, Table
from tallyboard.sources.store import Location, Store


def verify_stored_tables(spark: SparkSession, location: Location) -> DataFrame:
    """Count the violating rows for each constraint on the four stored tables.

    Archived rows are included and may reference live or archived parents. Live rows must
    reference live parents.
    """
    store = Store(spark, location)
    store.require(*STORED_TABLES)
    return union_all(
        build_constraint_report(
            store, table, ArchivableTable(store, table).rows(), F.col(IS_ARCHIVED)
        )
        for table in STORED_TABLES
    )


def require_no_violations(report_df: DataFrame) -> None:
    """Raise ``BrokenRulesError`` if the report (one row per constraint) has violations."""
    violations = report_df.filter(F.col("violating_rows") > 0).collect()
    if violations:
        raise BrokenRulesError(
            "; ".join(
                f"{table}: {row_count} rows break {rule}"
                for table, rule, row_count in sorted(violations)
            )
        )


def build_constraint_report(
    store: Store,
    table: Table,
    df: DataFrame,
    parent_may_be_archived: Column,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Count the rows in ``df`` that violate each of the table's constraints.

    If given, ``beside`` holds the existing rows that ``df`` will be appended to. Key collisions
    with those rows also count as violations.
    """
    key_constraints = {"primary_key": [F.col(name) for name in table.key]}
    key_constraints |= {
        f"unique({name})": [normalize_text(name).alias(name)] for name in table.unique
    }
    violations_by_rule = {
        rule: find_duplicate_keys(df, key_cols, beside)
        for rule, key_cols in key_constraints.items()
    }
    for parent in table.parents:
        (name,), parent_table = parent.key, ArchivableTable(store, parent)
        violations_by_rule[f"foreign_key({name})"] = union_all(
            find_orphan_keys(
                df.filter(parent_may_be_archived == allow_archived),
                parent_table.known(allow_archived),
                name,
            )
            for allow_archived in (False, True)
        )
    violation_count = zero_if_null(F.sum("row_count")).alias("violating_rows")
    count_dfs = [
        violations_df.agg(F.lit(rule).alias("rule"), violation_count)
        for rule, violations_df in violations_by_rule.items()
    ]
    report_df = union_all([_count_row_violations(table, df), *count_dfs])
    return report_df.select(
        F.lit(table.name).alias("table_name"), "rule", "violating_rows"
    )


def _count_row_violations(table: Table, df: DataFrame) -> DataFrame:
    """Count violations of all row-level constraints in a single scan."""
    violation_predicates = {
        **{f"not_null({name})": F.isnull(name) for name in table.required},
        **{
            f"width({name})": trimmed_length(name) > max_length
            for name, max_length in table.widths.items()
        },
        **{
            f"check({name})": ~F.expr(condition)
            for name, condition in table.checks.items()
        },
    }
    counts_df = df.agg(
        *(
            F.count_if(predicate).alias(rule)
            for rule, predicate in violation_predicates.items()
        )
    )
    return counts_df.unpivot([], None, "rule", "violating_rows")
