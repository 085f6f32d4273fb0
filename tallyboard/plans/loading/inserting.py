"""Insert rows into a stored table atomically, enforcing relational constraints."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import PLAN_YEAR
from tallyboard.functions.times import round_to_millis
from tallyboard.operators.ordered import number_rows
from tallyboard.plans.dashboard.questions import query_database
from tallyboard.plans.identities import next_id
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.quality.stored import (
    require_no_violations,
    build_constraint_report,
)
from tallyboard.schema import SALE_DAY, STORED_TABLES, TARGETS, TIME, Table
from tallyboard.sources.scratch import materialize
from tallyboard.sources.statements import Parameter
from tallyboard.sources.store import Location, Store

# Start a new period for every agent, with the same target as their latest one.
RENEWAL_STATEMENT = """
    SELECT agent_id, :start AS target_year, max_by(target_amount, t.target_year) AS target_amount
    FROM sales_targets t LEFT SEMI JOIN sales_agents USING (agent_id)
    GROUP BY agent_id
    HAVING max(t.target_year) < :start
"""
RENEWAL_PARAMETERS = (Parameter("start", "date", date(PLAN_YEAR + 1, 1, 1)),)


def insert_rows(
    store: Store, table: Table, df: DataFrame, restore: bool = True
) -> DataFrame:
    """Append rows and return them as stored. On a constraint violation, raise without writing.

    Values are cast to the column types, and failed casts become null. If the id column is omitted,
    ids continue the existing sequence, ordered by the supplied columns. Other omitted columns get
    their default, or null. Uniqueness checks include archived keys and names. Archived parent rows
    are restored, or treated as missing if ``restore`` is false.
    """
    if unknown_columns := set(df.columns) - set(table.columns):
        raise ValueError(
            f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    new_rows = materialize(_cast_to_schema(table, df))
    with store.transaction() as txn:
        if table.first_id is not None and table.key[0] not in df.columns:
            first_id = next_id(txn, table)
            numbered = number_rows(
                new_rows.drop(*table.key), [], df.columns, table.key[0], first_id
            )
            new_rows = materialize(table.conform(numbered))
        target_table = ArchivableTable(txn, table)
        existing_rows = target_table.rows(table.partitions_of(new_rows))
        require_no_violations(
            build_constraint_report(
                txn, table, new_rows, F.lit(restore), beside=existing_rows
            )
        )
        target_table.append(new_rows)
    return new_rows


def _cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    columns = []
    for name, data_type in table.columns.items():
        raw_value = (
            F.col(name)
            if name in df.columns
            else F.expr(table.defaults.get(name, "NULL"))
        )
        value = raw_value.try_cast(data_type)
        columns.append(
            (round_to_millis(value) if data_type == TIME else value).alias(name)
        )
    return df.select(*columns)


def insert_select(
    spark: SparkSession,
    location: Location,
    *,
    table: str = TARGETS.name,
    statement: str = RENEWAL_STATEMENT,
    parameters: Sequence[Parameter] = RENEWAL_PARAMETERS,
    restore: bool = True,
) -> DataFrame:
    """Insert a query result or ``VALUES`` list into a stored table, enforcing its constraints.

    By default, renews each agent's latest target after the planning year. Returns the new rows.
    """
    tables_by_name = {stored_table.name: stored_table for stored_table in STORED_TABLES}
    if table not in tables_by_name:
        raise ValueError(
            f"unknown table {table!r}; use one of {', '.join(tables_by_name)}"
        )
    (df,) = query_database(spark, location, [statement], parameters)
    inserted = insert_rows(
        Store(spark, location), tables_by_name[table], df.drop(SALE_DAY), restore
    )
    return inserted.drop("credential")
