"""Migrate a database using a schema mapping and reconcile the result against the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.joins import union_all
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.schema import STORED_TABLES, Table
from tallyboard.sources.jdbc import Database, TableReader
from tallyboard.sources.mapping import SourceMapping, SourceTable
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store


def migrate_mapped_database(
    spark: SparkSession,
    location: Location,
    *,
    mapping: SourceMapping,
    jdbc: bool = False,
    connections: int = 8,
) -> DataFrame:
    """Overwrite the four stored tables from a source and return a per-column reconciliation report.

    The source is the Spark catalog or, with ``jdbc``, the database configured in the environment.
    A mapping that does not match the source schema is rejected before any write. Rows are copied
    without constraint checks, and all four tables are replaced atomically. The source is then
    reread: ``differing_rows`` counts keys that exist on only one side or whose values differ.
    """
    database = Database.from_environment() if jdbc else None
    sources = {
        table: (
            _read_from_catalog(spark, table, mapping.tables[table.name])
            if database is None
            else TableReader(spark, database, table, mapping.tables[table.name]).read(
                connections
            )
        )
        for table in STORED_TABLES
    }
    store = Store(spark, location)
    with store.transaction() as txn:
        for table, source_df in sources.items():
            ArchivableTable(txn, table).replace(source_df)
    return materialize(
        union_all(
            compare_columns(
                table, mapping.tables[table.name], source_df, store.read(table)
            )
            for table, source_df in sources.items()
        )
    )


def _read_from_catalog(
    spark: SparkSession, table: Table, source_table: SourceTable
) -> DataFrame:
    def quote_identifier(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    source_df = spark.table(source_table.path(quote_identifier))
    source_table.require_complete(table, source_df.columns)
    column_map = {
        target: quote_identifier(source)
        for target, source in source_table.columns.items()
    }
    columns = (column_map.get(name, "NULL") for name in table.columns)
    return table.conform(source_df.selectExpr(*columns).toDF(*table.columns))


def compare_columns(
    table: Table, source_table: SourceTable, source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Return the target's row, null, distinct and mismatch counts for each mapped column."""
    joined = source_df.select(*table.key, F.struct("*").alias("source")).join(
        target_df.select(*table.key, F.struct("*").alias("written")),
        list(table.key),
        "full",
    )
    is_unmatched = F.isnull("source") | F.isnull("written")

    def build_metrics(name: str) -> dict:
        value = F.col("written")[name]
        return {
            "table_name": F.lit(table.name),
            "column_name": F.lit(name),
            "source_table": F.lit(source_table.name),
            "source_column": F.lit(source_table.columns[name]),
            "row_count": F.count_if(F.isnotnull("written")),
            "null_count": F.count_if(F.isnotnull("written") & value.isNull()),
            "distinct_count": F.count_distinct(value),
            "differing_rows": F.count_if(
                is_unmatched | ~value.eqNullSafe(F.col("source")[name])
            ),
        }

    column_metrics = (
        F.struct(
            *(metric.alias(label) for label, metric in build_metrics(name).items())
        )
        for name in source_table.columns
    )
    return joined.agg(F.array(*column_metrics).alias("columns")).select(
        F.inline("columns")
    )
