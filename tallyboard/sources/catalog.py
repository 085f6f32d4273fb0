"""Register tables and views in the Spark catalog so that SQL clients can query them."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyboard.schema import Table
from tallyboard.sources.files import Folder


@dataclass(frozen=True)
class BucketSpec:
    """A table's hash bucketing layout (bucket count and columns), as recorded in the catalog."""

    count: int
    columns: Sequence[str]


def quote_namespace(name: str) -> str:
    """Validate that a namespace is a simple identifier and quote it for SQL."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid namespace")
    return f"`{name}`"


class Namespace:
    """A catalog database of external tables. Dropping a table does not delete its data files."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self._spark = spark
        self.name = quote_namespace(name)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} {self._location(path)}")

    def write_files(
        self,
        table: Table,
        df: DataFrame,
        path: str,
        bucket_spec: BucketSpec | None = None,
    ) -> None:
        """Write the Parquet files for ``create_table``, one sorted file per bucket if bucketed."""
        df = table.conform(df)
        if bucket_spec is None:
            df.write.parquet(path)
            return
        # Bucketed writes require saveAsTable, so use a staging table and drop it afterwards.
        staging_table = f"draft_{uuid4().hex}"
        writer = df.repartition(bucket_spec.count, *bucket_spec.columns).write.format(
            "parquet"
        )
        writer = writer.bucketBy(bucket_spec.count, *bucket_spec.columns).sortBy(
            *table.key
        )
        writer.saveAsTable(
            f"{self.name}.{staging_table}", path=Folder(self._spark, path).absolute()
        )
        self.drop(staging_table)

    def create_table(
        self, table: Table, path: str, bucket_spec: BucketSpec | None = None
    ) -> None:
        """Create an external table with the declared schema over the Parquet files in ``path``."""
        storage_clause = "USING parquet"
        if bucket_spec is not None:
            storage_clause += f" CLUSTERED BY ({', '.join(bucket_spec.columns)}) INTO {bucket_spec.count} BUCKETS"
        self._spark.sql(
            f"CREATE TABLE {self.name}.{table.name} ({table.ddl}) {storage_clause} {self._location(path)}"
        )

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{name} AS {query}")

    def drop(self, name: str) -> None:
        """Drop an external table or view if it exists. Raise ``ValueError`` for a managed table."""
        name = f"{self.name}.{name}"
        if not self._spark.catalog.tableExists(name):
            return
        table_type = self._spark.catalog.getTable(name).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(
                f"{name} is not an external table; dropping it would delete its rows"
            )
        self._spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")

    def read(self, name: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self._spark.table(f"{self.name}.{name}")

    def _location(self, path: str) -> str:
        """Build a ``LOCATION`` clause with an absolute path.

        The catalog would resolve a relative path against its own directory.
        """
        escaped_path = (
            Folder(self._spark, path)
            .absolute()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"LOCATION '{escaped_path}'"
