"""Table access for jobs: a read-only source folder overlaid by a writable warehouse."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tallyboard.schema import DATABASE_TABLES, STORED_TABLES, Table
from tallyboard.sources.catalog import quote_namespace
from tallyboard.sources.commits import CommitMarker, PendingCommit
from tallyboard.sources.files import Folder
from tallyboard.sources.published import PublishedTable
from tallyboard.sources.scratch import new_scratch_path
from tallyboard.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Folders:
    """A job's input and output locations.

    ``source`` holds each input table as a ``NAME.parquet`` file or folder and is never modified.
    All writes go to ``warehouse``, whose tables take precedence over the source tables. If
    ``catalog`` is set, reports read the four stored tables as last registered in that namespace.
    ``Store`` sets the remaining fields so that jobs receiving its folders share its dry run or
    transaction.
    """

    source: str
    warehouse: str | None = None
    catalog: str | None = None
    is_trial: bool = field(default=False, kw_only=True)
    pending: PendingCommit | None = field(default=None, kw_only=True, repr=False)


# A plain path is a source folder without a warehouse. Jobs that write then do a dry run: output
# goes to scratch storage, which lasts until the application exits. Those tables are unpartitioned
# because they are not read often enough to justify daily partitions.
Location = str | Folders


class Store:
    """Reads tables with their declared schemas and opens them for writing.

    All reads use a consistent warehouse snapshot, which advances only when this store writes.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self._folders = (
            location if isinstance(location, Folders) else Folders(str(location))
        )
        self.is_trial = self._folders.is_trial or self._folders.warehouse is None

    @cached_property
    def folders(self) -> Folders:
        """The location with its warehouse path resolved, so several jobs can share a dry run."""
        if self._folders.warehouse is None:
            scratch_path = new_scratch_path(self.spark, "warehouse")
            self._folders = replace(
                self._folders, warehouse=scratch_path, is_trial=True
            )
        return self._folders

    def has(self, table: Table) -> bool:
        """Return whether the table is available to read."""
        if self._is_registered(table):
            return table in STORED_TABLES
        return self._is_written(table) or self._is_given(table)

    def require(self, *tables: Table) -> None:
        """Raise if any table is missing, for jobs that would otherwise treat it as empty."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise FileNotFoundError(
                f"{self._folders.source} lacks {', '.join(missing)}"
            )

    def registered(self, name: str) -> DataFrame | None:
        """Return a catalog table or view, or None if no catalog namespace is configured."""
        namespace = self._folders.catalog
        return (
            self.spark.table(f"{quote_namespace(namespace)}.{name}")
            if namespace
            else None
        )

    def scan(self, table: Table) -> DataFrame:
        """Read the table with its partition column to allow partition pruning."""
        if self._is_registered(table):
            return table.with_partition(self.registered(table.name))
        if self._is_written(table):
            return self._versioned(table).scan()
        return table.with_partition(self._given(table))

    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        """Read the declared columns, optionally filtering the ``scan`` output first."""
        return table.selected(self.scan(table), where)

    def read_or_empty(self, table: Table, where: Column | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self.read(table, where) if self.has(table) else table.empty(self.spark)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read a source table as a stream of its existing and newly arriving files."""
        if not self._is_given(table):
            raise FileNotFoundError(f"{self._folders.source} has no table {table.name}")
        # By default Spark would skip a file that arrives with a timestamp older than a week.
        reader = self.spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a folder or a glob, and this glob also matches a single file.
        return reader.parquet(f"{self._folders.source}/{{{table.name}.parquet}}")

    def open(self, table: Table) -> VersionedTable:
        """Open a warehouse table for writing. Database tables are initialized from the source."""
        if self._is_registered(table):
            raise ValueError(
                f"a job that changes {table.name} cannot work on a catalog's snapshot"
            )
        self._marker.refresh()
        needs_initial_load = table in DATABASE_TABLES and not self._is_written(table)
        source_df = (
            self._given(table) if needs_initial_load and self._is_given(table) else None
        )
        return self._versioned(table, source_df)

    def published(self, table: Table) -> PublishedTable:
        """Return a warehouse table that is published as plain Parquet for downstream tools."""
        return PublishedTable(self.spark, self.folders.warehouse, table.name, table)

    @contextmanager
    def transaction(self) -> Iterator[Store]:
        """Yield a store whose writes commit atomically across tables when the block succeeds.

        Uncommitted writes are visible only to that store and to jobs given its ``folders``.
        A nested transaction joins the outer one.
        """
        if self._folders.pending is not None:
            yield self
            return
        self._marker.refresh()
        pending = PendingCommit(self._marker)
        yield Store(self.spark, replace(self.folders, pending=pending))
        pending.finish()

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, then read it back."""
        versioned_table = self.open(table)
        versioned_table.replace(df)
        return versioned_table.read()

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the warehouse."""
        return f"{self.folders.warehouse}/{name}"

    @cached_property
    def _marker(self) -> CommitMarker | PendingCommit:
        return self._folders.pending or CommitMarker(self.spark, self.folders.warehouse)

    def _versioned(
        self, table: Table, source_df: DataFrame | None = None
    ) -> VersionedTable:
        path = self.path(table.name)
        return VersionedTable(
            self.spark, path, table, self._marker, source_df, not self.is_trial
        )

    def _is_registered(self, table: Table) -> bool:
        return bool(self._folders.catalog) and table in DATABASE_TABLES

    def _is_written(self, table: Table) -> bool:
        return (
            self._folders.warehouse is not None and table.name in self._marker.versions
        )

    def _is_given(self, table: Table) -> bool:
        return Folder(self.spark, self._folders.source).has(f"{table.name}.parquet")

    def _given(self, table: Table) -> DataFrame:
        path = f"{self._folders.source}/{table.name}.parquet"
        return self.spark.read.schema(table.ddl).parquet(path)
