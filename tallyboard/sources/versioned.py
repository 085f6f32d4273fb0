"""Versioned Parquet tables with atomic writes.

Spark can neither overwrite a Parquet folder that it is reading nor append to one atomically, so
every write goes to new folders and a manifest lists the folders that make up each version::

    agent_sales/_versions/9c....json
    agent_sales/write_id=3f.../sale_day=2026-01-05/part-...parquet

A version becomes visible once a commit marker references it. Files are never modified or deleted,
so concurrent readers are unaffected. Spark handles partitioning and partition pruning.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.key_filter import KeyFilter
from tallyboard.schema import Table
from tallyboard.sources.commits import CommitMarker, PendingCommit
from tallyboard.sources.files import Folder

logger = logging.getLogger(__name__)

_WRITE_ID_COLUMN = "write_id"
_NO_BATCH = -1


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders and the ID of the last batch they include."""

    folders: Sequence[str] = ()
    batch_id: int = _NO_BATCH


class VersionedTable:
    """A warehouse table, stored with a folder per partition if ``partitioned`` is set.

    Until the first write, reads return the rows of ``origin``, if provided. That write copies the
    rows it retains, so ``origin`` itself is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        marker: CommitMarker | PendingCommit,
        origin: DataFrame | None = None,
        partitioned: bool = True,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._table = table
        self._marker = marker
        self._division = table.partition if partitioned else None
        self._name = marker.versions.get(table.name)
        self._origin = None if self.written else origin
        manifest_json = (
            self._folder.read_text(_version_file_path(self._name))
            if self.written
            else "{}"
        )
        self.version = Version(**json.loads(manifest_json))

    @property
    def written(self) -> bool:
        """Whether the table has been written at least once."""
        return self._name is not None

    def includes(self, batch_id: int) -> bool:
        """Return whether the batch has already been written and must be skipped on replay."""
        return batch_id <= self.version.batch_id

    def scan(self) -> DataFrame:
        """Read the current snapshot with its partition column. Later writes are not visible."""
        return self._files(self.version.folders).drop(_WRITE_ID_COLUMN)

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the declared columns, optionally filtering the ``scan`` output first."""
        return self._table.selected(self.scan(), where)

    def clear(self) -> None:
        """Truncate the table and reset its batch ID."""
        self._commit(Version())

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to the table."""
        self._write([self._files([]), df], [], batch_id)

    def replace(
        self, df: DataFrame, where: Column | None = None, batch_id: int | None = None
    ) -> None:
        """Overwrite the rows matching ``where``, or by default the whole table and its batch ID."""
        if where is None:
            self._write(
                [df], self.version.folders, _NO_BATCH if batch_id is None else batch_id
            )
            return
        affected_folders = self._folders_holding(where)
        self._write(
            [self._files(affected_folders).filter(~where.eqNullSafe(True)), df],
            affected_folders,
            batch_id,
        )

    def merge(
        self,
        df: DataFrame,
        superseded: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Insert ``df`` and delete the existing rows whose key is in ``superseded``.

        ``superseded`` defaults to ``df``, making this an upsert. Only folders with a matching key
        are rewritten. Both DataFrames are evaluated repeatedly, so they should be cheap to read.
        """
        superseded_df = df if superseded is None else superseded
        key_columns = self._table.key
        affected_folders = []
        if not self.version.folders and self._origin is None:
            self.append(df, batch_id)
            return
        key_filter = KeyFilter(superseded_df, key_columns)
        if self.version.folders:
            bounds = (
                superseded_df.agg(agg_func(key_columns[0])).scalar()
                for agg_func in (F.min, F.max)
            )
            pruning_filter = self._table.partitions_of(superseded_df) & F.col(
                key_columns[0]
            ).between(*bounds)
            affected_folders = self._folders_holding(pruning_filter, key_filter)
        self._write(
            [key_filter.others(self._files(affected_folders)), df],
            affected_folders,
            batch_id,
        )

    def rewrite(self, folders: Sequence[str]) -> None:
        """Compact the given folders into one folder per partition."""
        self._write([self._files(folders)], folders, None)

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded or orphaned folders, for external cleanup."""
        write_folders = (
            name for name in self._folder.names() if name.startswith(_WRITE_ID_COLUMN)
        )
        existing = {
            folder
            for write_folder in write_folders
            for folder in self._folders_of(write_folder) or [write_folder]
        }
        unused = existing - set(self.version.folders)
        return [f"{self._folder.path}/{folder}" for folder in sorted(unused)]

    def _files(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, falling back to ``origin`` before the first write."""
        table, partition = self._table, self._division
        if not folders:
            df = table.empty(self._spark) if self._origin is None else self._origin
            return table.with_partition(df)
        if partition and not all(f"/{partition.name}=" in folder for folder in folders):
            raise ValueError(f"{self._folder.path} is not divided by {partition.name}")
        partition_ddl = f"{_WRITE_ID_COLUMN} string" + (
            f", {partition.name} {partition.kind}" if partition else ""
        )
        df = (
            self._spark.read.schema(f"{table.ddl}, {partition_ddl}")
            .option("basePath", self._folder.path)
            .parquet(*(f"{self._folder.path}/{folder}" for folder in folders))
        )
        return df if partition else table.with_partition(df)

    def _folders_holding(
        self, where: Column, key_filter: KeyFilter | None = None
    ) -> list[str]:
        """Return the folders with a row matching ``where`` and, if provided, ``key_filter``."""
        if not self.version.folders:
            return []
        key_columns = list(self._table.key)
        matched_df = (
            self._files(self.version.folders)
            .filter(where)
            .select(*key_columns, "_metadata.file_path")
        )
        if key_filter is not None:
            matched_df = key_filter.matching(matched_df)
        if len(self.version.folders) == 1:
            # With a single folder, stop at the first match to avoid a full scan.
            return [] if matched_df.isEmpty() else list(self.version.folders)
        folder_col = F.regexp_extract("file_path", f".*/({_WRITE_ID_COLUMN}=.*)/", 1)
        folders_df = (
            matched_df.select("file_path").distinct().agg(F.collect_set(folder_col))
        )
        return sorted(folders_df.first()[0])

    def _folders_of(self, write_folder: str) -> list[str]:
        if self._division is None:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in self._folder.names(write_folder)
            if "=" in name
        ]

    def _write(
        self,
        dfs: Sequence[DataFrame],
        replaced_folders: Sequence[str],
        batch_id: int | None,
    ) -> None:
        """Write the union of ``dfs`` to new folders that supersede ``replaced_folders``."""
        table = self._table
        write_folder = f"{_WRITE_ID_COLUMN}={uuid4().hex}"
        df = reduce(DataFrame.union, map(table.conform, dfs))
        writer = df.write
        if self._division is not None:
            partition_column = self._division.name
            df = table.with_partition(df).hint("rebalance", partition_column)
            writer = df.sortWithinPartitions(
                partition_column, *table.order
            ).write.partitionBy(partition_column)
        writer.options(**table.write_options).parquet(
            f"{self._folder.path}/{write_folder}"
        )
        folders = [
            *sorted(set(self.version.folders) - set(replaced_folders)),
            *self._folders_of(write_folder),
        ]
        self._commit(
            Version(folders, self.version.batch_id if batch_id is None else batch_id)
        )

    def _commit(self, version: Version) -> None:
        version_id = uuid4().hex
        self._folder.create_text(
            _version_file_path(version_id), json.dumps(asdict(version))
        )
        self._marker.commit(
            {self._table.name: self._name}, {self._table.name: version_id}
        )
        self.version, self._name, self._origin = version, version_id, None
        logger.info("wrote version %s of %s", version_id, self._table.name)


def _version_file_path(version_id: str) -> str:
    return f"_versions/{version_id}.json"
