"""Publish results as plain Parquet folders for downstream tools.

Each new version is written to a staging folder and then renamed into place, so readers never see
a mix of two versions. A failure between archiving the old version and moving in the new one leaves
the destination empty until the job is rerun. Nothing is deleted.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyboard.schema import Table
from tallyboard.sources.files import Folder

STAGING_FOLDER = "_drafts"
PREVIOUS_VERSIONS_FOLDER = "_earlier_editions"


@contextmanager
def new_edition(place: Folder, workspace: Folder, part: str = "") -> Iterator[Folder]:
    """Yield a staging folder that replaces ``place``, or only its ``part`` subfolder, on success.

    Staged and previous versions are kept in ``workspace``, which must be on the same file system.
    """
    if f"{workspace.absolute()}/".startswith(f"{place.absolute()}/"):
        raise ValueError(
            f"drafts and earlier editions must be kept outside {place.path}"
        )
    version_name = f"{place.name()}-{uuid4().hex}"
    staging, archive = (
        workspace.child(f"{subfolder}/{version_name}")
        for subfolder in (STAGING_FOLDER, PREVIOUS_VERSIONS_FOLDER)
    )
    yield staging
    for source, target in ((place, archive), (staging, place)):
        if source.has(part):
            source.move(part, part, target)


class PublishedTable:
    """A Parquet table at ``parent/name``, partitioned if its schema has the partition column."""

    def __init__(self, spark: SparkSession, parent: str, name: str, table: Table):
        self._spark = spark
        self._parent = Folder(spark, parent)
        self._place = self._parent.child(name)
        self._table = table

    def read(self) -> DataFrame:
        """Read the published table."""
        df = self._spark.read.schema(self._table.ddl).parquet(self._place.path)
        return df.select(*self._table.columns)

    def replace(self, rows: DataFrame, partition: int | None = None) -> DataFrame:
        """Overwrite the whole table or a single partition, then read the table back."""
        is_full_overwrite = partition is None or not self._place.has("")
        partition_path = (
            "" if is_full_overwrite else f"{self._table.partition.name}={partition}"
        )
        with new_edition(self._place, self._parent, partition_path) as staging:
            _write(self._table, rows, staging.path)
        return self.read()


class PublishedDatabase:
    """A folder of ``NAME.parquet`` tables that are published together, usable as a source folder.

    An empty marker file named ``mark`` identifies the type of export, and a non-empty folder is
    only overwritten if it has that marker. The folder contains only the current version. Staged
    and previous versions are kept in ``workspace``, which defaults to the parent folder.
    """

    def __init__(
        self, spark: SparkSession, path: str, mark: str, workspace: str | None = None
    ):
        self._place = Folder(spark, path)
        self._workspace = (
            Folder(spark, workspace) if workspace else self._place.parent()
        )
        self._mark = mark
        if self._place.names() and not self._place.has(mark):
            raise FileExistsError(f"{path} is in use, and lacks the mark {mark}")

    def replace(self, tables: Mapping[Table, DataFrame]) -> None:
        """Stage all tables, then publish them in one step."""
        with new_edition(self._place, self._workspace) as staging:
            for table, df in tables.items():
                _write(table, df, f"{staging.path}/{table.name}.parquet")
            staging.create_text(self._mark, "")


def _write(table: Table, rows: DataFrame, path: str) -> None:
    writer = table.conform(rows).write.options(**table.write_options)
    if table.partition is not None and table.partition.name in table.columns:
        writer = writer.partitionBy(table.partition.name)
    writer.parquet(path)
