"""Shared scratch storage that lets intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallyboard.sources.files import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = (
    WeakKeyDictionary()
)
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the enclosing ``scratch_block``, or else the application."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid4().hex}"


def new_application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path scoped to the application, even inside a ``scratch_block``."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so it does not accumulate in long-running jobs."""
    folder = ScratchFolder(spark, _get_application_folder(spark), "block")
    token = _block_folder.set(folder.path)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet also gives downstream steps column pruning and accurate size
    statistics, which Spark uses to choose broadcast joins.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark clean up its shuffle files immediately.

    They would otherwise stay on disk, alongside the next step's, until JVM garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES_SETTING)
    conf.set(_RELEASE_SHUFFLES_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_RELEASE_SHUFFLES_SETTING, previous_value)


class LoopState:
    """State carried between loop iterations. Only the latest is kept in scratch storage."""

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state and delete the previous one, which becomes unreadable."""
        spark = rows.sparkSession
        previous_folder, self._folder = self._folder, ScratchFolder(
            spark, _get_current_folder(spark), "pass"
        )
        materialized_df = _write_and_read_back(rows, f"{self._folder.path}/rows")
        if previous_folder is not None:
            previous_folder.remove()
        return materialized_df


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> str:
    return _block_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> str:
    shared_root = get_shared_folder(spark)
    folders_by_root = _application_folders.setdefault(spark.sparkContext, {})
    if shared_root not in folders_by_root:
        folder = ScratchFolder(spark, shared_root, "tallyboard")
        folder.remove_on_exit()
        folders_by_root[shared_root] = folder.path
    return folders_by_root[shared_root]
