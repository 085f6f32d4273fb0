"""Helpers for running vectorised Python functions over DataFrames in size-limited batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, NumericType, StructType

from tallyboard.llm import arrays
from tallyboard.sources.files import Folder
from tallyboard.sources.scratch import new_application_scratch_path

ColumnBatch = Mapping[str, Any]

# Bytes of text a task processes at once. Its working arrays take a few dozen times as much memory.
BATCH_BYTES = 2 << 20
_ROW_BYTES = 64
_MAX_ID = (1 << 63) - 1
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    compute: Callable[[pa.RecordBatch], ColumnBatch],
    ddl: str,
    outputs: Callable[[Column], Mapping[str, Column]] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``compute`` to batches of ``inputs``.

    ``compute`` must return one row per input row. The other columns never leave the JVM. If given,
    ``outputs`` maps the struct of computed columns to the columns to add.
    """
    distribute_package(df.sparkSession)
    schema = arrow_schema(ddl)
    input_names = list(inputs)

    def evaluate(*columns: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch(list(columns), input_names)], batch_bytes
        )
        with returning_memory():
            results = [batch_of(schema, compute(batch)) for batch in batches]
            return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so a downstream filter on one result does not run it again.
    udf = F.arrow_udf(evaluate, ddl).asNondeterministic()
    temp_name = unique_column_name(df, "result")
    new_columns = (
        outputs(F.col(temp_name))
        if outputs
        else {key: F.col(temp_name)[key] for key in schema.names}
    )
    return (
        df.withColumn(temp_name, udf(*inputs.values()))
        .withColumns(dict(new_columns))
        .drop(temp_name)
    )


def map_batches(
    df: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    ddl: str,
) -> DataFrame:
    """Apply ``task`` to each partition's size-limited batches, with ``ddl`` as output schema."""
    distribute_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            yield from map(partial(batch_of, schema), task(split_batches(batches)))

    return df.mapInArrow(process_partition, ddl)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Make Arrow share NumPy's allocator during a task, and release unused memory afterwards.

    Spark reuses Python workers, so each allocator would otherwise retain its peak allocation
    across tasks.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(default_pool)
        system_pool.release_unused()
        default_pool.release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``batch_bytes`` bytes of text, excluding its last row."""
    for batch in batches:
        row_bytes = np.full(len(batch), _ROW_BYTES)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_bytes) - row_bytes) // batch_bytes, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch[start:stop]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def batch_of(schema: pa.Schema, columns: ColumnBatch) -> pa.RecordBatch:
    """Build a record batch with the given schema, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))

    def build_array(field: pa.Field) -> pa.Array:
        if field.name not in columns:
            return pa.nulls(n_rows, field.type)
        return pa.array(columns[field.name], field.type)

    return pa.record_batch([build_array(field) for field in schema], schema=schema)


def document_key(id_column: str, text_column: str) -> tuple[Column, Column]:
    """Return the composite key (``doc``, ``variant``) that identifies and orders documents.

    ``doc`` is the id, with nulls replaced by the maximum long. ``variant`` is a hash of the text,
    which distinguishes rows that share an id.
    """
    doc = F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID))
    return doc.alias("doc"), F.hash(F.col(text_column).cast("string")).alias("variant")


def document_hashes(batch: pa.RecordBatch) -> np.ndarray:
    """Return a non-negative hash of each row's ``document_key``."""
    hashes = arrays.mix64(batch["doc"].to_numpy() ^ batch["variant"].to_numpy())
    return (hashes >> 1).view(np.int64)


def valid_text(column: str) -> Column:
    """Make text safe to decode in Python: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tie-breaker."""

    def to_hashable(name: str, data_type: object) -> Column:
        column = F.col("`" + name.replace("`", "``") + "`")
        return (
            column
            if isinstance(data_type, BinaryType | NumericType)
            else column.cast("string")
        )

    return F.xxhash64(*(to_hashable(field.name, field.dataType) for field in df.schema))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip file in the shared scratch folder.

    Skipped if the package was loaded from an archive, as ``--py-files`` has already shipped it.
    """
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, new_application_scratch_path(spark, _PACKAGE_DIR.name))
    name = f"{Path(folder.path).name}.zip"
    folder.create_bytes(name, buffer.getvalue())
    context.addPyFile(f"{folder.absolute()}/{name}")
    _contexts_with_package.add(context)
