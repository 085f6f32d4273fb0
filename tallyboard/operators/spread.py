"""Repartitioning and salted joins that keep task size stable regardless of table size or key skew.

Adaptive query execution sizes tasks by compressed bytes and never creates more tasks than the
session's shuffle partitions. Narrow rows take many times that space once they are sorted or hashed,
so this module derives the number of tasks from the row count instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.columns import ColumnLike

ROWS_PER_TASK = 500_000
SALTS_PER_TASK = 8

_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"
_SIZE_COLUMN = "_size"
_SALT_COLUMN = "_slot"
_SALT_COUNT_COLUMN = "_slots"


def compute_key_sizes(
    df: DataFrame, key: Sequence[str], weight: ColumnLike | None = None
) -> DataFrame:
    """Return the row count per key, or the sum of ``weight`` if given."""
    return df.groupBy(*key).agg(
        F.sum(F.lit(1) if weight is None else weight).alias(_SIZE_COLUMN)
    )


def select_key_sizes(df: DataFrame, key: Sequence[str], size_col: str) -> DataFrame:
    """Project a table of precomputed sizes, one row per key, to the ``compute_key_sizes`` schema."""
    return df.select(*key, F.col(size_col).alias(_SIZE_COLUMN))


class SkewPartitioner:
    """Partitions tables of up to about ``row_count`` rows across enough tasks, without changing results."""

    def __init__(self, row_count: int, min_tasks: int):
        self.tasks = max(ceil(row_count / ROWS_PER_TASK), min_tasks)
        self._slot_rows = row_count // (self.tasks * SALTS_PER_TASK) + 1

    @classmethod
    def over(cls, df: DataFrame, times: int = 1) -> SkewPartitioner:
        """Create a partitioner for the row count of ``df`` multiplied by ``times``. Triggers a count."""
        return cls(df.count() * times, df.sparkSession.sparkContext.defaultParallelism)

    @contextmanager
    def scanning(self, spark: SparkSession) -> Iterator[None]:
        """Temporarily split file scans into at least ``self.tasks`` partitions, as row groups allow.

        A task buffers all rows that it feeds into a wide shuffle, and a default-sized file split
        can hold over ten million rows.
        """
        previous_value = spark.conf.get(_SCAN_TASKS_SETTING, None)
        spark.conf.set(_SCAN_TASKS_SETTING, max(self.tasks, int(previous_value or 0)))
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(_SCAN_TASKS_SETTING)
            else:
                spark.conf.set(_SCAN_TASKS_SETTING, previous_value)

    def by(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Repartition by ``key`` so that aggregations, windows and joins that include it share one shuffle."""
        return df.repartition(self.tasks, *key)

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        where: Column | None = None,
        sizes: DataFrame | None = None,
        hashed: bool = False,
    ) -> DataFrame:
        """Join skewed data to a lookup table with few rows per key, using a salted join.

        Supports inner, left, semi and anti joins. Rows with a hot key are salted, and the lookup
        rows for that key are replicated once per salt. Finding hot keys takes an extra scan of
        ``df``, unless ``sizes`` supplies ``compute_key_sizes`` output for all or part of the join key.

        If ``hashed``, use a shuffle hash join: each task holds only its partition of ``lookup_df``
        and streams ``df`` without sorting. The build side cannot spill to disk, so the partitioner
        must be sized for ``lookup_df`` too.
        """
        sizes = compute_key_sizes(df, on) if sizes is None else sizes
        key = [name for name in sizes.columns if name != _SIZE_COLUMN]
        salts_needed = F.ceil(F.col(_SIZE_COLUMN) / self._slot_rows)
        # Safe to broadcast: only about SALTS_PER_TASK keys per task can be this large.
        hot_keys = F.broadcast(
            sizes.filter(salts_needed > 1).select(
                *key, salts_needed.alias(_SALT_COUNT_COLUMN)
            )
        )
        salt_count = F.coalesce(_SALT_COUNT_COLUMN, F.lit(1))

        def salt_and_repartition(side: DataFrame, salt: Column) -> DataFrame:
            salted = side.join(hot_keys, key, "left").select(
                *side.columns, salt.alias(_SALT_COLUMN)
            )
            return self.by(salted, [*on, _SALT_COLUMN])

        salted = salt_and_repartition(
            df, F.coalesce(F.pmod(F.xxhash64(*df.columns), salt_count), F.lit(0))
        )
        replicated = salt_and_repartition(
            lookup_df, F.explode(F.sequence(F.lit(0).cast("bigint"), salt_count - 1))
        )
        if hashed:
            replicated = replicated.hint("shuffle_hash")
        key_aliases = {name: f"_lookup_{name}" for name in (*on, _SALT_COLUMN)}
        condition = F.expr(
            " AND ".join(f"{name} = {alias}" for name, alias in key_aliases.items())
        )
        if where is not None:
            condition &= where
        joined = salted.join(replicated.withColumnsRenamed(key_aliases), condition, how)
        return joined.drop(_SALT_COLUMN, *key_aliases.values())
