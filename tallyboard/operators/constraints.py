"""Relational integrity constraint checks. Each check returns its violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.columns import any_null


class BrokenRulesError(ValueError):
    """Raised when rows violate their table's declared constraints."""


def find_missing_values(
    df: DataFrame, key: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Return the row key and ``column_name`` of every null in a required column."""
    null_cols = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in required_cols))
    )
    return df.filter(any_null(required_cols)).select(
        *key, F.explode(null_cols).alias("column_name")
    )


def find_oversized_values(
    df: DataFrame, key: Sequence[str], size_limits: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Return size violations, given a size expression and a maximum size for each column."""
    size_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(max_size).alias("allowed_size"),
            size.alias("found_size"),
        )
        for name, (size, max_size) in size_limits.items()
    )
    sizes = df.select(*key, F.inline(F.array(*size_structs)))
    return sizes.filter(F.col("found_size") > F.col("allowed_size"))


def find_duplicate_keys(
    df: DataFrame, key: Sequence[Column], existing_df: DataFrame | None = None
) -> DataFrame:
    """Return keys duplicated in ``df`` or already in ``existing_df``, with their ``row_count``."""
    keys = df.select(*key)
    counts = keys.groupBy(*keys.columns).agg(F.count("*").alias("row_count"))
    is_duplicate = F.col("row_count") > 1
    if existing_df is None:
        return counts.filter(is_duplicate)
    existing_keys = (
        existing_df.select(*key).join(counts, keys.columns, "left_semi").distinct()
    )
    flagged = counts.join(
        existing_keys.withColumn("is_taken", F.lit(True)), keys.columns, "left"
    )
    return flagged.filter(is_duplicate | F.col("is_taken")).drop("is_taken")


def find_orphan_keys(
    df: DataFrame, parent_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return non-null foreign keys missing from ``parent_df``, with the ``row_count`` of each.

    Aggregating first reduces the join input to one row per key, however many rows share it.
    """
    counts = (
        df.filter(F.isnotnull(foreign_key))
        .groupBy(foreign_key)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.join(parent_df, foreign_key, "left_anti").withColumnRenamed(
        foreign_key, "missing_id"
    )
