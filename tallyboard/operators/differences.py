"""Content-based table diffs, independent of file layout and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGEST_COLUMNS = dict(row_count="bigint", high_sum="bigint", low_sum="bigint")


def compute_content_digests(
    df: DataFrame, group_cols: Sequence[str], salt: int = 0
) -> DataFrame:
    """Compute ``DIGEST_COLUMNS`` per group: the row count and the sum of the 64-bit row hashes.

    Partial aggregation means a group of any size is shuffled as one row per task. Without knowing
    the ``salt``, an attacker cannot craft a change that preserves the digest.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(F.lit(salt), *df.columns, *map(F.isnull, df.columns))
    hash_halves = F.shiftright("_hash", 32), F.shiftright(F.shiftleft("_hash", 32), 32)
    grouped = df.select(*group_cols, row_hash.alias("_hash")).groupBy(*group_cols)
    return grouped.agg(F.count("*"), *map(F.sum, hash_halves)).toDF(
        *group_cols, *DIGEST_COLUMNS
    )


def diff_keys(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys of added, removed or changed rows. Keys must be unique in each table."""
    old_rows, new_rows = (
        df.select(F.struct(*key).alias("key"), F.struct(*old.columns).alias(side))
        for side, df in (("old", old), ("new", new))
    )
    return (
        old_rows.join(new_rows, "key", "full")
        .filter(~F.equal_null("old", "new"))
        .select("key.*")
    )


def diff_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key whose rows differ, with its non-key values as structs ``old`` and ``new``.

    The struct is null on a side that lacks the row. Comparison is exact and null-safe. Identical
    rows cancel out in pairs, so a duplicated row is reported as an extra row. If a side has
    multiple unmatched rows for a key, the smallest is returned.
    """
    values = F.struct(*(name for name in old.columns if name not in key))
    signed = old.withColumn("_sign", F.lit(-1)).unionByName(
        new.withColumn("_sign", F.lit(1))
    )
    count_delta = F.col("_surplus")
    return (
        signed.groupBy(*old.columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter(count_delta != 0)
        .groupBy(*key)
        .agg(
            F.min(F.when(count_delta < 0, values)).alias("old"),
            F.min(F.when(count_delta > 0, values)).alias("new"),
        )
    )
