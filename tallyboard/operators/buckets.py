"""Key salting for bucketed fact and dimension tables that join without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.sources.scratch import materialize

SALT_COLUMN = "slot"
MAX_BUCKETS = 100_000
SALTS_PER_BUCKET = 8


def salt_join_keys(
    facts: DataFrame, dimension: DataFrame, key: str, num_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both tables so that joining on key and salt equals joining on the key.

    Adaptive execution cannot split a bucket, so hot keys must be salted before the write. A hot
    key's fact rows are spread over salt values of about an eighth of a bucket each, and its
    dimension row is replicated for every salt value.
    """
    if not 1 <= num_buckets <= MAX_BUCKETS:
        raise ValueError(f"the number of buckets must lie between 1 and {MAX_BUCKETS}")
    counts = materialize(facts.groupBy(key).count())
    rows_per_salt = counts.agg(
        F.ceil(F.sum("count") / (num_buckets * SALTS_PER_BUCKET))
    ).scalar()
    salt_counts = counts.select(
        key, F.ceil(F.col("count") / rows_per_salt).cast("int").alias("_slots")
    )
    # Safe to broadcast: hot keys exceed rows_per_salt, so there are fewer than SALTS_PER_BUCKET * num_buckets.
    hot_keys = F.broadcast(salt_counts.filter(F.col("_slots") > 1))
    num_salts = F.coalesce("_slots", F.lit(1))
    salted_facts = facts.join(hot_keys, key, "left").withColumn(
        SALT_COLUMN, F.pmod(F.hash(*facts.columns), num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_dimension = dimension.join(hot_keys, key, "left").withColumn(
        SALT_COLUMN, all_salts
    )
    return salted_facts.select(*facts.columns, SALT_COLUMN), salted_dimension.select(
        *dimension.columns, SALT_COLUMN
    )
