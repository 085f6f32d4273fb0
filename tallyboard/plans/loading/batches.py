"""Load point-of-sale lines in batches, committing or rejecting each batch atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.claims import find_losing_claimants
from tallyboard.operators.joins import lookup
from tallyboard.operators.screening import OUTCOME, RuleChain
from tallyboard.plans.loading.intake import (
    WAS_LOADED,
    IdempotentAppender,
    quarantine_rejected,
)
from tallyboard.plans.loading.sales import restore_raw_values, validate_lines
from tallyboard.schema import SALES, SALES_FEED
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

COMMITTED = "committed"


def commit_sales_batches(
    spark: SparkSession, location: Location, *, restore: bool = True
) -> DataFrame:
    """Append batches whose lines are all valid and new, and return the outcome of each batch.

    The result is equivalent to processing batches sequentially in id order: a key conflicts with
    an earlier batch only if that batch was committed. All committed batches are appended in one
    atomic write, and rejected batches are quarantined in full. Batches committed by a previous run
    stay committed and are not rewritten. Archived sales count as existing keys. Archived agents
    and products are restored, or treated as unknown if ``restore`` is false.
    """
    is_committed = F.col(OUTCOME) == COMMITTED
    with Store(spark, location).transaction() as store:
        appender = IdempotentAppender(store, SALES)
        lines = appender.marked(validate_lines(store, store.read(SALES_FEED), restore))
        batch_rules = RuleChain(
            materialize(_validate_batches(lines, appender.target.holding(lines)).lines)
        )

        candidate_lines = lookup(lines, batch_rules.passed(), ["batch_id"], "left_semi")
        conflicting_batches = find_losing_claimants(
            candidate_lines, "batch_id", SALES.key
        )
        all_rules = batch_rules.reject_stored(
            "key_committed", conflicting_batches, ["batch_id"]
        )
        batches = materialize(all_rules.accept(COMMITTED))

        validated = lookup(lines.drop(OUTCOME), batches, ["batch_id"])
        quarantine_rejected(store, SALES_FEED, restore_raw_values(validated), COMMITTED)
        appender.append(validated.filter(is_committed))
    rows_written = F.when(is_committed, F.col("line_count")).otherwise(0)
    return batches.select(
        "batch_id", "line_count", OUTCOME, rows_written.alias("rows_written")
    )


def _validate_batches(lines: DataFrame, existing_sales: DataFrame) -> RuleChain:
    """Apply the batch-level rules that do not depend on other batches' outcomes in this run."""
    loaded_keys = lines.filter(WAS_LOADED).select(*SALES.key, WAS_LOADED)
    existing_keys = (
        existing_sales.select(*SALES.key, F.lit(False).alias(WAS_LOADED))
        .union(loaded_keys)
        .groupBy(*SALES.key)
        .agg(F.bool_or(WAS_LOADED).alias("taken_by_feed"))
    )
    batch_stats = (
        lines.groupBy("batch_id", *SALES.key)
        .agg(
            F.count("*").alias("copies"),
            F.count(OUTCOME).alias("faults"),
            F.bool_and(WAS_LOADED).alias(WAS_LOADED),
        )
        .transform(lookup, existing_keys, SALES.key, "left")
        .groupBy("batch_id")
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum("faults").alias("faults"),
            F.max("copies").alias("most_copies"),
            F.bool_and(WAS_LOADED).alias("is_written"),
            F.bool_or(~F.col("taken_by_feed")).alias("has_stored_key"),
            F.bool_or("taken_by_feed").alias("has_committed_key"),
        )
    )
    return (
        RuleChain(batch_stats)
        .settle(COMMITTED, F.col("is_written"))
        .reject("bad_line", F.col("faults") > 0)
        .reject("repeats_key", F.col("most_copies") > 1)
        .reject("key_stored", F.col("has_stored_key"))
        .reject("key_committed", F.col("has_committed_key"))
    )
