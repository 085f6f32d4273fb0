"""Ingest new and revised sales targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.columns import any_null
from tallyboard.functions.money import to_cents
from tallyboard.operators.screening import OUTCOME, RuleChain
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.intake import (
    ARCHIVED,
    LOADED,
    USABLE,
    IdempotentAppender,
    preserve_loaded_outcomes,
    quarantine_rejected,
)
from tallyboard.schema import AGENTS, STARTS_ON_NEW_YEAR, TARGET_FEED, TARGETS
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store


def validate_targets(store: Store, restore: bool) -> RuleChain:
    """Apply the target feed's validation rules that don't depend on existing targets."""
    return (
        RuleChain(store.read(TARGET_FEED))
        .reject("missing", any_null(TARGET_FEED.required))
        .reject("out_of_bounds", F.isnull(to_cents("target_amount")))
        .reject("bad_date", ~F.expr(STARTS_ON_NEW_YEAR))
        .reject_unknown(
            "unknown_agent", ArchivableTable(store, AGENTS).known(restore), AGENTS.key
        )
    )


def validate_revisions(store: Store, restore: bool = True) -> RuleChain:
    """Validate the target feed for an upsert, rejecting revisions to archived targets."""
    archived_keys = ArchivableTable(store, TARGETS).archived_keys(
        store.read(TARGET_FEED)
    )
    return validate_targets(store, restore).reject_stored(
        ARCHIVED, archived_keys, TARGETS.key
    )


def load_targets(
    spark: SparkSession,
    location: Location,
    *,
    strict: bool = False,
    restore: bool = True
) -> DataFrame:
    """Append the feed's first valid target for each key. Existing targets are never updated.

    Archived targets count as existing. An archived agent is restored by a new target; without
    ``restore`` it is treated as unknown. The load is idempotent: rerunning a feed adds no rows and
    gives the same outcomes and quarantine.
    """
    with Store(spark, location).transaction() as store:
        appender = IdempotentAppender(store, TARGETS)
        validated = (
            validate_targets(store, restore)
            .reject_repeats("duplicate", TARGETS.key)
            .reject_stored("duplicate", appender.target.rows(), TARGETS.key)
            .accept(LOADED)
        )
        lines = materialize(preserve_loaded_outcomes(appender.marked(validated)))
        appender.append(quarantine_rejected(store, TARGET_FEED, lines, LOADED, strict))
    stored_amount = F.when(F.col(OUTCOME) == LOADED, to_cents("target_amount"))
    return lines.select(
        "line_id", OUTCOME, *TARGETS.key, stored_amount.alias("target_amount")
    )


def get_latest_revisions(valid_lines: DataFrame) -> DataFrame:
    """Return the ``new_amount`` from the latest valid line for each agent and year."""
    new_amount = F.max_by(to_cents("target_amount"), "line_id")
    return valid_lines.groupBy(*TARGETS.key).agg(new_amount.alias("new_amount"))


def upsert_revisions(targets: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the targets with revisions upserted, adding ``old_amount`` and ``merge_result``."""
    merge_result = (
        F.when(F.isnull("old_amount"), "inserted")
        .when(F.col("new_amount") != F.col("old_amount"), "updated")
        .otherwise("unchanged")
    )
    return (
        targets.withColumnRenamed("target_amount", "old_amount")
        .join(revisions, list(TARGETS.key), "full")
        .select(
            *TARGETS.key,
            F.coalesce("new_amount", "old_amount").alias("target_amount"),
            "old_amount",
            merge_result.alias("merge_result"),
        )
    )


def merge_targets(
    spark: SparkSession, location: Location, *, restore: bool = True
) -> DataFrame:
    """Upsert the feed's latest valid line per key into the targets and return all live targets.

    Revisions to archived targets are quarantined. An archived agent is restored by a new target;
    without ``restore`` it is treated as unknown.
    """
    with Store(spark, location).transaction() as store:
        lines = validate_revisions(store, restore).accept(USABLE)
        revisions = get_latest_revisions(
            quarantine_rejected(store, TARGET_FEED, lines, USABLE)
        )
        merged = materialize(upsert_revisions(store.read_or_empty(TARGETS), revisions))
        ArchivableTable(store, TARGETS).merge(
            merged.filter(F.col("merge_result") != "unchanged")
        )
    return merged
