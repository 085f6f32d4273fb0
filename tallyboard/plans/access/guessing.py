"""Detect possible brute-force attacks: successful logins that follow repeated failures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.money import zero_if_null
from tallyboard.functions.times import floor_minutes, span
from tallyboard.operators.joins import union_all
from tallyboard.operators.ordered import (
    running_min,
    with_running_aggregates,
    running_sum,
)
from tallyboard.plans.access.accounts import with_account
from tallyboard.schema import AGENTS, LOGINS
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

# This many failed logins from one address within a ``burst_window`` count as a brute-force attack.
BURST_FAILURE_THRESHOLD = 10


def burst_window() -> Column:
    """Return a ten-minute sliding window over the request time, with a five-minute slide."""
    return F.window("requested_at", "10 minutes", "5 minutes")


def logins_after_failures(
    spark: SparkSession, location: Location, *, minutes: int = 10, min_failures: int = 5
) -> DataFrame:
    """Find successful logins whose username had many recent failures, suggesting a guessed credential.

    Avoids joining logins to failures, which would be quadratic for a username under attack.
    Each failure counts from just after its timestamp until ``minutes`` later. A sweep over each
    username's events in reverse chronological order increments a counter at the end of each such
    interval and decrements it at the start. Each login takes the counter's running value.
    """
    store = Store(spark, location)
    attempts = materialize(
        with_account(store.read(LOGINS).distinct(), store.read(AGENTS))
        .filter(F.isnotnull("user_key"))
        .select("user_key", "requested_at", "request_id", "client_addr", "agent_id")
    )
    failed_logins = attempts.filter(F.isnull("agent_id"))
    successful_logins = attempts.filter(F.isnotnull("agent_id")).drop("client_addr")
    timeline = union_all(
        [
            successful_logins,
            _failure_count_deltas(failed_logins, minutes),
            _address_count_deltas(failed_logins, minutes),
        ]
    )
    # Delta rows have a null request_id, so they sort before logins with the same timestamp.
    running_counts = with_running_aggregates(
        timeline,
        ["user_key"],
        ["-requested_at", "request_id"],
        {
            "failure_count": running_sum("failure_step"),
            "address_count": running_sum("address_step"),
            "first_failure_at": running_min(
                F.when(F.col("failure_step") > 0, F.col("failed_at"))
            ),
        },
        spread_like=attempts,
    )
    is_suspicious = F.isnotnull("request_id") & (
        F.col("failure_count") >= max(min_failures, 1)
    )
    return running_counts.filter(is_suspicious).select(
        "request_id",
        "requested_at",
        "agent_id",
        "failure_count",
        zero_if_null("address_count").alias("address_count"),
        "first_failure_at",
    )


def _interval_deltas(
    delta_col: str, start: Column, end: Column, weight: Column
) -> Column:
    """Emit two rows per interval, with ``delta_col`` set to ``weight`` at the end and ``-weight`` at the start."""
    return F.inline(
        F.array(
            F.struct(end.alias("requested_at"), weight.alias(delta_col)),
            F.struct(start.alias("requested_at"), (-weight).alias(delta_col)),
        )
    )


def _failure_count_deltas(failed_logins: DataFrame, minutes: int) -> DataFrame:
    failed_at = F.col("failed_at")
    expires_at = failed_at + span(timedelta(minutes=minutes))
    failure_counts = failed_logins.groupBy(
        "user_key", F.col("requested_at").alias("failed_at")
    ).count()
    deltas = _interval_deltas("failure_step", failed_at, expires_at, F.col("count"))
    return failure_counts.select("user_key", "failed_at", deltas)


def _address_count_deltas(failed_logins: DataFrame, minutes: int) -> DataFrame:
    """Build deltas from non-overlapping intervals per username and address, so each address counts once.

    Failures in the same time bucket are merged into one interval, so the window function below
    processes at most one row per bucket.
    """
    buckets = (
        failed_logins.filter(F.isnotnull("client_addr"))
        .groupBy("user_key", "client_addr", floor_minutes("requested_at", minutes))
        .agg(
            F.min("requested_at").alias("opens"),
            (F.max("requested_at") + span(timedelta(minutes=minutes))).alias("closes"),
        )
    )
    address_window = Window.partitionBy("user_key", "client_addr").orderBy("opens")
    intervals = buckets.withColumn(
        "opens", F.greatest("opens", F.lag("closes").over(address_window))
    )
    deltas = _interval_deltas("address_step", F.col("opens"), F.col("closes"), F.lit(1))
    return intervals.select("user_key", deltas)
