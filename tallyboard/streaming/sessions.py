"""Streaming sessionization of page views."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.defaults import IDLE_MINUTES
from tallyboard.functions.text import normalize_text
from tallyboard.functions.times import day_of, floor_minutes, timestamp_literal, span
from tallyboard.operators.joins import lookup, union_all
from tallyboard.schema import COUNT, PAGE_VIEWS, TEXT, TIME, Table, partition_by_day
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store
from tallyboard.sources.versioned import VersionedTable
from tallyboard.streaming.runner import (
    define_delivery_log,
    first_deliveries,
    run_micro_batches,
)

_SESSION = dict(user_key=TEXT, session_start=TIME, last_view_at=TIME)
SESSIONS = Table(
    "dashboard_sessions",
    dict(**_SESSION, view_count=COUNT, address_count=COUNT),
    key=("user_key", "session_start"),
    partition=partition_by_day("last_view_at"),
)
# One row per session and client address. A session's rows are always replaced together, by its key.
SESSION_ADDRESSES = Table(
    "session_addresses",
    dict(**_SESSION, client_addr=TEXT, view_count=COUNT),
    key=SESSIONS.key,
    partition=SESSIONS.partition,
)
PROCESSED_VIEWS = define_delivery_log("counted_views", PAGE_VIEWS, "requested_at")


def stream_dashboard_sessions(
    spark: SparkSession,
    location: Location,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize page views by user into ``dashboard_sessions``, with a one-hour idle timeout.

    Open sessions are included, and a late-arriving view may merge two sessions into one.
    """
    store = Store(spark, location)
    views = store.stream(PAGE_VIEWS, files_per_batch).filter(F.isnotnull("user_name"))
    return run_micro_batches(store, SESSIONS, views, add_views, every)


def add_views(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Merge new views into the affected sessions, rewriting only those sessions' day partitions.

    The address table is written last, so a replay computes the same sessions as the first attempt.
    """
    address_table = store.open(SESSION_ADDRESSES)
    with first_deliveries(store, PROCESSED_VIEWS, batch) as views:
        if not address_table.includes(batch_id):
            visits = materialize(_visits(views))
            affected = materialize(_find_affected_sessions(visits, address_table))
            merged = materialize(merge_sessions(union_all([affected, visits])))
            summaries = merged.groupBy(*_SESSION).agg(
                F.sum("view_count").alias("view_count"),
                F.count("client_addr").alias("address_count"),
            )
            superseded = union_all([affected, merged]).select(*_SESSION).distinct()
            store.open(SESSIONS).merge(summaries, superseded)
            address_table.merge(merged, superseded, batch_id)


def _visits(views: DataFrame) -> DataFrame:
    """Aggregate views into partial sessions by user, client address and clock hour."""
    time_bucket = floor_minutes("requested_at", IDLE_MINUTES)
    return (
        views.groupBy(
            normalize_text("user_name").alias("user_key"), "client_addr", time_bucket
        )
        .agg(
            F.min("requested_at").alias("session_start"),
            F.max("requested_at").alias("last_view_at"),
            F.count("*").alias("view_count"),
        )
        .select(*SESSION_ADDRESSES.columns)
    )


def _find_affected_sessions(
    visits: DataFrame, address_table: VersionedTable
) -> DataFrame:
    """Return stored sessions within an hour of any per-day time range of the user's new visits."""
    bounds = (
        (F.min("session_start") - _idle_timeout()).alias("since"),
        (F.max("last_view_at") + _idle_timeout()).alias("until"),
    )
    since, until = visits.agg(*bounds).first()
    if since is None:
        return visits
    pruned = address_table.read(
        F.col(SESSIONS.partition.name) >= day_of(timestamp_literal(since))
    )
    candidates = pruned.filter(F.col("session_start") <= timestamp_literal(until))
    daily_ranges = visits.groupBy("user_key", day_of("session_start").alias("day")).agg(
        *bounds
    )
    overlaps = F.expr("session_start <= until AND last_view_at >= since")
    return lookup(candidates, daily_ranges, ["user_key"], "left_semi", where=overlaps)


def merge_sessions(fragments: DataFrame) -> DataFrame:
    """Merge session fragments less than an hour apart, returning one row per session and address.

    Fragments that start in the same clock hour always share a session. They are pre-aggregated, so
    each user's window partition has at most one row per hour, regardless of view volume.
    """
    fragments = fragments.withColumn(
        "slot", floor_minutes("session_start", IDLE_MINUTES)
    )
    user_window = Window.partitionBy("user_key").orderBy("slot")
    previous_end = F.max("last").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = F.isnull("seen_until") | (
        F.col("first") >= F.col("seen_until") + _idle_timeout()
    )
    session_bounds = (
        fragments.groupBy("user_key", "slot")
        .agg(F.min("session_start").alias("first"), F.max("last_view_at").alias("last"))
        .withColumn("seen_until", previous_end)
        .withColumn(
            "session_start", F.max(F.when(is_start, F.col("first"))).over(user_window)
        )
        .withColumn(
            "last_view_at", F.max("last").over(Window.partitionBy(*SESSIONS.key))
        )
    )
    return (
        lookup(
            fragments.drop("session_start", "last_view_at"),
            session_bounds,
            ["user_key", "slot"],
        )
        .groupBy(*_SESSION, "client_addr")
        .agg(F.sum("view_count").alias("view_count"))
    )


def _idle_timeout() -> Column:
    return span(timedelta(minutes=IDLE_MINUTES))
