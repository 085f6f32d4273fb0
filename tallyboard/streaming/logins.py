"""Streaming jobs that detect failed login bursts and measure login-to-page-view latency."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.times import day_of, millis_between, span
from tallyboard.operators.joins import asof_join, lookup, union_all
from tallyboard.plans.access.accounts import with_account
from tallyboard.plans.access.guessing import BURST_FAILURE_THRESHOLD, burst_window
from tallyboard.plans.access.views import user_events
from tallyboard.schema import (
    AGENTS,
    COUNT,
    ID,
    LOGINS,
    PAGE_VIEWS,
    TEXT,
    TIME,
    Table,
    partition_by_day,
)
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store
from tallyboard.sources.versioned import VersionedTable
from tallyboard.streaming.runner import run_micro_batches

_WINDOW = dict(client_addr=TEXT, window_start=TIME)
WINDOWED_ATTEMPTS = Table(
    "windowed_attempts",
    dict(**_WINDOW, request_id=ID, user_key=TEXT, is_refused="boolean"),
    key=("window_start", "request_id"),
    partition=partition_by_day("window_start"),
)
LOGIN_BURSTS = Table(
    "login_bursts",
    dict(**_WINDOW, refused_count=COUNT, accepted_count=COUNT, name_count=COUNT),
    key=tuple(_WINDOW),
)

# Maximum delay after a login for a page view to count as its landing page view.
LANDING_TIMEOUT = timedelta(minutes=1)

USER_EVENTS = Table(
    "user_events",
    dict(user_key=TEXT, requested_at=TIME, request_id=ID, agent_id=ID),
    key=(),
    partition=partition_by_day("requested_at"),
)
LANDINGS = Table(
    "login_landings",
    dict(
        request_id=ID, requested_at=TIME, agent_id=ID, view_request_id=ID, wait_ms=COUNT
    ),
    key=("request_id",),
    partition=partition_by_day("requested_at"),
)


def stream_failed_login_bursts(
    spark: SparkSession,
    location: Location,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert ``login_bursts`` alerts for addresses with ten or more failed logins in ten minutes.

    Windows slide by five minutes. ``name_count`` distinguishes a brute-force attack on one account
    from password spraying across many.
    """
    store = Store(spark, location)
    requests = store.stream(LOGINS, files_per_batch).filter(F.isnotnull("client_addr"))
    return run_micro_batches(store, LOGIN_BURSTS, requests, add_attempts, every)


def add_attempts(store: Store, requests: DataFrame, batch_id: int) -> None:
    """Log new login attempts by window, then recompute the affected windows from the log."""
    attempts = with_account(requests.distinct(), store.read(AGENTS)).withColumns(
        {"window_start": burst_window()["start"], "is_refused": F.isnull("agent_id")}
    )
    new_attempts = materialize(WINDOWED_ATTEMPTS.conform(attempts))
    log = _append_to_log(store, WINDOWED_ATTEMPTS, new_attempts, batch_id)
    is_refused = F.col("is_refused")
    same_day_attempts = log.read(WINDOWED_ATTEMPTS.partitions_of(new_attempts))
    window_counts = (
        _filter_to_affected_time_range(
            same_day_attempts, new_attempts, "client_addr", "window_start"
        )
        .distinct()
        .groupBy(*_WINDOW)
        .agg(
            F.count_if(is_refused).alias("refused_count"),
            F.count_if(~is_refused).alias("accepted_count"),
            F.count_distinct(F.when(is_refused, F.col("user_key"))).alias("name_count"),
        )
    )
    bursts = window_counts.filter(F.col("refused_count") >= BURST_FAILURE_THRESHOLD)
    store.open(LOGIN_BURSTS).merge(materialize(bursts))


def stream_login_landings(
    spark: SparkSession,
    location: Location,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each successful login's first page view within a minute into ``login_landings``."""
    store = Store(spark, location)
    logins = store.stream(LOGINS, files_per_batch).withColumn("is_view", F.lit(False))
    views = store.stream(PAGE_VIEWS, files_per_batch).withColumn("is_view", F.lit(True))
    requests = union_all([logins, views])
    return run_micro_batches(store, LANDINGS, requests, add_events, every).drop(
        "requested_at"
    )


def add_events(store: Store, requests: DataFrame, batch_id: int) -> None:
    """Log new logins and page views, then recompute landings for the logins they may affect."""
    logins = requests.filter("NOT is_view")
    views = requests.filter("is_view")
    new_events = materialize(user_events(logins, views, store.read(AGENTS)))
    log = _append_to_log(store, USER_EVENTS, new_events, batch_id)
    login_day_filter = _build_day_offset_filter(new_events, -1, 0)
    view_day_filter = _build_day_offset_filter(new_events, -1, 0, 1)
    filter_to_affected = partial(
        _filter_to_affected_time_range,
        new=new_events,
        key="user_key",
        time="requested_at",
        lead=LANDING_TIMEOUT,
    )
    affected_logins = filter_to_affected(
        log.read(login_day_filter).filter(F.isnotnull("agent_id"))
    )
    candidate_views = filter_to_affected(
        log.read(view_day_filter).filter(F.isnull("agent_id")), lag=LANDING_TIMEOUT
    )
    landings = match_logins_to_views(
        affected_logins.distinct(), candidate_views, spread_like=new_events
    )
    store.open(LANDINGS).merge(materialize(landings))


def _build_day_offset_filter(events: DataFrame, *offsets: int) -> Column:
    """Build a partition filter for the dates of ``events`` shifted by each day offset."""
    days = F.array(*(F.date_add(day_of("requested_at"), offset) for offset in offsets))
    return USER_EVENTS.partitions_of(
        events.select(F.explode(days).alias("requested_at"))
    )


def _append_to_log(
    store: Store, table: Table, new: DataFrame, batch_id: int
) -> VersionedTable:
    """Idempotently append a batch and return the log. Rows are not deduplicated across batches."""
    log = store.open(table)
    if not log.includes(batch_id):
        log.append(new, batch_id)
    return log


def _filter_to_affected_time_range(
    rows: DataFrame,
    new: DataFrame,
    key: str,
    time: str,
    lead: timedelta = timedelta(0),
    lag: timedelta = timedelta(0),
) -> DataFrame:
    """Keep rows from ``lead`` before their key's first ``new`` row to ``lag`` after its last."""
    time_ranges = new.groupBy(key).agg(
        (F.min(time) - span(lead)).alias("since"),
        (F.max(time) + span(lag)).alias("until"),
    )
    is_in_range = F.col(time).between(F.col("since"), F.col("until"))
    return lookup(rows, time_ranges, [key], "left_semi", where=is_in_range)


def match_logins_to_views(
    logins: DataFrame, views: DataFrame, spread_like: DataFrame
) -> DataFrame:
    """Join each login to the user's next page view within ``LANDING_TIMEOUT``, if there is one."""
    deduplicated_views = views.groupBy("user_key", "requested_at").agg(
        F.min("request_id").alias("request_id")
    )
    logins_with_views = asof_join(
        logins,
        deduplicated_views,
        ["user_key"],
        "requested_at",
        "view",
        forward=True,
        spread_like=spread_like,
    )
    is_within_timeout = F.col("view.requested_at") <= F.col("requested_at") + span(
        LANDING_TIMEOUT
    )
    return logins_with_views.select(
        "request_id",
        "requested_at",
        "agent_id",
        F.when(is_within_timeout, F.col("view.request_id")).alias("view_request_id"),
        F.when(
            is_within_timeout, millis_between("requested_at", "view.requested_at")
        ).alias("wait_ms"),
    )
