"""Detect page views without an active login session."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import IDLE_MINUTES
from tallyboard.functions.text import normalize_text
from tallyboard.functions.times import span
from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.ordered import (
    preceding_max,
    running_max,
    with_running_aggregates,
)
from tallyboard.plans.access.accounts import agents_by_name, with_account
from tallyboard.schema import AGENTS, LOGINS, PAGE_VIEWS
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store


def user_events(
    logins: DataFrame, page_views: DataFrame, agents: DataFrame
) -> DataFrame:
    """Union successful logins with page views that have a username. Only logins have an ``agent_id``."""
    successful_logins = with_account(logins.distinct(), agents).filter(
        F.isnotnull("agent_id")
    )
    keyed_views = page_views.select(
        normalize_text("user_name").alias("user_key"), "requested_at", "request_id"
    )
    return union_all(
        [
            keyed_views.dropna().distinct(),
            successful_logins.select(*keyed_views.columns, "agent_id"),
        ]
    )


def views_without_sign_in(
    spark: SparkSession, location: Location, *, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Find page views without an active session, which may indicate session forgery or replay.

    A session expires once its user has been idle for ``idle_minutes``. The ``finding`` is
    ``unknown_user`` for a username with no account, otherwise ``never_signed_in`` or ``expired``.
    """
    store = Store(spark, location)
    agents = store.read(AGENTS)
    events = materialize(
        user_events(store.read(LOGINS), store.read(PAGE_VIEWS), agents)
    )
    event_time = F.col("requested_at")
    is_view = F.isnull("agent_id")
    is_after_timeout = event_time >= F.col("previous_at") + span(
        timedelta(minutes=idle_minutes)
    )
    timeline = with_running_aggregates(
        events.withColumn("is_view", is_view),
        ["user_key"],
        ["requested_at", "is_view", "request_id"],
        {
            "previous_at": preceding_max(event_time),
            "signed_in_at": running_max(F.when(~is_view, event_time)),
        },
        {"resumed_at": running_max(F.when(is_after_timeout, event_time))},
    )
    unauthenticated_views = timeline.filter(
        F.isnull("signed_in_at") | (F.col("signed_in_at") < F.col("resumed_at"))
    ).select("request_id", "requested_at", "user_key", "signed_in_at")
    finding = (
        F.when(F.isnull("agent_id"), "unknown_user")
        .when(F.isnull("signed_in_at"), "never_signed_in")
        .otherwise("expired")
    )
    views_with_agent = lookup(
        unauthenticated_views, agents_by_name(agents), ["user_key"], "left"
    )
    return views_with_agent.withColumn("finding", finding)
