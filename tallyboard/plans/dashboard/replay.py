"""Point-in-time dashboard metrics for logged page views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import as_total, status_color, weighted_discount
from tallyboard.functions.text import normalize_text
from tallyboard.functions.times import day_of, start_of_day
from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.ordered import (
    get_last_per_key,
    with_running_aggregates,
    running_sum,
)
from tallyboard.plans.access.accounts import agents_by_name
from tallyboard.plans.amounts import amount_sums
from tallyboard.plans.dashboard.periods import build_periods, is_shown_at, within_period
from tallyboard.plans.database import SalesDatabase
from tallyboard.schema import PAGE_VIEWS
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

_PERIOD_KEY = ["agent_id", "from_date"]


def figures_as_viewed(spark: SparkSession, location: Location) -> DataFrame:
    """Return sales, discount and status as of each page view that matches a period.

    Unlike ``answer_dashboard_requests``, which returns the period's final metrics, this excludes
    sales made after the view, so it reflects what the agent saw at the time.
    """
    database = SalesDatabase.read(spark, location)
    periods_df = build_periods(database.targets)
    views_df = materialize(
        _assign_views_to_periods(
            Store(spark, location).read(PAGE_VIEWS), database, periods_df
        )
    )
    deltas_df = materialize(_compute_sales_deltas(database, periods_df, views_df))
    # Sales have a null request_id, so they sort before a view with the same timestamp.
    timeline_df = with_running_aggregates(
        union_all([views_df, deltas_df]),
        _PERIOD_KEY,
        ["time", "request_id"],
        {"sold_then": running_sum("sales"), "listed_then": running_sum("listed")},
    )
    return timeline_df.filter(F.isnotnull("request_id")).select(
        "request_id",
        *_PERIOD_KEY,
        "target_amount",
        as_total("sold_then").alias("sales"),
        weighted_discount("listed_then", "sold_then").alias("discount_percent"),
        status_color("sold_then", "target_amount").alias("status"),
    )


def _assign_views_to_periods(
    log_df: DataFrame, database: SalesDatabase, periods_df: DataFrame
) -> DataFrame:
    """Join each page view to its agent and the latest period that matches its ``time``."""
    views_df = log_df.select(
        "request_id",
        F.col("requested_at").alias("time"),
        normalize_text("user_name").alias("user_key"),
    ).distinct()
    agent_views_df = lookup(views_df, agents_by_name(database.agents), ["user_key"])
    matched_df = lookup(
        agent_views_df, periods_df, ["agent_id"], where=is_shown_at("time")
    )
    return get_last_per_key(
        matched_df.drop("user_key", "to_date"), ["request_id"], ["from_date"]
    )


def _compute_sales_deltas(
    database: SalesDatabase, periods_df: DataFrame, views_df: DataFrame
) -> DataFrame:
    """Aggregate sales by period and ``time``. Daily granularity suffices before the first view."""
    first_view_ts, last_view_ts = (
        views_df.agg(agg_fn("time")).scalar() for agg_fn in (F.min, F.max)
    )
    sale_ts = F.col("sale_ts")
    time_bucket = F.when(
        sale_ts < first_view_ts, start_of_day(day_of(sale_ts))
    ).otherwise(sale_ts)
    deltas_df = (
        database.product_sales()
        .filter(sale_ts <= last_view_ts)
        .withColumn("time", time_bucket)
        .groupBy("agent_id", "time")
        .agg(*amount_sums())
    )
    viewed_periods_df = periods_df.join(
        views_df.select(*_PERIOD_KEY).distinct(), _PERIOD_KEY, "left_semi"
    )
    period_deltas_df = lookup(
        deltas_df, viewed_periods_df, ["agent_id"], where=within_period("time")
    )
    return period_deltas_df.select(*_PERIOD_KEY, "time", "sales", "listed")
