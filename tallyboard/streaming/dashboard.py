"""Incrementally update the dashboard as sales arrive."""

from pyspark.sql import DataFrame, SparkSession

from tallyboard.functions.money import status_color
from tallyboard.operators.joins import union_all
from tallyboard.plans.amounts import subtotal_sums, with_list_price
from tallyboard.plans.dashboard.figures import (
    DASHBOARD,
    compute_period_totals,
    with_comparisons,
)
from tallyboard.schema import (
    AGENTS,
    DATE,
    ID,
    MONEY,
    PRODUCTS,
    SALES,
    TARGETS,
    TEXT,
    TOTAL,
    Partition,
    Table,
)
from tallyboard.sources.store import Location, Store
from tallyboard.streaming.runner import run_micro_batches

_PERIOD = dict(agent_id=ID, from_date=DATE, to_date=DATE, target_amount=MONEY)
LIVE_DASHBOARD = Table(
    "live_dashboard",
    dict(
        **_PERIOD,
        sales=TOTAL,
        sales_prev_year=TOTAL,
        discount_percent="double",
        status=TEXT,
        listed=TOTAL,
    ),
    key=DASHBOARD.key,
    partition=Partition("agent_bucket", "pmod(hash(agent_id), 256)"),
    order=DASHBOARD.key,
)


def stream_dashboard(
    spark: SparkSession,
    location: Location,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each period's metrics and status in ``live_dashboard`` as sales files arrive.

    The table is the only state: each batch's totals are added to it, and only the buckets of the
    batch's agents are rewritten. Agents, products and targets are assumed to be static.
    """
    store = Store(spark, location)
    run_micro_batches(
        store, LIVE_DASHBOARD, store.stream(SALES, files_per_batch), add_sales, every
    )
    if not store.open(LIVE_DASHBOARD).written:
        store.replace(
            LIVE_DASHBOARD, _compute_initial_metrics(store, SALES.empty(spark))
        )
    return store.read(LIVE_DASHBOARD).drop("listed")


def add_sales(store: Store, sales: DataFrame, batch_id: int) -> None:
    """Apply a batch of sales to the dashboard metrics, unless it has already been applied."""
    dashboard_table = store.open(LIVE_DASHBOARD)
    if dashboard_table.includes(batch_id):
        return
    if not dashboard_table.written:
        dashboard_table.replace(
            _compute_initial_metrics(store, sales), batch_id=batch_id
        )
        return
    bucket_filter = LIVE_DASHBOARD.partitions_of(sales)
    existing_totals = dashboard_table.read(bucket_filter)
    targets = existing_totals.selectExpr(
        "agent_id", "from_date AS target_year", "target_amount"
    )
    batch_totals = compute_period_totals(
        targets, with_list_price(sales, store.read(PRODUCTS))
    )
    totals = (
        union_all([existing_totals, batch_totals])
        .groupBy(*_PERIOD)
        .agg(*subtotal_sums())
    )
    dashboard_table.replace(_add_dashboard_metrics(totals), bucket_filter, batch_id)


def _compute_initial_metrics(store: Store, sales: DataFrame) -> DataFrame:
    targets = store.read(TARGETS).join(store.read(AGENTS), "agent_id", "left_semi")
    return _add_dashboard_metrics(
        compute_period_totals(targets, with_list_price(sales, store.read(PRODUCTS)))
    )


def _add_dashboard_metrics(totals: DataFrame) -> DataFrame:
    return with_comparisons(totals).withColumn(
        "status", status_color("sales", "target_amount")
    )
