"""Nightly job that applies all five feeds in a single transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import zero_if_null
from tallyboard.operators.joins import union_all
from tallyboard.plans.dashboard.figures import DASHBOARD, compute_period_metrics
from tallyboard.plans.database import SalesDatabase
from tallyboard.plans.loading.agents import onboard_agents
from tallyboard.plans.loading.corrections import merge_corrections
from tallyboard.plans.loading.intake import quarantine_of
from tallyboard.plans.loading.products import upsert_products
from tallyboard.plans.loading.sales import load_sales
from tallyboard.plans.loading.targets import merge_targets
from tallyboard.schema import COUNT, FEEDS, TEXT, Table
from tallyboard.sources.store import Location, Store

FEED_RUNS = Table(
    "feed_runs",
    dict(
        run_no="int", feed=TEXT, lines_read=COUNT, checksum=COUNT, lines_rejected=COUNT
    ),
    key=("run_no", "feed"),
)
_COLUMNS = DASHBOARD.columns | dict(sale_count=COUNT)
_REPORT_COLUMNS = """agent_id user_name from_date to_date target_amount
    sale_count sales sales_prev_year discount_percent""".split()


def apply_all_feeds(spark: SparkSession, location: Location) -> DataFrame:
    """Apply the roster, catalogue, targets, sales and corrections, and return the new dashboard.

    Each load sees the previous loads' writes, so sales can reference new agents and corrections can
    update sales from the same run. Rejected lines are quarantined and never fail the run. Changes
    become visible only on commit. The ``feed_runs`` table records the lines read and rejected per
    run. Loading is skipped if no feed has changed since the last run.
    """
    store = Store(spark, location)
    summaries = {
        tuple(row)
        for row in union_all(_summarize_feed(store, feed) for feed in FEEDS).collect()
    }
    latest_runs = (
        store.open(FEED_RUNS)
        .read()
        .orderBy(F.desc("run_no"))
        .limit(len(FEEDS))
        .collect()
    )
    if summaries != {(run.feed, run.lines_read, run.checksum) for run in latest_runs}:
        with store.transaction() as txn:
            for load in (onboard_agents, upsert_products, merge_targets, load_sales):
                load(spark, txn.folders)
            merge_corrections(txn)
            rejected_counts = dict(
                union_all(_count_rejections(txn, feed) for feed in FEEDS).collect()
            )
            run_no = max((run.run_no for run in latest_runs), default=0) + 1
            records = [
                (run_no, *summary, rejected_counts[summary[0]])
                for summary in sorted(summaries)
            ]
            txn.open(FEED_RUNS).append(FEED_RUNS.of(spark, records))
    metrics = compute_period_metrics(SalesDatabase.read(spark, store.folders))
    return metrics.select(
        *(F.col(name).cast(_COLUMNS[name]) for name in _REPORT_COLUMNS)
    )


def _summarize_feed(store: Store, feed: Table) -> DataFrame:
    """Return a feed's name, line count and checksum, ignoring row order and duplicates."""
    lines = store.read(feed).select(
        *feed.key, F.xxhash64(F.struct("*").cast(TEXT)).alias("hash")
    )
    totals = lines.distinct().agg(
        F.lit(feed.name), F.count("*"), zero_if_null(F.bit_xor("hash"))
    )
    return totals.toDF("feed", "lines_read", "checksum")


def _count_rejections(store: Store, feed: Table) -> DataFrame:
    rejected = store.read(quarantine_of(feed)).join(
        store.read(feed), list(feed.key), "left_semi"
    )
    return rejected.agg(
        F.lit(feed.name).alias("feed"), F.count("*").alias("lines_rejected")
    )
