"""Streaming ingestion and hourly aggregation of point-of-sale (POS) lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import net_amount, zero_if_null
from tallyboard.functions.times import floor_minutes, span
from tallyboard.operators.joins import union_all
from tallyboard.operators.key_filter import KeyFilter
from tallyboard.operators.screening import OUTCOME
from tallyboard.plans.ledger import IS_ARCHIVED, ArchivableTable
from tallyboard.plans.loading.intake import LOADED, quarantine_rejected
from tallyboard.plans.loading.sales import (
    RAW_COLUMNS,
    find_existing_sales,
    restore_raw_values,
    validate_lines,
    resolve_duplicate_keys,
    parse_lines,
)
from tallyboard.schema import (
    COUNT,
    SALES,
    SALES_FEED,
    TEXT,
    TIME,
    TOTAL,
    Table,
    partition_by_day,
)
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store
from tallyboard.streaming.runner import (
    define_delivery_log,
    first_deliveries,
    run_micro_batches,
)

STREAMED_LINES = Table(
    "streamed_lines",
    {
        **SALES_FEED.columns,
        **SALES.columns,
        **dict.fromkeys(RAW_COLUMNS.values(), TEXT),
        "arrived_in": "bigint",
    },
    key=SALES.key,
    partition=SALES.partition,
)
HOURLY_SALES = Table(
    "hourly_sales",
    dict(
        hour_start=TIME,
        line_count=COUNT,
        sales=TOTAL,
        late_count=COUNT,
        late_sales=TOTAL,
    ),
    key=("hour_start",),
    partition=partition_by_day("hour_start"),
)
PROCESSED_LINES = define_delivery_log("counted_lines", SALES_FEED, "received_at")

LATENESS_THRESHOLD = timedelta(hours=24)


def stream_load_sales(
    spark: SparkSession,
    location: Location,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest POS lines and return the new sales. Streaming equivalent of ``load_sales``.

    The ``streamed_lines`` table tracks the source line of each new sale. If a line with a smaller
    id arrives later for the same sale, it supersedes the existing line, which is quarantined.
    """
    store = Store(spark, location)
    feed = store.stream(SALES_FEED, files_per_batch)
    source_lines = run_micro_batches(store, STREAMED_LINES, feed, load_lines, every)
    sales = store.open(SALES).read(SALES.partitions_of(source_lines))
    candidates = KeyFilter(source_lines, SALES.key).candidates(sales)
    return candidates.join(source_lines.select(*SALES.key, "line_id"), list(SALES.key))


def load_lines(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Validate a batch, deduplicate it against previously loaded lines, and upsert the result.

    Sales and their source lines are written in one transaction, so a replay never mistakes a
    streamed sale for a pre-existing one. Archived sales cannot be superseded.
    """
    key = list(SALES.key)
    with store.transaction() as txn:
        sales_table = ArchivableTable(txn, SALES)
        lines_table = txn.open(STREAMED_LINES)
        incoming = validate_lines(txn, batch).withColumn("arrived_in", F.lit(batch_id))
        existing_lines = materialize(find_existing_sales(lines_table, incoming))
        existing_sales = materialize(sales_table.holding(incoming))
        unarchived = existing_lines.join(
            existing_sales.filter(IS_ARCHIVED), key, "left_anti"
        )
        candidates = union_all(
            [unarchived, incoming.join(existing_lines, "line_id", "left_anti")]
        )
        lines = resolve_duplicate_keys(
            candidates, existing_sales.join(unarchived, key, "left_anti")
        )
        quarantine_rejected(txn, SALES_FEED, restore_raw_values(lines), LOADED)

        new_lines = lines.filter(
            (F.col(OUTCOME) == LOADED) & (F.col("arrived_in") == batch_id)
        )
        superseded = unarchived.join(new_lines, key, "left_semi")
        lines_table.merge(new_lines, superseded=superseded)
        sales_table.merge(new_lines, superseded=superseded)


def stream_hourly_sales(
    spark: SparkSession,
    location: Location,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate total and late-arriving POS sales by hour of sale into ``hourly_sales``."""
    store = Store(spark, location)
    feed = store.stream(SALES_FEED, files_per_batch)
    lines = parse_lines(feed).select("line_id", "received_at", *RAW_COLUMNS)
    return run_micro_batches(store, HOURLY_SALES, lines, add_to_hours, every)


def add_to_hours(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Add a batch's new lines to the hourly totals, rewriting only the affected day partitions."""
    hourly_table = store.open(HOURLY_SALES)
    with first_deliveries(store, PROCESSED_LINES, batch) as lines:
        if not hourly_table.includes(batch_id):
            delta = materialize(
                _aggregate_hourly_sales(lines.dropna(subset=list(RAW_COLUMNS)))
            )
            partitions = HOURLY_SALES.partitions_of(delta)
            sums = (F.sum(name).alias(name) for name in delta.columns[1:])
            totals = (
                union_all([hourly_table.read(partitions), delta])
                .groupBy("hour_start")
                .agg(*sums)
            )
            hourly_table.replace(totals, partitions, batch_id)


def _aggregate_hourly_sales(lines: DataFrame) -> DataFrame:
    is_late = F.col("received_at") > F.col("sale_ts") + span(LATENESS_THRESHOLD)
    return lines.groupBy(floor_minutes("sale_ts", 60).alias("hour_start")).agg(
        F.count("*").alias("line_count"),
        F.sum(net_amount()).alias("sales"),
        F.count_if(is_late).alias("late_count"),
        zero_if_null(F.sum(F.when(is_late, net_amount()))).alias("late_sales"),
    )
