"""Ingest the point-of-sale feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.columns import any_null
from tallyboard.functions.conversion import (
    parse_amount,
    parse_timestamp,
    to_storage_timestamp,
)
from tallyboard.operators.constraints import find_orphan_keys
from tallyboard.operators.key_filter import KeyFilter
from tallyboard.operators.screening import OUTCOME, RuleChain
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.intake import (
    LOADED,
    IdempotentAppender,
    preserve_loaded_outcomes,
    quarantine_rejected,
)
from tallyboard.schema import AGENTS, PRODUCTS, SALES, SALES_FEED
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store
from tallyboard.sources.versioned import VersionedTable

# Maps each column that arrives as a string to the column that holds its raw value after parsing.
RAW_COLUMNS = {name: f"raw_{name}" for name in ("sale_ts", "quantity", "unit_price")}


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse the feed's string columns, keeping the original values in the ``RAW_COLUMNS``.

    A blank timestamp defaults to ``received_at`` rather than the current time, so reloading a line
    produces the same key. Also works on streaming DataFrames.
    """
    is_ts_blank = F.trim("raw_sale_ts").eqNullSafe("")
    sale_ts = F.when(is_ts_blank, F.col("received_at")).otherwise(
        parse_timestamp("raw_sale_ts")
    )
    parsed = feed.withColumnsRenamed(RAW_COLUMNS).withColumns(
        {
            "sale_ts": sale_ts,
            "defaulted": is_ts_blank,
            "quantity": parse_amount("raw_quantity"),
            "unit_price": parse_amount("raw_unit_price"),
        }
    )
    return parsed.withColumn("sale_ts", to_storage_timestamp(F.col("sale_ts")))


def restore_raw_values(lines: DataFrame) -> DataFrame:
    """Replace the parsed columns with their original string values."""
    return lines.drop(*RAW_COLUMNS).withColumnsRenamed(
        {raw: name for name, raw in RAW_COLUMNS.items()}
    )


def validate_lines(store: Store, feed: DataFrame, restore: bool = True) -> DataFrame:
    """Deduplicate, parse and validate a feed. Lines passing row-level checks get a null outcome."""
    rules = (
        RuleChain(parse_lines(feed.distinct()))
        .reject(
            "missing",
            any_null(RAW_COLUMNS.get(name, name) for name in SALES_FEED.required),
        )
        .reject("unreadable", any_null(RAW_COLUMNS))
    )
    # Unknown ids are usually few. Materializing lets Spark see their size and skip the shuffle.
    for outcome, parent in (("unknown_agent", AGENTS), ("unknown_product", PRODUCTS)):
        orphan_keys = find_orphan_keys(
            feed, ArchivableTable(store, parent).known(restore), *parent.key
        )
        unknown_ids = materialize(
            orphan_keys.select(F.col("missing_id").alias(*parent.key))
        )
        rules = rules.reject_stored(outcome, unknown_ids, parent.key)
    return materialize(rules.lines)


def resolve_duplicate_keys(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Mark the first valid line for each new key as loaded, and other valid lines as duplicates."""
    return materialize(
        RuleChain(validated)
        .reject_repeats("duplicate", SALES.key)
        .reject_stored("duplicate", existing, SALES.key)
        .accept(LOADED)
    )


def find_existing_sales(sales: VersionedTable, lines: DataFrame) -> DataFrame:
    """Return the sales whose key matches an incoming line, reading only those lines' partitions."""
    return KeyFilter(lines, SALES.key).matching(sales.read(SALES.partitions_of(lines)))


def conform_sales_feed(spark: SparkSession, location: Location) -> DataFrame:
    """Parse each sales feed line into typed columns and list the columns that fail to parse."""
    bad_columns = (
        F.when(F.isnotnull(raw) & F.isnull(name), name)
        for name, raw in RAW_COLUMNS.items()
    )
    return parse_lines(Store(spark, location).read(SALES_FEED).distinct()).select(
        "line_id",
        "sale_ts",
        "defaulted",
        "quantity",
        "unit_price",
        F.concat_ws(",", *bad_columns).alias("bad_columns"),
    )


def load_sales(
    spark: SparkSession,
    location: Location,
    *,
    strict: bool = False,
    restore: bool = True,
) -> DataFrame:
    """Append the valid feed lines to the sales table and return every line's outcome.

    A sale that is already stored, archived or on an earlier line is a duplicate. An archived agent
    or product is restored by its first new sale; without ``restore`` it is treated as unknown. The
    load is idempotent: rerunning a feed adds no rows and gives the same outcomes and quarantine.
    """
    with Store(spark, location).transaction() as store:
        appender = IdempotentAppender(store, SALES)
        validated = validate_lines(store, store.read(SALES_FEED), restore)
        lines = preserve_loaded_outcomes(
            resolve_duplicate_keys(
                appender.marked(validated), appender.target.holding(validated)
            )
        )
        quarantine_rejected(
            store, SALES_FEED, restore_raw_values(lines), LOADED, strict
        )
        appender.append(lines.filter(F.col(OUTCOME) == LOADED))
    return lines.select("line_id", OUTCOME, *SALES.columns)
