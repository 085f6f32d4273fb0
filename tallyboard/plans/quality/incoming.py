"""Pre-load data quality reports for the feeds, one per constraint type.

A load stops at the first error in each record. These reports list every violation and are
read-only. Archived rows are treated as stored rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.conversion import count_integer_digits
from tallyboard.functions.money import zero_if_null
from tallyboard.functions.text import normalize_text, trimmed_length
from tallyboard.functions.times import start_of_day
from tallyboard.operators.constraints import (
    find_orphan_keys,
    find_missing_values,
    find_oversized_values,
)
from tallyboard.operators.joins import union_all
from tallyboard.plans.identities import get_used_names
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.agents import with_user_names
from tallyboard.plans.loading.sales import parse_lines
from tallyboard.schema import (
    AGENTS,
    CORRECTIONS,
    PRODUCT_FEED,
    PRODUCTS,
    ROSTER,
    SALES,
    SALES_FEED,
    STARTS_ON_NEW_YEAR,
    TARGET_FEED,
    TARGETS,
    Table,
)
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

# Maps each feed to the columns that are stored with the money type.
FEED_AMOUNTS = {
    ROSTER: (),
    PRODUCT_FEED: ("list_price",),
    TARGET_FEED: ("target_amount",),
    SALES_FEED: ("quantity", "unit_price"),
}
MONEY_DIGITS = 10


def _with_table_name(table: Table, violations_df: DataFrame) -> DataFrame:
    return violations_df.select(F.lit(table.name).alias("table_name"), "*")


def check_not_null(spark: SparkSession, location: Location) -> DataFrame:
    """Report nulls in the required columns of incoming records."""
    store = Store(spark, location)
    return union_all(
        _with_table_name(
            feed, find_missing_values(store.read(feed), feed.key, feed.required)
        )
        for feed in FEED_AMOUNTS
    ).distinct()


def check_bounds(spark: SparkSession, location: Location) -> DataFrame:
    """Report incoming strings that are too long and amounts with too many integer digits."""
    store = Store(spark, location)
    violation_dfs = []
    for feed, amount_cols in FEED_AMOUNTS.items():
        size_checks = {
            name: (trimmed_length(name), max_length)
            for name, max_length in feed.widths.items()
        }
        for name in amount_cols:
            size_checks[name] = (
                count_integer_digits(F.col(name).cast("string")),
                MONEY_DIGITS,
            )
        violation_dfs.append(
            _with_table_name(
                feed, find_oversized_values(store.read(feed), feed.key, size_checks)
            )
        )
    return union_all(violation_dfs).distinct()


def check_target_dates(spark: SparkSession, location: Location) -> DataFrame:
    """Report incoming targets that do not start on 1 January."""
    feed_df = Store(spark, location).read(TARGET_FEED)
    return feed_df.filter(~F.expr(STARTS_ON_NEW_YEAR)).select(
        "line_id",
        *TARGETS.key,
        F.month("target_year").alias("month_no"),
        F.day("target_year").alias("day_no"),
    )


def check_foreign_key(spark: SparkSession, location: Location) -> DataFrame:
    """Report agent and product IDs in stored or incoming rows that have no parent row."""
    store = Store(spark, location)
    parent_dfs = {
        parent: ArchivableTable(store, parent).known() for parent in (AGENTS, PRODUCTS)
    }
    child_dfs = {
        table: ArchivableTable(store, table).rows() for table in (TARGETS, SALES)
    }
    child_dfs[TARGET_FEED] = store.read(TARGET_FEED)
    for feed in (SALES_FEED, CORRECTIONS):
        child_dfs[feed] = (
            store.read(feed).select(*feed.key, "agent_id", "product_id").distinct()
        )
    violation_dfs = []
    for table, child_df in child_dfs.items():
        for parent in table.parents:
            (foreign_key,) = parent.key
            orphans_df = find_orphan_keys(child_df, parent_dfs[parent], foreign_key)
            labelled_df = orphans_df.select(
                F.lit(foreign_key).alias("column_name"), "*"
            )
            violation_dfs.append(_with_table_name(table, labelled_df))
    return union_all(violation_dfs)


def check_primary_key(spark: SparkSession, location: Location) -> DataFrame:
    """Report primary keys that would be duplicated by appending the incoming targets and sales."""
    store = Store(spark, location)
    sales_feed_df = store.read(SALES_FEED).distinct()
    sale_keys_df = materialize(_count_incoming_keys(parse_lines(sales_feed_df), SALES))
    sale_collisions_df = _find_key_collisions(
        SALES, sale_keys_df, ArchivableTable(store, SALES).holding(sale_keys_df)
    )
    target_keys_df = _count_incoming_keys(store.read(TARGET_FEED), TARGETS)
    target_collisions_df = _find_key_collisions(
        TARGETS, target_keys_df, ArchivableTable(store, TARGETS).rows()
    )
    return union_all([sale_collisions_df, target_collisions_df]).select(
        "table_name",
        "first_line_id",
        F.coalesce("sale_ts", start_of_day("target_year")).alias("key_ts"),
        "agent_id",
        "product_id",
        zero_if_null("stored_rows").cast("bigint").alias("stored_rows"),
        "incoming_rows",
    )


def _count_incoming_keys(feed_df: DataFrame, table: Table) -> DataFrame:
    by_key = feed_df.groupBy(*table.key)
    return by_key.agg(
        F.min("line_id").alias("first_line_id"), F.count("*").alias("incoming_rows")
    )


def _find_key_collisions(
    table: Table, incoming_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    join_keys = list(table.key)
    joined_df = incoming_df.dropna().join(
        stored_df.select(*join_keys, F.lit(1).alias("stored_rows")), join_keys, "left"
    )
    return _with_table_name(
        table,
        joined_df.filter(F.isnotnull("stored_rows") | (F.col("incoming_rows") > 1)),
    )


def check_unique(spark: SparkSession, location: Location) -> DataFrame:
    """Report normalized user names and SKUs duplicated among stored and incoming rows."""
    store = Store(spark, location)
    roster_df = store.read(ROSTER)
    sources = [
        ("user_name", get_used_names(store, AGENTS), True),
        ("user_name", with_user_names(roster_df, roster_df), False),
        ("sku", get_used_names(store, PRODUCTS), True),
        ("sku", store.read(PRODUCT_FEED), False),
    ]
    values_df = union_all(
        df.select(
            F.lit(column).alias("column_name"),
            F.col(column).alias("spelling"),
            F.lit(is_stored).alias("is_stored"),
        )
        for column, df, is_stored in sources
    )
    return (
        values_df.dropna()
        .groupBy("column_name", "spelling")
        .agg(
            F.count_if("is_stored").alias("stored"),
            F.count_if(~F.col("is_stored")).alias("sent"),
        )
        .groupBy("column_name", normalize_text("spelling").alias("folded_value"))
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("sent").alias("incoming_rows"),
            F.count("*").alias("spellings"),
        )
        .filter(F.col("stored_rows") + F.col("incoming_rows") > 1)
    )
