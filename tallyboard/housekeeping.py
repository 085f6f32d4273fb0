"""Warehouse maintenance: compact tables and report unused folders."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tallyboard.plans.dashboard.basis import DASHBOARD_DIGESTS, DASHBOARD_PRICES
from tallyboard.plans.dashboard.figures import DASHBOARD
from tallyboard.plans.loading.agents import ONBOARDED
from tallyboard.plans.loading.intake import load_log_of, quarantine_of
from tallyboard.plans.loading.nightly import FEED_RUNS
from tallyboard.plans.loading.products import PRICE_HISTORY
from tallyboard.plans.loading.repairing import removed_from
from tallyboard.plans.models.forecast import FORECAST_ERRORS
from tallyboard.plans.models.hostile_logins import LOGIN_MODEL
from tallyboard.plans.trends.company import REACH_SKETCHES
from tallyboard.schema import DATABASE_TABLES, FEEDS, SALES, STORED_TABLES, TARGETS
from tallyboard.sources.files import Folder
from tallyboard.sources.published import STAGING_FOLDER, PREVIOUS_VERSIONS_FOLDER
from tallyboard.sources.store import Location, Store
from tallyboard.sources.versioned import VersionedTable
from tallyboard.streaming.dashboard import LIVE_DASHBOARD
from tallyboard.streaming.logins import (
    LANDINGS,
    LOGIN_BURSTS,
    USER_EVENTS,
    WINDOWED_ATTEMPTS,
)
from tallyboard.streaming.sessions import PROCESSED_VIEWS, SESSION_ADDRESSES, SESSIONS
from tallyboard.streaming.tills import PROCESSED_LINES, HOURLY_SALES, STREAMED_LINES

WAREHOUSE_TABLES = (
    *DATABASE_TABLES,
    *map(quarantine_of, FEEDS),
    *map(removed_from, STORED_TABLES),
    *map(load_log_of, (TARGETS, SALES)),
    *(
        ONBOARDED,
        FEED_RUNS,
        DASHBOARD,
        DASHBOARD_DIGESTS,
        DASHBOARD_PRICES,
        PRICE_HISTORY,
    ),
    *(REACH_SKETCHES, FORECAST_ERRORS, LOGIN_MODEL),
    *(LIVE_DASHBOARD, STREAMED_LINES, HOURLY_SALES, SESSIONS, SESSION_ADDRESSES),
    *(
        WINDOWED_ATTEMPTS,
        LOGIN_BURSTS,
        USER_EVENTS,
        LANDINGS,
        PROCESSED_LINES,
        PROCESSED_VIEWS,
    ),
)


def compact(table: VersionedTable) -> None:
    """Rewrite each partition that spans multiple folders into a single folder."""
    partitions = {folder: folder.partition("/")[2] for folder in table.version.folders}
    counts = Counter(partitions.values())
    if fragmented := [
        folder for folder, partition in partitions.items() if counts[partition] > 1
    ]:
        table.rewrite(fragmented)


def tidy_warehouse(spark: SparkSession, location: Location) -> DataFrame:
    """Compact partitions fragmented by appends and streaming writes, and list unused folders.

    Nothing is deleted. The listed folders are safe to remove once all readers of older versions
    have finished. Do not run this while another job is writing.
    """
    store = Store(spark, location)
    unused = []
    for table in WAREHOUSE_TABLES:
        versioned_table = store.open(table)
        compact(versioned_table)
        unused += [(table.name, path) for path in versioned_table.unused_folders()]
    for base_path in map(store.path, (STAGING_FOLDER, PREVIOUS_VERSIONS_FOLDER)):
        names = Folder(spark, base_path).names()
        unused += [(name.rpartition("-")[0], f"{base_path}/{name}") for name in names]
    return spark.createDataFrame(unused, "table_name string, unused_folder string")
