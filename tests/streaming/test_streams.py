"""Tests for streaming jobs with incremental, out-of-order input and mid-batch failures."""

import os
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyboard import Store
from tallyboard.plans.loading.corrections import apply_sale_corrections
from tallyboard.plans.loading.intake import quarantine_of
from tallyboard.schema import LOGINS, PAGE_VIEWS, SALES, SALES_FEED
from tallyboard.specs import load_spec_sql
from tallyboard.streaming.dashboard import stream_dashboard
from tallyboard.streaming.logins import (
    stream_failed_login_bursts,
    stream_login_landings,
)
from tallyboard.streaming.sessions import stream_dashboard_sessions
from tallyboard.streaming.tills import stream_hourly_sales, stream_load_sales
from tests.support.awkward import make_edge_case_rows
from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from tests.support.tables import deliver, write_source

# Each case is (job, streaming input tables, output table). The job is interrupted just before
# it writes that output table.
STREAM_CASES = [
    (stream_dashboard, [SALES], "live_dashboard"),
    (stream_load_sales, [SALES_FEED], "agent_sales"),
    (stream_hourly_sales, [SALES_FEED], "hourly_sales"),
    (stream_failed_login_bursts, [LOGINS], "login_bursts"),
    (stream_login_landings, [LOGINS, PAGE_VIEWS], "login_landings"),
    (stream_dashboard_sessions, [PAGE_VIEWS], "dashboard_sessions"),
    (stream_dashboard_sessions, [PAGE_VIEWS], "session_addresses"),
    (stream_hourly_sales, [SALES_FEED], "counted_lines"),
]


@pytest.mark.parametrize(
    ("job", "streamed", "last_written"),
    STREAM_CASES,
    ids=[table for *_, table in STREAM_CASES],
)
def test_result_is_independent_of_arrival_order_and_restarts(
    spark, tmp_path, warehouse_on, stop_before, job, streamed, last_written
):
    rows = make_edge_case_rows()
    for table in streamed:
        Random(1).shuffle(rows[table.name])
    first_batch = {table.name: rows[table.name][::3] for table in streamed}
    source = write_source(tmp_path / "source", **(rows | first_batch))
    folders = warehouse_on(source)
    assert_matches_sql(job(spark, folders), load_spec_sql(job.__name__), source)

    for table in streamed:
        deliver(source, table, rows[table.name][1::3])
        deliver(source, table, rows[table.name][2::3])
    stop_before(last_written)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        job(spark, folders, files_per_batch=1)
    assert_matches_sql(
        job(spark, folders, files_per_batch=1), load_spec_sql(job.__name__), source
    )
    assert_matches_sql(job(spark, folders), load_spec_sql(job.__name__), source)


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sales_feed"):
        stream_hourly_sales(spark, str(tmp_path))


def test_late_line_with_lower_id_replaces_loaded_sale(spark, shop_with):
    def make_line(line_id: int, quantity: str) -> tuple:
        return (
            line_id,
            1,
            "2026-01-05 10:00",
            "2026-01-05 09:00:00",
            1000,
            2000,
            quantity,
            "1",
        )

    folders = shop_with(sales_feed=[make_line(9, " 9 ")])
    stream_load_sales(spark, folders)
    deliver(
        folders.source,
        SALES_FEED,
        [make_line(2, "2"), make_line(9, " 9 "), make_line(5, "five")],
    )
    assert collect_sorted_tuples(
        stream_load_sales(spark, folders).select("line_id", "quantity")
    ) == [(2, 2)]
    store = Store(spark, folders)
    assert store.read(SALES).count() == 10
    rejected_df = store.read(quarantine_of(SALES_FEED)).select(
        "line_id", "quantity", "outcome"
    )
    assert collect_sorted_tuples(rejected_df) == [
        (5, "five", "unreadable"),
        (9, " 9 ", "duplicate"),
    ]


def test_redelivered_line_does_not_revert_correction(spark, shop_with):
    key = ("2026-01-05 09:00:00", 1000, 2000)
    line = (1, 1, "2026-01-05 10:00", *key, "9", "1")
    folders = shop_with(
        sales_feed=[line], sale_corrections=[(1, key[0], "upsert", *key, 4, 1)]
    )
    stream_load_sales(spark, folders)
    apply_sale_corrections(spark, folders)
    deliver(folders.source, SALES_FEED, [line])
    assert collect_sorted_tuples(
        stream_load_sales(spark, folders).select("line_id", "quantity")
    ) == [(1, 4)]


def test_late_page_view_in_backdated_file_merges_sessions(spark, shop_with):
    views = [(1, "2025-12-31 23:30", "a", "bo"), (2, "2026-01-01 00:30", "b", "BO")]
    folders = shop_with(dashboard_requests=views)
    assert stream_dashboard_sessions(spark, folders).count() == 2
    deliver(folders.source, PAGE_VIEWS, [(3, "2026-01-01 00:10", "a", "bo ")])
    os.utime(
        max(Path(folders.source, "dashboard_requests.parquet").iterdir()),
        (10**9, 10**9),
    )
    (session,) = collect_sorted_tuples(stream_dashboard_sessions(spark, folders))
    assert session == (
        "bo",
        datetime(2025, 12, 31, 23, 30),
        datetime(2026, 1, 1, 0, 30),
        3,
        2,
    )


def test_page_view_matches_preceding_login_across_midnight(spark, shop_with):
    # The credential is synthetic test data.
    folders = shop_with(
        login_requests=[(1, "2025-12-31 23:59:30", None, "bo", "token-1003", None)]
    )
    assert collect_sorted_tuples(stream_login_landings(spark, folders)) == [
        (1, 1003, None, None)
    ]
    deliver(folders.source, PAGE_VIEWS, [(7, "2026-01-01 00:00:30", None, "Bo")])
    assert collect_sorted_tuples(stream_login_landings(spark, folders)) == [
        (1, 1003, 7, 60_000)
    ]


@pytest.mark.parametrize(
    ("job", "table", "row_at"),
    [
        (stream_dashboard, SALES, lambda n, ts: (ts, 1000 + n % 3, 2000, 1, 1)),
        (stream_hourly_sales, SALES_FEED, lambda n, ts: (n, 1, ts, "", 1, 1, "1", "1")),
        (stream_dashboard_sessions, PAGE_VIEWS, lambda n, ts: (n, ts, "a", "bo")),
    ],
    ids=["dashboard", "hours", "sessions"],
)
def test_late_row_rewrites_single_row_without_state_store(
    spark, shop_with, job, table, row_at
):
    history = [row_at(day, datetime(2025, 12, day)) for day in range(1, 30)]
    folders = shop_with(**{table.name: history})
    job(spark, folders)
    warehouse = Path(folders.warehouse)
    files_before = set(warehouse.rglob("*.parquet"))
    deliver(folders.source, table, [row_at(32, datetime(2025, 12, 2, 0, 5))])
    assert_matches_sql(job(spark, folders), load_spec_sql(job.__name__), folders.source)
    new_files = set(warehouse.rglob("*.parquet")) - files_before
    assert [pq.read_metadata(file).num_rows for file in new_files] in (
        [1],
        [1, 1],
        [1, 1, 1],
    )
    assert not list(warehouse.rglob("state"))
