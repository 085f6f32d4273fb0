"""Volume tests for streaming a few feed rows into a large sales table."""

from tallyboard.streaming.tills import stream_load_sales
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import build_cluster_like_session
from tests.support.volumes import (
    generate_sales,
    shuffle_row_counts,
    record_sales_shuffles,
)


def test_streaming_load_does_not_shuffle_existing_sales(spark, shop_with, monkeypatch):
    feed_rows = [
        (1, 1, "2026-01-01", "2023-05-05 00:00:00", 1000, 2000, "1", "90"),
        (2, 1, "2026-01-01", "2023-05-05 23:00:00", 1000, 2000, "1", "90"),
    ]
    folders = shop_with(agent_sales=generate_sales(3000), sales_feed=feed_rows)
    shuffle_sizes = record_sales_shuffles(monkeypatch)
    inserted_df = stream_load_sales(build_cluster_like_session(spark), folders.source)
    assert max(shuffle_sizes + shuffle_row_counts(inserted_df)) < 100
    assert collect_sorted_tuples(inserted_df.select("line_id")) == [(2,)]
