"""Volume tests for repairing a few invalid rows in a large sales table."""

from tallyboard.plans.loading.repairing import repair_stored_tables
from tests.support.compare import collect_sorted_tuples
from tests.support.plans import build_cluster_like_session
from tests.support.volumes import generate_sales, record_sales_shuffles


def test_valid_sales_are_shuffled_only_for_key_counts(spark, shop_with, monkeypatch):
    sales = generate_sales(3000)
    folders = shop_with(
        agent_sales=[*sales, sales[0], ("2023-05-05", 9, 2000, 1, "90")]
    )
    shuffle_sizes = record_sales_shuffles(monkeypatch)
    report_df = repair_stored_tables(build_cluster_like_session(spark), folders.source)
    outcomes = [
        row[1:] for row in collect_sorted_tuples(report_df) if row[0] == "agent_sales"
    ]
    assert outcomes == [("kept", 3000), ("repeated_key", 1), ("unknown_parent", 1)]
    assert [size for size in shuffle_sizes if size >= 100] == [3001]
