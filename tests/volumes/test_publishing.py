"""Volume tests for publishing sales that are heavily skewed toward one agent."""

import pytest

from tallyboard.plans.dashboard.upkeep import publish_priced_sales
from tallyboard.schema import SALES
from tallyboard.sources.published import PublishedTable
from tests.support.plans import (
    build_cluster_like_session,
    executed_operators,
    find_table_scans,
)
from tests.support.volumes import generate_sales


@pytest.fixture
def rows_to_publish(spark, shop_with, monkeypatch):
    """Return a factory that takes table overrides and returns the DataFrame the job would write."""
    monkeypatch.setattr(PublishedTable, "replace", lambda _, df, year: df)
    return lambda **tables: publish_priced_sales(
        build_cluster_like_session(spark), shop_with(**tables)
    )


def get_sales_operator_columns(nodes: list, operator_name: str) -> list[set[str]]:
    """Return the output columns of each operator with the given name that processes sales rows."""
    schemas = (
        set(node.schema().fieldNames())
        for node in nodes
        if node.nodeName() == operator_name
    )
    return [columns for columns in schemas if "sale_ts" in columns]


def test_skewed_agent_sales_are_split_across_write_tasks(spark, shop_with, monkeypatch):
    monkeypatch.setattr("tallyboard.operators.spread.ROWS_PER_TASK", 200)
    published_df = publish_priced_sales(
        spark, shop_with(agent_sales=generate_sales(3000))
    )
    rows_per_file = [
        count
        for _, count in published_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 3000
    assert max(rows_per_file) < 600


def test_sales_are_not_sorted_and_shuffles_exclude_product_columns(rows_to_publish):
    nodes = executed_operators(rows_to_publish(agent_sales=generate_sales(3000)))
    assert get_sales_operator_columns(nodes, "Sort") == []
    shuffled_columns = set.union(*get_sales_operator_columns(nodes, "Exchange"))
    assert shuffled_columns.isdisjoint({"sku", "list_price"})


def test_partition_count_scales_when_products_outnumber_sales(
    rows_to_publish, monkeypatch
):
    monkeypatch.setattr("tallyboard.operators.spread.ROWS_PER_TASK", 20)
    products = [(2000 + n, f"{n:05}", "Desk", None, None, "100") for n in range(2000)]
    df = rows_to_publish(agent_sales=generate_sales(10), products=products)
    assert df.rdd.getNumPartitions() >= 100
    assert df.count() == 10


def test_scan_partitions_scale_with_sales_row_count(spark, shop_with, monkeypatch):
    monkeypatch.setattr("tallyboard.operators.spread.ROWS_PER_TASK", 30)
    monkeypatch.setattr(
        PublishedTable, "replace", lambda _, df, year: executed_operators(df)
    )
    session = build_cluster_like_session(spark)
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    nodes = publish_priced_sales(session, shop_with(agent_sales=generate_sales(3000)))
    assert (
        min(
            scan.inputRDD().getNumPartitions()
            for scan in find_table_scans(nodes, SALES.name)
        )
        >= 100
    )
