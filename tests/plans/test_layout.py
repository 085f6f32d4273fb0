"""Tests for day partitioning and bucketing, which reduce scans and shuffles in reports."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyboard import Folders, Store
from tallyboard.jobs import JOBS
from tallyboard.operators.buckets import SALT_COLUMN
from tallyboard.plans.dashboard.questions import query_database, run_statement_batch
from tallyboard.plans.loading.registering import (
    BUCKETED_PRODUCTS,
    BUCKETED_SALES,
    bucket_sales_database,
    register_sales_database,
)
from tallyboard.plans.loading.sales import load_sales
from tallyboard.schema import SALES, days_in_year
from tallyboard.sources.statements import Parameter
from tests.support.awkward import HOT_PRODUCT
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.plans import (
    build_cluster_like_session,
    executed_plan,
    executed_operators,
    count_files_read,
    find_table_scans,
    walk_plan,
)

BUCKET_COUNT = 16


@pytest.fixture(scope="module")
def by_day(spark, shop, tmp_path_factory) -> Folders:
    folders = Folders(shop, str(tmp_path_factory.mktemp("days")))
    load_sales(spark, folders)
    return folders


@pytest.fixture(scope="module")
def cluster(spark):
    session = build_cluster_like_session(spark)
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="module")
def bucketed(cluster, awkward, tmp_path_factory) -> Folders:
    folders = Folders(awkward, str(tmp_path_factory.mktemp("buckets")))
    bucket_sales_database(cluster, folders, namespace="bucketed", buckets=BUCKET_COUNT)
    return replace(folders, catalog="bucketed")


def test_day_predicate_becomes_partition_filter(cluster, by_day):
    statement = "SELECT agent_id FROM agent_sales WHERE sale_day = :day"
    day = Parameter("day", "date", date(2023, 5, 5))
    (sales_df,) = query_database(cluster, by_day, [statement], [day])
    assert re.search(
        r"PartitionFilters: \[[^]]*sale_day#\d+ = 2023-05-05", executed_plan(sales_df)
    )
    assert count_files_read(sales_df, SALES.name) == 1 and collect_sorted_tuples(
        sales_df
    ) == [(1002,), (1003,)]


def test_join_on_day_uses_dynamic_partition_pruning(spark, by_day):
    statement = """SELECT quantity FROM agent_sales JOIN sales_targets ON sale_day = target_year
                   WHERE target_amount = 100"""
    (sales_df,) = query_database(spark, by_day, [statement])
    assert count_files_read(sales_df, SALES.name) == 1 and collect_sorted_tuples(
        sales_df
    ) == [(5,)]


def test_year_end_review_prunes_partitions_of_other_years(cluster, by_day):
    scans = find_table_scans(
        executed_operators(run_statement_batch(cluster, by_day)), SALES.name
    )
    pruned_scans = [scan for scan in scans if not scan.partitionFilters().isEmpty()]
    assert pruned_scans and all(
        scan.metrics().apply("numFiles").value() == 1 for scan in pruned_scans
    )
    assert_same_rows(
        *(
            run_statement_batch(cluster, location)
            for location in (by_day, by_day.source)
        )
    )


def test_date_filter_is_pushed_down_for_unpartitioned_table(cluster, shop):
    plan = executed_plan(Store(cluster, shop).read(SALES, days_in_year(2023)))
    assert (
        "GreaterThanOrEqual(sale_ts,2023-01-01T00:00), LessThan(sale_ts,2024-01-01"
        in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        "sales_dashboard",
        "sales_details",
        "dashboard_tiles",
        "discount_bands",
        "trailing_sales",
        "calendar_rollup",
    ],
)
def test_bucketed_sales_join_products_without_shuffle(cluster, bucketed, job):
    report = JOBS[job](cluster, bucketed)
    joins = [node for node in executed_operators(report) if "Join" in node.nodeName()]
    bucketed_join_plans = [
        list(walk_plan(join))
        for join in joins
        if SALT_COLUMN in join.leftKeys().toString()
    ]
    assert bucketed_join_plans
    for nodes in bucketed_join_plans:
        assert find_table_scans(nodes, BUCKETED_SALES.name) and find_table_scans(
            nodes, BUCKETED_PRODUCTS.name
        )
        assert not any(re.search("Exchange|Sort", node.nodeName()) for node in nodes)
    assert_same_rows(report, JOBS[job](cluster, bucketed.source))


def test_hot_product_does_not_skew_buckets(cluster, bucketed):
    sales = Store(cluster, bucketed).read(SALES)
    total = sales.count()
    assert (
        sales.filter(f"product_id = {HOT_PRODUCT}").count() > 2 * total / BUCKET_COUNT
    )
    files = Path(bucketed.warehouse).rglob(f"{BUCKETED_SALES.name}/*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert (
        len(row_counts) == BUCKET_COUNT
        and sum(row_counts) == total
        and max(row_counts) < 2 * total / BUCKET_COUNT
    )


def test_snapshot_is_read_only_and_unchanged_until_rebuilt(spark, shop_with):
    folders = shop_with(sales_feed=[(1, 1, "2026-01-05", "", 1000, 2000, "1", "1")])
    snapshot = replace(folders, catalog="nightly")
    bucket_sales_database(spark, folders, namespace="nightly")
    with pytest.raises(ValueError, match="snapshot"):
        load_sales(spark, snapshot)
    load_sales(spark, folders)
    assert Store(spark, snapshot).read(SALES).count() == 9
    for register in (register_sales_database, bucket_sales_database):
        register(spark, folders, namespace="nightly")
        assert_same_rows(
            spark.table("nightly.agent_sales"), Store(spark, folders).read(SALES)
        )
