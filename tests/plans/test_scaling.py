"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re

import pytest

from tallyboard.jobs import JOBS
from tallyboard.sources.published import PublishedTable
from tests.support.plans import build_cluster_like_session, executed_plan

ORDER_DEPENDENT_JOBS = [
    "sales_dashboard",
    "sales_details",
    "page_of_sales",
    "answer_dashboard_requests",
    "product_abc_classes",
    "discount_at_historic_price",
    "logins_after_failures",
]


@pytest.fixture(scope="module")
def cluster(spark):
    session = build_cluster_like_session(spark)
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def find_sales_scans(plan: str) -> list[str]:
    final_plan = plan.split("\n+- == Initial Plan")[0]
    return re.findall(r"FileScan parquet .*agent_sales\.parquet.*", final_plan)


@pytest.mark.parametrize("job", ORDER_DEPENDENT_JOBS)
def test_plan_has_no_cross_joins_python_udfs_or_unpartitioned_windows(
    cluster, awkward, job
):
    plan = executed_plan(JOBS[job](cluster, awkward))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    for window in re.findall(r"windowspecdefinition\(([^,]*)", plan):
        assert "NULLS" not in window and "specifiedwindowframe" not in window


def test_row_numbering_partitions_skewed_agent_by_slice(cluster, awkward):
    plan = executed_plan(JOBS["sales_details"](cluster, awkward))
    assert re.search(r"Exchange hashpartitioning\(agent_id#\w+, _slice#", plan)


@pytest.mark.parametrize(
    "job", ["latest_sale_per_agent", "audit_sample", "top_products_per_agent"]
)
def test_top_n_limit_is_applied_before_shuffle(cluster, awkward, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", executed_plan(JOBS[job](cluster, awkward))
    )


def test_user_filter_is_pushed_down_to_sales_scan(cluster, awkward):
    dashboard_df = JOBS["current_dashboard"](cluster, awkward, user_name="house")
    scans = find_sales_scans(executed_plan(dashboard_df))
    assert scans and all(
        re.search(r"DataFilters: .*agent_id#\w+ = \w*Subquery", s) for s in scans
    )


def test_sales_scan_uses_column_pruning_and_predicate_pushdown(cluster, awkward):
    scans = find_sales_scans(executed_plan(JOBS["agent_cohorts"](cluster, awkward)))
    assert scans and all(
        "GreaterThan(quantity" in s and "product_id" not in s for s in scans
    )


@pytest.mark.parametrize("job", ["sales_details", "render_statements"])
def test_history_jobs_scan_once_and_rescan_only_skewed_agents(
    cluster, awkward, job, monkeypatch
):
    monkeypatch.setattr(PublishedTable, "replace", lambda _, df: df)
    scans = find_sales_scans(executed_plan(JOBS[job](cluster, awkward)))
    has_agent_filter = [
        bool(re.search(r"PushedFilters: .*(In|EqualTo)\(agent_id", scan))
        for scan in scans
    ]
    assert sorted(has_agent_filter) == [False, True]


def test_sales_page_scans_only_its_time_range(cluster, small):
    (scan,) = find_sales_scans(executed_plan(JOBS["page_of_sales"](cluster, small)))
    assert "GreaterThanOrEqual(sale_ts" in scan and "LessThanOrEqual(sale_ts" in scan
