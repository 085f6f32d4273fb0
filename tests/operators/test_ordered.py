"""Tests for range-sliced window operators against native Spark window functions."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyboard.operators.ordered import (
    running_count,
    fetch_page,
    group_sum,
    get_last_per_key,
    preceding_max,
    running_max,
    running_min,
    number_rows,
    with_running_aggregates,
    running_sum,
    top_per_group,
)
from tallyboard.operators.slices import SLICE_COLUMN, RangeSlicer, sort_columns
from tests.support.compare import assert_same_rows, collect_sorted_tuples

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed rows: a third share one key, a third have a null key, half share a timestamp."""
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS team",
        "TIMESTAMP_NTZ '2025-03-09 02:00:00'"
        " + INTERVAL 1 MICROSECOND * if(id % 2 = 0, 0, hash(id)) AS time",
        "CASE WHEN id % 7 > 3 THEN CAST(hash(id) / 10000 AS decimal(35,4)) END AS amount",
    )


@pytest.mark.parametrize("by", [["team"], []])
@pytest.mark.parametrize("order", [["time", "-id"], ["-time", "id"], ["-amount", "id"]])
def test_running_aggregates_match_native_windows(rows, by, order):
    result_df = with_running_aggregates(
        rows,
        by,
        order,
        {
            "n": running_count(),
            "total": running_sum("amount"),
            "earlier": preceding_max("amount"),
        },
        {
            "peak": running_max("total"),
            "trough": running_min("total"),
            "all": group_sum("amount"),
        },
    )
    window = Window.partitionBy(*by).orderBy(*sort_columns(order))
    expected_df = rows.withColumns(
        {
            "n": F.count("*").over(window),
            "total": F.sum("amount").over(window),
            "earlier": F.max("amount").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    ).withColumns(
        {"peak": F.max("total").over(window), "trough": F.min("total").over(window)}
    )
    expected_df = expected_df.withColumn(
        "all", F.sum("amount").over(Window.partitionBy(*by))
    )
    assert_same_rows(result_df, expected_df)


def test_only_large_groups_are_sliced(rows):
    sliced_df = RangeSlicer(rows, ["team"], ["-time", "id"]).assign(rows)
    slice_sizes = sliced_df.groupBy("team", SLICE_COLUMN).count().collect()
    assert max(size for *_, size in slice_sizes) < ROW_COUNT / 12
    assert {team for team, slice_id, _ in slice_sizes if slice_id is not None} == {
        "hot",
        None,
    }


def test_result_is_independent_of_slice_boundaries(rows):
    biased_sample_df = rows.filter("team = 'hot' AND id < 3000")
    assert_same_rows(
        number_rows(rows, ["team"], ["id"], "n", start=5, spread_like=biased_sample_df),
        number_rows(rows.repartition(3), ["team"], ["id"], "n", start=5),
    )


@pytest.mark.parametrize(
    ("skip", "fetch"),
    [(0, 1), (0, ROW_COUNT), (5000, 700), (ROW_COUNT - 3, 10), (ROW_COUNT, 5), (40, 0)],
)
def test_fetch_page_respects_offset_and_limit(rows, skip, fetch):
    page_df = fetch_page(rows.select("id"), ["-id"], skip, fetch, "n")
    positions = range(min(skip + fetch, ROW_COUNT), skip, -1)
    assert collect_sorted_tuples(page_df) == [
        (ROW_COUNT - position, position) for position in positions
    ]


@pytest.mark.parametrize("leading", ["amount", "-amount", "team"])
@pytest.mark.parametrize("skip", [100, 3900, 6800])
def test_fetch_page_handles_nulls_at_page_boundaries(rows, leading, skip):
    page_df = fetch_page(rows, [leading, "id"], skip, 200, "n").drop("n")
    assert_same_rows(
        page_df, rows.orderBy(*sort_columns([leading, "id"])).offset(skip).limit(200)
    )


@pytest.mark.parametrize("count", [2, 1500])
def test_top_per_group_handles_small_and_large_limits(rows, count):
    row_number = F.row_number().over(Window.partitionBy("team").orderBy(F.desc("id")))
    expected_df = rows.withColumn("n", row_number).filter(F.col("n") <= count)
    assert_same_rows(top_per_group(rows, ["team"], ["-id"], count, "n"), expected_df)


def test_get_last_per_key_preserves_nulls(spark):
    versions_df = spark.createDataFrame(
        [("a", 1, 9, Decimal(5)), ("a", 2, 1, Decimal(6)), ("a", 2, 2, None)],
        "key string, day int, line int, price decimal(5,2)",
    )
    assert collect_sorted_tuples(
        get_last_per_key(versions_df, ["key"], ["day", "line"])
    ) == [("a", 2, 2, None)]
