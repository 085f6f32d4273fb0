"""Tests for filtering a table by key without shuffling it."""

import pytest

from tallyboard.operators import key_filter
from tallyboard.operators.key_filter import KeyFilter
from tests.support.compare import collect_sorted_tuples

KEY = ["a", "b"]


@pytest.mark.parametrize("max_blocks", [1, key_filter.MAX_BLOCKS])
def test_matches_semi_and_anti_joins_regardless_of_filter_saturation(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    df = spark.range(3000).selectExpr(
        "nullif(id % 2000, 0) AS a", "string(id % 2) AS b"
    )
    keys_df = spark.range(600).selectExpr(
        "int(nullif(id % 400, 0)) AS a", "string(id % 2) AS b"
    )
    row_filter = KeyFilter(keys_df, KEY)
    assert collect_sorted_tuples(row_filter.matching(df)) == collect_sorted_tuples(
        df.join(keys_df, KEY, "left_semi")
    )
    assert collect_sorted_tuples(row_filter.others(df)) == collect_sorted_tuples(
        df.join(keys_df, KEY, "left_anti")
    )


@pytest.mark.parametrize("count", [0, 5000])
def test_false_positive_rate_is_low(spark, count):
    candidates_df = KeyFilter(spark.range(count), ["id"]).candidates(
        spark.range(100_000)
    )
    assert count <= candidates_df.count() <= count * 1.4
