"""Tests for content digests and row-level table diffs."""

from tallyboard.operators.differences import (
    compute_content_digests,
    diff_keys,
    diff_rows,
)
from tests.support.compare import collect_sorted_tuples


def make_df(spark, values: str):
    return spark.sql(f"VALUES {values} AS t (id, left_text, right_text)")


def test_digest_ignores_row_order_but_not_duplicates_or_null_position(spark):
    shared_rows = "(1, 'a', 'b'), (1, 'c', 'd'), (NULL, 'e', 'f')"
    old_df = make_df(
        spark,
        f"{shared_rows}, (2, 'a', NULL), (3, 'a', 'b'), (4, 'ab', ''), (5, '', '')",
    )
    new_df = make_df(
        spark,
        f"(2, NULL, 'a'), (3, 'a', 'b'), (3, 'a', 'b'), (4, 'a', 'b'), {shared_rows}",
    )
    digests = (
        compute_content_digests(df, ["id"]) for df in (old_df, new_df.repartition(3))
    )
    assert collect_sorted_tuples(diff_keys(*digests, ["id"])) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_diff_rows_returns_exact_multiset_difference(spark):
    old_df = make_df(
        spark, "(1, 'a', NULL), (2, 'a', ''), (3, 'a', 'b'), (NULL, 'a', 'b')"
    )
    new_df = make_df(
        spark, "(1, 'a', NULL), (2, 'a', NULL), (3, 'a', 'b'), (3, 'a', 'b')"
    )
    diff_df = diff_rows(old_df, new_df, ["id"]).selectExpr(
        "id", "string(old)", "string(new)"
    )
    assert collect_sorted_tuples(diff_df) == [
        (None, "{a, b}", None),
        (2, "{a, }", "{a, null}"),
        (3, None, "{a, b}"),
    ]
