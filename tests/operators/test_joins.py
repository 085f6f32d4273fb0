"""Tests for joins on skewed keys."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyboard.operators.joins import asof_join, lookup
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.plans import build_cluster_like_session, executed_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_native_join(spark, how):
    df = spark.sql("VALUES ('a', 1), ('a', 2), ('b', 3), (NULL, 4) AS t (key, n)")
    lookup_df = spark.sql(
        "VALUES ('a', 'x'), ('c', 'y'), (NULL, 'z') AS t (key, label)"
    )
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_enables_skew_join_optimization_unlike_native_join(spark):
    df = build_cluster_like_session(spark).range(60_000, numPartitions=8)
    df = df.selectExpr("if(id % 2 = 0, 0, id % 5000) AS key", "hash(id) AS value")
    totals_df = df.groupBy("key").agg(F.sum("value").alias("total"))

    def get_plan(joined_df) -> str:
        return executed_plan(joined_df.groupBy("key").agg(F.expr("max(value - total)")))

    assert "skew=true" in get_plan(lookup(df, totals_df, ["key"]))
    assert "skew=true" not in get_plan(df.join(totals_df, "key"))


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(spark, forward):
    rng = Random(2)

    def generate_rows(count: int) -> list[tuple]:
        keys = [rng.choice([0, rng.randrange(40)]) for _ in range(count)]
        return [
            (key, rng.choice([50, rng.randrange(300)]), n) for n, key in enumerate(keys)
        ]

    def find_nearest_event(key: int, time: int) -> tuple:
        key_events = [event[1:] for event in events if event[0] == key]
        if forward:
            return min(
                (event for event in key_events if event[0] >= time),
                default=(None, None),
            )
        return max(
            (event for event in key_events if event[0] <= time), default=(None, None)
        )

    rows = generate_rows(2000)
    events = generate_rows(300)
    joined_df = asof_join(
        spark.createDataFrame(rows, "key int, time int, n int"),
        spark.createDataFrame(events, "key int, time int, event_no int"),
        ["key"],
        "time",
        "event",
        forward,
    )
    expected = sorted(
        (key, time, n, *find_nearest_event(key, time)) for key, time, n in rows
    )
    flattened_df = joined_df.selectExpr(
        "key", "time", "n", "event.time AS event_time", "event.event_no"
    )
    assert collect_sorted_tuples(flattened_df) == expected
