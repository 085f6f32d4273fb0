"""Joins for skewed tables, where one key may account for a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.ordered import (
    running_max,
    running_min,
    with_running_aggregates,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join rows with skewed keys to a lookup table that has few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive execution splits the
    skewed partitions, but only if neither of the join's shuffles is shared with an upstream or
    downstream aggregation on the same key. Comparing ``greatest(key, key)`` instead of the bare
    key gives the same result and keeps the shuffles separate. Consecutive lookups on the same key
    do share a shuffle, so materialize the smaller result between them.

    Spark detects skewed partitions by compressed size. Identical rows compress to almost nothing,
    so deduplicate before a join rather than after it.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    predicates = (
        f"greatest({a}, {a}) = greatest({b}, {b})" for a, b in key_aliases.items()
    )
    condition = F.expr(" AND ".join(predicates))
    if where is not None:
        condition &= where
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    group_cols: Sequence[str],
    time: str,
    output_col: str,
    forward: bool = False,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest event in its group at or before its ``time``.

    ``output_col`` is a struct of the event's time and payload columns, or null if no event
    matches. Ties on time are broken by the largest payload. With ``forward``, the match is the
    earliest event at or after the row, and ties are broken by the smallest payload.

    Both sides are sorted into one timeline, so no row is ever paired with more than one event.
    ``spread_like`` is passed to ``with_running_aggregates``.
    """
    payload_cols = [
        column for column in events.columns if column not in (*group_cols, time)
    ]
    event_structs = events.select(
        *group_cols, time, F.struct(time, *payload_cols).alias("_event")
    )
    # Events have a null _turn and sort first. The hash lets rows with equal times span slices.
    timeline = union_all([rows.withColumn("_turn", F.hash("*")), event_structs])
    nearest_event = running_min("_event") if forward else running_max("_event")
    order_by = [f"-{time}" if forward else time, "_turn"]
    if spread_like is not None:
        spread_like = spread_like.withColumn("_turn", F.hash("*"))
    matched = with_running_aggregates(
        timeline,
        group_cols,
        order_by,
        {output_col: nearest_event},
        spread_like=spread_like,
    )
    return matched.filter(F.isnotnull("_turn")).select(*rows.columns, output_col)
