"""Row numbers, running totals and other window functions for groups of any size.

A regular window sends each group to one task. This module range-partitions large groups into
slices, evaluates the window per slice, and then merges in the totals of the preceding slices.

A sort order is a list of column names, where a leading ``-`` means descending.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tallyboard.functions.columns import ColumnLike, as_column
from tallyboard.operators.slices import SLICE_COLUMN, RangeSlicer, sort_columns


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.coalesce(first + second, first, second)


def running_count() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_sum(value: ColumnLike) -> RunningAggregate:
    """Return the sum over the current and preceding rows."""
    return RunningAggregate(as_column(value), F.sum, _null_safe_add)


def group_sum(value: ColumnLike) -> RunningAggregate:
    """Return the sum over the entire group, including following rows."""
    return RunningAggregate(
        as_column(value), F.sum, _null_safe_add, last_row=Window.unboundedFollowing
    )


def running_max(value: ColumnLike) -> RunningAggregate:
    """Return the maximum over the current and preceding rows, ignoring nulls."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def running_min(value: ColumnLike) -> RunningAggregate:
    """Return the minimum over the current and preceding rows, ignoring nulls."""
    return RunningAggregate(as_column(value), F.min, F.least)


def preceding_max(value: ColumnLike) -> RunningAggregate:
    """Return the maximum over the preceding rows, or null for a group's first row."""
    return RunningAggregate(as_column(value), F.max, F.greatest, last_row=-1)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
    spread_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add running aggregates, shuffling the rows once regardless of the number of steps.

    Each step maps new column names to aggregates and may use the columns of earlier steps. Rows
    that tie on ``order_by`` are processed in arbitrary order and stay in one slice. ``df`` is
    scanned once to find slice boundaries, unless ``spread_like`` supplies a cheaper table with a
    similar key distribution. ``tasks`` sets the shuffle partition count; by default Spark decides.

    For example, to compute each agent's running balance and its peak after every sale::

        with_running_aggregates(
            sales, ["agent_id"], ["sale_ts", "product_id"],
            {"balance": running_sum("amount")},
            {"peak": running_max("balance")},
        )
    """
    slicer = RangeSlicer(
        df if spread_like is None else spread_like, group_cols, order_by
    )
    result = slicer.assign(df)
    if tasks is not None:
        result = result.repartition(tasks, *group_cols, SLICE_COLUMN)
    split_groups = slicer.assign(df.filter(slicer.is_cut))
    for step in steps:
        result = _aggregate_within_slices(result, group_cols, order_by, step)
        if slicer.has_cuts:
            carries = _compute_slice_carries(split_groups, group_cols, step)
            result = _apply_slice_carries(result, group_cols, step, carries)
            if step is not steps[-1]:
                split_groups = _aggregate_within_slices(
                    split_groups, group_cols, order_by, step
                )
                split_groups = _apply_slice_carries(
                    split_groups, group_cols, step, carries
                )
    return result.drop(SLICE_COLUMN)


def _aggregate_within_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    step: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add the aggregates, treating each slice as a separate window partition."""
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(
        *sort_columns(order_by)
    )
    columns = {}
    for name, agg in step.items():
        frame = slice_window.rowsBetween(Window.unboundedPreceding, agg.last_row)
        columns[name] = agg.aggregate(agg.value).over(frame)
    return df.withColumns(columns)


def _compute_slice_carries(
    df: DataFrame, group_cols: Sequence[str], step: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute each slice's carry: the partial aggregates contributed by its group's other slices."""
    totals = df.groupBy(
        _group(group_cols).alias("_group"), F.col(SLICE_COLUMN).alias("_into")
    ).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in step.items()),
        F.max(F.lit(0)).alias("_same"),
    )
    # This window has one row per slice. When ``group_cols`` is empty, it needs a partition key
    # that Spark cannot constant-fold to avoid a spurious single-partition warning.
    group_window = Window.partitionBy("_group", "_same").orderBy("_into")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    following = preceding.orderBy(F.desc("_into"))

    def compute_carry(name: str, agg: RunningAggregate) -> Column:
        before, after = (
            agg.aggregate(F.col(name)).over(frame) for frame in (preceding, following)
        )
        if agg.last_row != Window.unboundedFollowing:
            return before
        dtype = totals.schema[name].dataType
        return agg.combine(
            _with_decimal_headroom(before, dtype), _with_decimal_headroom(after, dtype)
        )

    columns = (compute_carry(name, agg).alias(name) for name, agg in step.items())
    return totals.select("_group", "_into", F.struct(*columns).alias("_carried"))


def _apply_slice_carries(
    df: DataFrame,
    group_cols: Sequence[str],
    step: Mapping[str, RunningAggregate],
    carries: DataFrame,
) -> DataFrame:
    """Combine each slice's local aggregates with its carry from the other slices."""
    combined = {}
    for name, agg in step.items():
        dtype = df.schema[name].dataType
        carry = _with_decimal_headroom(f"_carried.{name}", dtype)
        local = _with_decimal_headroom(name, dtype)
        combined[name] = agg.combine(carry, local).cast(dtype.simpleString())
    same_slice = (_group(group_cols) == F.col("_group")) & (
        F.col(SLICE_COLUMN) == F.col("_into")
    )
    # Safe to broadcast: one row per slice, and at most 2 * MAX_BOUNDARIES slices.
    joined = df.join(F.broadcast(carries), same_slice, "left")
    return joined.withColumns(combined).drop(*carries.columns)


def _group(group_cols: Sequence[str]) -> Column:
    """Pack the grouping columns into a struct for null-safe comparison."""
    return F.struct(*group_cols, F.isnull(SLICE_COLUMN).alias("is_whole"))


def _with_decimal_headroom(value: ColumnLike, dtype: DataType) -> Column:
    """Reserve one digit of decimal precision so that addition does not round the result."""
    if isinstance(dtype, DecimalType) and dtype.precision >= 28:
        return as_column(value).cast(DecimalType(37, dtype.scale))
    return as_column(value)


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
    spread_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers per group, or across the table if ``group_cols`` is empty."""
    step = {output_col: running_count()}
    numbered = with_running_aggregates(
        df, group_cols, order_by, step, spread_like=spread_like, tasks=tasks
    )
    return numbered.withColumn(output_col, F.col(output_col) + (start - 1))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``output_col``."""
    threshold_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if limit > int(df.sparkSession.conf.get(threshold_key)):
        top_rows = number_rows(df, group_cols, order_by, output_col).filter(
            F.col(output_col) <= limit
        )
        return top_rows.withColumn(output_col, F.col(output_col).cast("int"))
    # Up to this threshold, Spark applies the group limit within each task before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*sort_columns(order_by))
    )
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def get_last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted by ``order_by`` ascending."""
    values = F.struct(*(name for name in df.columns if name not in key))
    last_rows = df.groupBy(*key).agg(
        F.max_by(values, F.struct(*order_by)).alias("_last")
    )
    return last_rows.select(*key, "_last.*")


def fetch_page(
    df: DataFrame,
    order_by: Sequence[str],
    offset: int | Callable[[int], int],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return rows ``offset + 1`` to ``offset + limit``, with their row number in ``output_col``.

    ``DataFrame.offset`` would send every skipped row through one task. This instead counts the
    rows per slice and sorts only the slices that overlap the page. ``offset`` may be a function of
    the total row count.
    """
    slicer = RangeSlicer(df, [], order_by)
    slice_sizes = sorted(slicer.assign(df).groupBy(SLICE_COLUMN).count().collect())
    if callable(offset):
        offset = offset(sum(size for _, size in slice_sizes))
    if offset < 0 or limit < 0:
        raise ValueError("the rows to skip and to fetch must not be negative")
    slice_ends = accumulate(size for _, size in slice_sizes)
    slice_offsets = {
        slice_id: end - size
        for (slice_id, size), end in zip(slice_sizes, slice_ends, strict=True)
        if end > offset and end - size < offset + limit
    }
    if not slice_offsets:
        return df.limit(0).withColumn(output_col, F.lit(None).cast("bigint"))
    first = min(slice_offsets)
    last = max(slice_offsets)
    candidates = slicer.only(first, last).assign(df.filter(slicer.between(first, last)))
    offset_map = F.map_from_arrays(
        F.lit(list(slice_offsets)), F.lit(list(slice_offsets.values()))
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*sort_columns(order_by))
    )
    numbered = candidates.withColumn(
        output_col,
        offset_map[F.col(SLICE_COLUMN) + first].cast("bigint") + slice_row_number,
    )
    return numbered.filter(F.col(output_col).between(offset + 1, offset + limit)).drop(
        SLICE_COLUMN
    )
