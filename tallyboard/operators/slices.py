"""Range-partition large ordered groups into contiguous slices for parallel processing.

The boundaries are sort keys sampled from the data, so slices stay balanced whether the skew is on
an agent, a day or a value. They are embedded in the plan as literals, so a row's slice depends only
on the row and is deterministic across task retries. The sample affects only load balancing; any
set of boundaries gives the same result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from copy import copy
from functools import reduce
from operator import and_, ge, le

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, TimestampNTZType

from tallyboard.functions.draws import uniform

SLICE_COLUMN = "_slice"
_SLICE_KEY_COLUMN = "_slice_key"

# Fraction of rows sampled as candidate boundaries.
CANDIDATE_FRACTION = 1 / 32
BOUNDARIES_PER_PARTITION = 16
MAX_BOUNDARIES = 32767
# A group with fewer sampled boundaries than this is far smaller than a shuffle partition.
MIN_BOUNDARIES_PER_GROUP = 4

_NULL_LEAD = "{}"
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def sort_columns(order: Sequence[str]) -> list[Column]:
    """Build sort expressions from column names, where a leading ``-`` means descending."""
    return [
        (
            F.desc_nulls_first(name[1:])
            if name.startswith("-")
            else F.asc_nulls_first(name)
        )
        for name in order
    ]


class RangeSlicer:
    """Computes range boundaries for groups sorted by ``order``, in a single scan of ``df``.

    If ``group_cols`` is empty, all rows form one group. Descending order is supported for numeric,
    date and timestamp columns.
    """

    def __init__(self, df: DataFrame, group_cols: Sequence[str], order: Sequence[str]):
        self._group = F.xxhash64(*group_cols) if group_cols else F.lit(0)
        types = {field.name: field.dataType for field in df.schema}
        self._key = F.struct(
            self._group.alias("group"),
            *(
                _ascending_sort_key(name, types).alias(f"order_{i}")
                for i, name in enumerate(order)
            ),
        )
        random_value = uniform(
            0, "cut", *group_cols, *(name.removeprefix("-") for name in order)
        )
        # Predicates on this column can be pushed down to the scan, unlike those on hashes and structs.
        self._leading = (group_cols or order)[0]
        name = self._leading.removeprefix("-")
        keys = df.select(
            self._key.alias(_SLICE_KEY_COLUMN),
            F.struct(F.col(name).alias("value")).alias("lead"),
            random_value.alias("draw"),
        )
        self._types = {
            field.name: field.dataType.simpleString() for field in keys.schema
        }
        sample = _sample_keys(keys)
        sample_counts = Counter(boundary.group for boundary in sample)
        large_groups = {
            group
            for group, n in sample_counts.items()
            if n >= MIN_BOUNDARIES_PER_GROUP or not group_cols
        }
        self._cuts = [boundary for boundary in sample if boundary.group in large_groups]
        self.is_cut = F.lit(True)
        if group_cols:
            leading_values = sorted({boundary.lead for boundary in self._cuts})
            pushdown_filter = F.col(name).isin(
                [self._lead(lead) for lead in leading_values if lead != _NULL_LEAD]
            )
            pushdown_filter |= F.isnull(name) & (_NULL_LEAD in leading_values)
            self.is_cut = pushdown_filter & self._group.isin(sorted(large_groups))

    @property
    def has_cuts(self) -> bool:
        """Whether any group is large enough to be sliced."""
        return bool(self._cuts)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, an index that increases in sort order and is null in unsliced groups.

        This is a binary search with one projection per step, so it stays within whole-stage codegen.
        Filter with ``is_cut`` or ``between``: Spark would push a predicate on the slice column
        through every projection, doubling the size of the expression each time.
        """
        initial_columns = {
            _SLICE_KEY_COLUMN: F.when(self.is_cut, self._key),
            SLICE_COLUMN: F.when(self.is_cut, 0),
        }
        df = df.withColumns(initial_columns)
        for level in reversed(range(len(self._cuts).bit_length())):
            stride = 2**level
            midpoint = f"get({self._literal(self._cuts[stride - 1 :: 2 * stride])}, {SLICE_COLUMN})"
            df = df.withColumn(
                SLICE_COLUMN,
                F.expr(
                    f"{SLICE_COLUMN} * 2 + if({_SLICE_KEY_COLUMN} > {midpoint}, 1, 0)"
                ),
            )
        return df.drop(_SLICE_KEY_COLUMN)

    def between(self, first: int, last: int) -> Column:
        """Return a predicate for slices ``first`` through ``last``. Assumes a single group."""
        leading_col = F.col(self._leading.removeprefix("-"))
        at_or_after = le if self._leading.startswith("-") else ge
        pushdown_filters, exact_filters = [], []
        if first > 0:
            boundary = self._cuts[first - 1]
            pushdown_filters.append(
                at_or_after(leading_col, self._lead(boundary.lead))
                | (boundary.lead == _NULL_LEAD)
            )
            exact_filters.append(self._key > F.expr(self._literal([boundary]))[0])
        if last < len(self._cuts):
            boundary = self._cuts[last]
            pushdown_filters.append(
                at_or_after(self._lead(boundary.lead), leading_col)
                | leading_col.isNull()
            )
            exact_filters.append(self._key <= F.expr(self._literal([boundary]))[0])
        return reduce(and_, pushdown_filters + exact_filters, F.lit(True))

    def only(self, first: int, last: int) -> RangeSlicer:
        """Return a slicer for slices ``first`` through ``last``, renumbered from zero."""
        slicer = copy(self)
        slicer._cuts = self._cuts[first : last + 1]
        return slicer

    def _literal(self, boundaries: Sequence[Row]) -> str:
        """Build the SQL for an array of boundary keys, hex-encoded to prevent SQL injection."""
        keys_hex = (
            f"[{','.join(boundary.key for boundary in boundaries)}]".encode().hex()
        )
        return f"from_json(string(X'{keys_hex}'), 'array<{self._types[_SLICE_KEY_COLUMN]}>')"

    def _lead(self, lead: str) -> Column:
        return F.from_json(F.lit(lead), self._types["lead"])["value"]


def _ascending_sort_key(name: str, types: dict[str, DataType]) -> Column:
    """Return an expression whose ascending order matches the sort order specified by ``name``."""
    if not name.startswith("-"):
        return F.col(name)
    column = F.col(name[1:])
    data_type = types[name[1:]]
    if isinstance(data_type, DateType | TimestampNTZType):
        return F.lit("1970-01-01").cast(data_type) - column
    return F.bitwise_not(column) if isinstance(data_type, IntegralType) else -column


def _sample_keys(keys: DataFrame) -> list[Row]:
    """Collect a sorted uniform sample of at most ``MAX_BOUNDARIES`` keys.

    Each row holds the group, plus the sort key and leading column as JSON. Candidates are split
    into as many buckets as the target sample size, and one key is taken from each. This needs no
    row count and distributes the work evenly across tasks.
    """
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(BOUNDARIES_PER_PARTITION * num_partitions - 1, MAX_BOUNDARIES)
    sample = (
        keys.filter(F.col("draw") < CANDIDATE_FRACTION)
        .groupBy(F.floor(F.col("draw") * (sample_size / CANDIDATE_FRACTION)))
        .agg(F.min_by(F.struct(_SLICE_KEY_COLUMN, "lead"), "draw").alias("cut"))
        .orderBy("cut")
        .select("cut.*")
        .select(
            f"{_SLICE_KEY_COLUMN}.group",
            F.to_json(_SLICE_KEY_COLUMN, _JSON_OPTIONS),
            F.to_json("lead", _JSON_OPTIONS),
        )
        .limit(sample_size)
    )
    return sample.toDF("group", "key", "lead").collect()
