"""Table definitions for the sales database and its feeds: columns, keys and constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ID = "bigint"
COUNT = "bigint"
TEXT = "string"
DATE = "date"
TIME = "timestamp_ntz"
MONEY = "decimal(12,2)"
FEED_MONEY = "decimal(18,4)"
TOTAL = "decimal(38,4)"

SALE_DAY = "sale_day"


@dataclass(frozen=True)
class Partition:
    """A column, derived from the SQL ``expression``, that partitions a table on disk.

    Filters on it enable partition pruning, and updates rewrite only the affected partitions. Its
    cardinality is bounded by the calendar or by a bucket count.
    """

    name: str
    expression: str
    kind: str = "int"

    def among(self, values_df: DataFrame) -> Column:
        """Build a partition filter from the values in a single-column DataFrame."""
        distinct_values = F.sort_array(F.collect_set(*values_df.columns))
        (partition_values,) = values_df.agg(
            distinct_values.cast("array<string>")
        ).first()
        if not partition_values:
            return F.lit(False)
        literals = [f"CAST('{value}' AS {self.kind})" for value in partition_values]
        # The min/max bounds are pushed down to the Parquet scan even if the table is unpartitioned.
        bounds = f"{self.name} >= {literals[0]} AND {self.name} <= {literals[-1]}"
        return F.expr(f"{bounds} AND {self.name} IN ({', '.join(literals)})")


def partition_by_day(column: str, name: str = "day") -> Partition:
    """Define daily partitioning on a timestamp column."""
    return Partition(name, f"CAST({column} AS {DATE})", DATE)


def days_between(first: date | None = None, last: date | None = None) -> Column:
    """Build a sales filter for an inclusive date range. Either bound may be omitted."""
    limits = {">=": first, "<=": last}
    predicates = [
        f"{SALE_DAY} {operator} DATE '{day}'" for operator, day in limits.items() if day
    ]
    return F.expr(" AND ".join(predicates) or "true")


def days_in_year(year: int) -> Column:
    """Build a filter for sales in the given calendar year."""
    return days_between(date(year, 1, 1), date(year, 12, 31))


def days_before_year(year: int) -> Column:
    """Build a filter for sales before the given calendar year."""
    return days_between(last=date(year - 1, 12, 31))


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, key and the constraints enforced at load time.

    Parquet does not enforce constraints, so read-only jobs rely only on the key and ``required``
    columns of the four stored tables. A feed's key identifies a record, which may be delivered
    more than once. Values in ``unique`` columns must differ ignoring case and trailing spaces.
    The key of each table in ``parents`` is a foreign key here, and ``checks`` are named SQL
    conditions. Rows without a key get sequential IDs starting from ``first_id``, and ``defaults``
    holds SQL expressions for other optional columns. Each partition is written sorted by ``order``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partition: Partition | None = None
    order: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    first_id: int | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for ``CREATE TABLE`` and ``DataFrameReader.schema``."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition column if this table is partitioned."""
        if self.partition is None:
            return df
        return df.withColumn(self.partition.name, F.expr(self.partition.expression))

    def selected(self, df: DataFrame, condition: Column | None) -> DataFrame:
        """Apply an optional filter, then drop the partition column if there is one."""
        if condition is not None:
            df = df.filter(condition)
        return df if self.partition is None else df.drop(self.partition.name)

    def partitions_of(self, df: DataFrame) -> Column:
        """Build a filter matching the partitions that the rows in ``df`` belong to."""
        if self.partition is None:
            return F.lit(True)
        return self.partition.among(
            df.selectExpr(f"{self.partition.expression} AS value")
        )

    def of(self, spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
        """Create a DataFrame with this table's schema from a few literal rows."""
        values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
        return self.conform(spark.tvf.inline(values).toDF(*self.columns))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Create an empty DataFrame with this table's schema."""
        null_exprs = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return spark.sql(f"SELECT {null_exprs} WHERE false")


STARTS_ON_NEW_YEAR = "month(target_year) = 1 AND day(target_year) = 1"

AGENTS = Table(
    "sales_agents",
    dict(agent_id=ID, first_name=TEXT, last_name=TEXT, user_name=TEXT, credential=TEXT),
    key=("agent_id",),
    required=("agent_id", "first_name", "last_name", "user_name", "credential"),
    widths=dict(first_name=100, last_name=100, user_name=128, credential=100),
    unique=("user_name",),
    first_id=1000,
)
PRODUCTS = Table(
    "products",
    dict(
        product_id=ID,
        sku=TEXT,
        product_name=TEXT,
        color=TEXT,
        product_size=TEXT,
        list_price=MONEY,
    ),
    key=("product_id",),
    required=("product_id", "sku", "product_name", "list_price"),
    widths=dict(sku=30, product_name=100, color=100, product_size=30),
    unique=("sku",),
    first_id=2000,
)
TARGETS = Table(
    "sales_targets",
    dict(agent_id=ID, target_year=DATE, target_amount=MONEY),
    key=("agent_id", "target_year"),
    required=("agent_id", "target_year", "target_amount"),
    parents=(AGENTS,),
    checks=dict(starts_on_new_year=STARTS_ON_NEW_YEAR),
)
SALES = Table(
    "agent_sales",
    dict(sale_ts=TIME, agent_id=ID, product_id=ID, quantity=MONEY, unit_price=MONEY),
    key=("sale_ts", "agent_id", "product_id"),
    partition=partition_by_day("sale_ts", SALE_DAY),
    order=("agent_id", "sale_ts"),
    required=("sale_ts", "agent_id", "product_id", "quantity", "unit_price"),
    parents=(AGENTS, PRODUCTS),
    checks=dict(
        whole_milliseconds="int(extract(SECOND FROM sale_ts) * 1000000) % 1000 = 0"
    ),
    defaults=dict(sale_ts="localtimestamp()"),
)

# Parent tables come before their child tables.
STORED_TABLES = (AGENTS, PRODUCTS, TARGETS, SALES)


@cache
def archive_of(table: Table) -> Table:
    """Return the archive table that holds rows removed from a stored table."""
    return replace(table, name=f"archived_{table.name}")


ID_HIGH_WATER_MARKS = Table(
    "id_marks", dict(table_name=TEXT, last_id=ID), key=("table_name",)
)
RETIRED_NAMES = Table(
    "retired_names",
    dict(
        table_name=TEXT,
        owner_id=ID,
        unique_name=TEXT,
        is_retired="boolean",
        restored="boolean",
    ),
    key=("owner_id", "table_name"),
)
# All tables that a copy of the database needs to resume from the original's state.
DATABASE_TABLES = (
    *STORED_TABLES,
    *map(archive_of, STORED_TABLES),
    ID_HIGH_WATER_MARKS,
    RETIRED_NAMES,
)

ROSTER = Table(
    "agent_roster",
    dict(line_id=ID, first_name=TEXT, last_name=TEXT),
    key=("line_id",),
    required=("first_name", "last_name"),
    widths={name: AGENTS.widths[name] for name in ("first_name", "last_name")},
)
BRANCH_ROSTER = replace(ROSTER, name="branch_roster")
PRODUCT_FEED = Table(
    "product_feed",
    dict(
        line_id=ID,
        effective_at=TIME,
        sku=TEXT,
        product_name=TEXT,
        color=TEXT,
        product_size=TEXT,
        list_price=FEED_MONEY,
    ),
    key=("line_id",),
    required=("sku", "product_name", "list_price"),
    widths=PRODUCTS.widths,
)
TARGET_FEED = Table(
    "target_feed",
    dict(line_id=ID, agent_id=ID, target_year=DATE, target_amount=FEED_MONEY),
    key=("line_id",),
    required=TARGETS.required,
    parents=TARGETS.parents,
)
SALES_FEED = Table(
    "sales_feed",
    dict(
        line_id=ID,
        batch_id=ID,
        received_at=TIME,
        sale_ts=TEXT,
        agent_id=ID,
        product_id=ID,
        quantity=TEXT,
        unit_price=TEXT,
    ),
    key=("line_id",),
    required=SALES.required,
    parents=SALES.parents,
)
CORRECTIONS = Table(
    "sale_corrections",
    dict(change_id=ID, changed_at=TIME, change_kind=TEXT, **SALES.columns),
    key=("change_id",),
    parents=SALES.parents,
)
LOGINS = Table(
    "login_requests",
    dict(
        request_id=ID,
        requested_at=TIME,
        client_addr=TEXT,
        user_name=TEXT,
        credential=TEXT,
        judged_hostile="boolean",
    ),
    key=("request_id",),
)
PAGE_VIEWS = Table(
    "dashboard_requests",
    dict(request_id=ID, requested_at=TIME, client_addr=TEXT, user_name=TEXT),
    key=("request_id",),
)
TEMPLATES = Table(
    "report_templates",
    dict(template_name=TEXT, template_text=TEXT),
    key=("template_name",),
)
TRANSLITERATIONS = Table(
    "letter_spellings",
    dict(letter=TEXT, plain_text=TEXT, digraph_text=TEXT),
    key=("letter",),
)

FEEDS = (ROSTER, PRODUCT_FEED, TARGET_FEED, SALES_FEED, CORRECTIONS)
INPUT_TABLES = (
    *STORED_TABLES,
    *FEEDS,
    LOGINS,
    PAGE_VIEWS,
    TEMPLATES,
    BRANCH_ROSTER,
    TRANSLITERATIONS,
)
