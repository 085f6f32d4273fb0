"""Dashboard metrics per agent and period: sales against target, previous-period sales and discount."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import CLOSING_TIME, WARN_RATIO
from tallyboard.functions.money import (
    as_total,
    zero_if_null,
    status_color,
    weighted_discount,
)
from tallyboard.functions.times import day_of, timestamp_literal
from tallyboard.operators.ordered import top_per_group
from tallyboard.plans.amounts import amount_sums, subtotal_sums
from tallyboard.plans.dashboard.periods import (
    open_end_date,
    period_window,
    build_periods,
    is_shown_at,
    within_period,
)
from tallyboard.plans.database import SalesDatabase
from tallyboard.schema import DATE, ID, MONEY, STARTS_ON_NEW_YEAR, TEXT, TOTAL, Table
from tallyboard.sources.store import Location

DASHBOARD = Table(
    "sales_dashboard",
    dict(
        agent_id=ID,
        user_name=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        from_date=DATE,
        to_date=DATE,
        target_amount=MONEY,
        sales=TOTAL,
        sales_prev_year=TOTAL,
        discount_percent="double",
    ),
    key=("agent_id", "from_date"),
)


def compute_period_totals(targets: DataFrame, priced_sales: DataFrame) -> DataFrame:
    """Compute each period's ``sale_count`` and its ``sales`` and ``listed`` totals (null if no sales).

    Sales are pre-aggregated before the range join, so even the largest agent contributes only a
    few rows: one per year if all periods start on 1 January, otherwise one per day.
    """
    sale_date = day_of("sale_ts")
    all_yearly = targets.agg(F.bool_and(F.expr(STARTS_ON_NEW_YEAR))).scalar()
    bucket_date = F.when(
        all_yearly & (sale_date < open_end_date()), F.trunc(sale_date, "year")
    ).otherwise(sale_date)
    subtotals = (
        priced_sales.withColumn("counted_on", bucket_date)
        .groupBy(F.col("agent_id").alias("seller_id"), "counted_on")
        .agg(*amount_sums(), F.count("*").alias("sale_count"))
    )
    periods = build_periods(targets)
    join_condition = (F.col("agent_id") == F.col("seller_id")) & within_period(
        "counted_on"
    )
    by_period = periods.join(subtotals, join_condition, "left").groupBy(
        *periods.columns
    )
    return by_period.agg(
        *subtotal_sums(), zero_if_null(F.sum("sale_count")).alias("sale_count")
    )


def with_comparisons(totals: DataFrame) -> DataFrame:
    """Add the discount and previous-period sales (0 for the first period, null after an empty one)."""
    return totals.withColumns(
        {
            "sales_prev_year": F.lag("sales", 1, 0).over(period_window()),
            "discount_percent": weighted_discount("listed", "sales"),
        }
    )


def compute_period_metrics(database: SalesDatabase) -> DataFrame:
    """Compute the dashboard columns, plus ``listed`` and ``sale_count``, per known agent and period."""
    totals = compute_period_totals(database.targets, database.product_sales())
    return with_comparisons(totals).join(database.agents.drop("credential"), "agent_id")


def get_metrics_as_of(database: SalesDatabase, as_of: datetime) -> DataFrame:
    """Return each agent's ``compute_period_metrics`` row for the period displayed at ``as_of``."""
    matching_periods = compute_period_metrics(database).filter(
        is_shown_at(timestamp_literal(as_of))
    )
    return top_per_group(
        matching_periods, ["agent_id"], ["-from_date"], 1, "_rank"
    ).drop("_rank")


def sales_dashboard(spark: SparkSession, location: Location) -> DataFrame:
    """Return sales against target, previous-period sales and discount for every agent and period.

    The discount compares the period's sales with their value at current list prices. The result
    is also registered as the temporary view ``sales_dashboard``.
    """
    dashboard = DASHBOARD.conform(
        compute_period_metrics(SalesDatabase.read(spark, location))
    )
    dashboard.createOrReplaceTempView(DASHBOARD.name)
    return dashboard


def current_dashboard(
    spark: SparkSession,
    location: Location,
    *,
    as_of: datetime | None = None,
    user_name: str | None = None,
) -> DataFrame:
    """Return the dashboard row effective at ``as_of`` (default: now), for every agent or one user.

    The timestamp only selects the period. Later sales within that period are still included.
    """
    database = SalesDatabase.read(spark, location).of_user(user_name)
    return DASHBOARD.conform(get_metrics_as_of(database, as_of or datetime.now()))


def closing_dashboard(spark: SparkSession, location: Location) -> DataFrame:
    """Return each agent's dashboard row effective at the close of the reporting year."""
    return current_dashboard(spark, location, as_of=CLOSING_TIME)


def target_status(
    spark: SparkSession, location: Location, *, warn_ratio: Decimal | None = WARN_RATIO
) -> DataFrame:
    """Classify each period: red below ``warn_ratio`` of its target, green if met, otherwise orange."""
    return compute_period_metrics(SalesDatabase.read(spark, location)).select(
        "agent_id",
        "from_date",
        "target_amount",
        as_total(zero_if_null("sales")).alias("sales"),
        status_color("sales", "target_amount", warn_ratio).alias("status"),
    )
