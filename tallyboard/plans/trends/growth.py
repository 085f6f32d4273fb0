"""Per-agent sales trends.

Each job first aggregates by agent and day, month or quarter, so window partition sizes are bounded
by the number of calendar periods regardless of an agent's sales volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.money import (
    as_total,
    net_amount,
    zero_if_null,
    ratio,
    weighted_discount,
    as_intermediate_decimal,
)
from tallyboard.functions.times import day_of
from tallyboard.plans.amounts import amount_sums, read_sales_with_list_price
from tallyboard.schema import SALES
from tallyboard.sources.store import Location, Store

TRAILING_DAYS = (30, 365)


def monthly_growth(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each agent's monthly sales with month-over-month and year-over-year growth."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    month_window = Window.partitionBy("agent_id").orderBy(month_index)

    def lag_sales(months: int) -> Column:
        return zero_if_null(
            F.first("sales").over(month_window.rangeBetween(-months, -months))
        )

    def compute_growth_percent(baseline_col: str) -> Column:
        delta = as_intermediate_decimal("sales") - as_intermediate_decimal(baseline_col)
        return F.when(F.col(baseline_col) > 0, 100 * ratio(delta, baseline_col))

    return (
        Store(spark, location)
        .read(SALES)
        .groupBy("agent_id", F.trunc(day_of("sale_ts"), "month").alias("month_start"))
        .agg(as_total(F.sum(net_amount())).alias("sales"))
        .withColumns(
            {"prev_month_sales": lag_sales(1), "year_ago_sales": lag_sales(12)}
        )
        .withColumns(
            {
                "month_growth_percent": compute_growth_percent("prev_month_sales"),
                "year_growth_percent": compute_growth_percent("year_ago_sales"),
            }
        )
    )


def trailing_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Compute trailing 30-day and 365-day sales and discount for each agent and day with sales."""
    day_window = Window.partitionBy("agent_id").orderBy("day_no")

    def compute_trailing_sum(name: str, days: int) -> Column:
        # Subtract two running totals, since Spark would recompute a sliding frame for every row.
        running_total, total_before_window = (
            as_intermediate_decimal(
                F.sum(name).over(
                    day_window.rangeBetween(Window.unboundedPreceding, end)
                )
            )
            for end in (0, -days)
        )
        return running_total - zero_if_null(total_before_window)

    trailing_sums = {
        f"{name}_{days}d": compute_trailing_sum(name, days)
        for name in ("sales", "listed")
        for days in TRAILING_DAYS
    }
    return (
        read_sales_with_list_price(spark, location)
        .groupBy("agent_id", F.unix_date(day_of("sale_ts")).alias("day_no"))
        .agg(*amount_sums())
        .withColumns(trailing_sums)
        .select(
            "agent_id",
            F.date_from_unix_date("day_no").alias("sale_date"),
            as_total("sales").alias("day_sales"),
            *(
                as_total(f"sales_{days}d").alias(f"sales_{days}d")
                for days in TRAILING_DAYS
            ),
            *(
                weighted_discount(f"listed_{days}d", f"sales_{days}d").alias(
                    f"discount_{days}d"
                )
                for days in TRAILING_DAYS
            ),
        )
    )


def agent_cohorts(spark: SparkSession, location: Location) -> DataFrame:
    """Compute quarterly retention and sales for agent cohorts, grouped by quarter of first sale."""
    quarterly_sales_df = (
        Store(spark, location)
        .read(SALES)
        .filter(F.col("quantity") > 0)
        .groupBy(
            "agent_id", F.trunc(day_of("sale_ts"), "quarter").alias("quarter_start")
        )
        .agg(F.sum(net_amount()).alias("sales"))
        .withColumn(
            "cohort_start", F.min("quarter_start").over(Window.partitionBy("agent_id"))
        )
    )
    quarters_since = F.round(
        F.months_between("quarter_start", "cohort_start") / 3
    ).cast("int")
    activity_df = quarterly_sales_df.groupBy(
        "cohort_start", quarters_since.alias("quarters_since")
    ).agg(F.count("*").alias("active_agents"), as_total(F.sum("sales")).alias("sales"))
    # All members are active in the cohort's first quarter, so the maximum is the cohort size.
    cohort_size = F.max("active_agents").over(Window.partitionBy("cohort_start"))
    return activity_df.select(
        "cohort_start",
        "quarters_since",
        cohort_size.alias("cohort_size"),
        "active_agents",
        "sales",
        (F.col("active_agents") / cohort_size).alias("active_share"),
    )
