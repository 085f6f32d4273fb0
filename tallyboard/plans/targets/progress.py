"""Cumulative sales progress against targets within each period."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.defaults import WARN_RATIO
from tallyboard.functions.money import (
    as_total,
    net_amount,
    zero_if_null,
    ratio,
    as_intermediate_decimal,
)
from tallyboard.operators.joins import lookup
from tallyboard.operators.ordered import with_running_aggregates, running_sum
from tallyboard.plans.dashboard.periods import build_periods, within_period
from tallyboard.schema import SALES, TARGETS
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store


def target_pacing(spark: SparkSession, location: Location) -> DataFrame:
    """Compare year-to-date sales with the prorated target for each month of its calendar year.

    The target is prorated evenly over the days of the year.
    """
    store = Store(spark, location)
    monthly_sales_df = (
        store.read(SALES)
        .groupBy(
            "agent_id",
            F.year("sale_ts").alias("year"),
            F.month("sale_ts").alias("month_no"),
        )
        .agg(F.sum(net_amount()).alias("sold"))
    )
    target_months_df = store.read(TARGETS).select(
        "*",
        F.year("target_year").alias("year"),
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_no"),
    )
    ytd_window = Window.partitionBy(*TARGETS.key).orderBy("month_no")
    pacing_df = target_months_df.join(
        monthly_sales_df, ["agent_id", "year", "month_no"], "left"
    ).withColumns(
        {
            "year_to_date": as_total(zero_if_null(F.sum("sold").over(ytd_window))),
            "days_gone": F.dayofyear(
                F.last_day(F.make_date("year", "month_no", F.lit(1)))
            ),
            "days_in_year": F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))),
        }
    )
    scaled_target = F.col("target_amount") * F.col("days_gone")
    scaled_sales = as_intermediate_decimal("year_to_date") * F.col("days_in_year").cast(
        "smallint"
    )
    return pacing_df.select(
        *TARGETS.key,
        "month_no",
        as_total(zero_if_null("sold")).alias("month_sales"),
        "year_to_date",
        ratio(scaled_target, "days_in_year").alias("due_amount"),
        (scaled_sales >= scaled_target).alias("on_pace"),
    )


def target_reached_at(
    spark: SparkSession, location: Location, *, warn_ratio: Decimal = WARN_RATIO
) -> DataFrame:
    """Find when each period's cumulative sales first reached the warning threshold and the target.

    Also flags periods whose total later dropped below the target. The warning threshold is
    ``warn_ratio`` times the target. Sales with the same timestamp are summed first.
    """
    store = Store(spark, location)
    targets_df = store.read(TARGETS)
    sales_by_ts_df = (
        store.read(SALES)
        .groupBy("agent_id", "sale_ts")
        .agg(F.sum(net_amount()).alias("amount"))
    )
    joined_df = lookup(
        sales_by_ts_df,
        build_periods(targets_df),
        ["agent_id"],
        where=within_period("sale_ts"),
    )
    period_sales_df = materialize(
        joined_df.withColumnRenamed("from_date", "target_year").drop("to_date")
    )
    running_totals_df = with_running_aggregates(
        period_sales_df, TARGETS.key, ["sale_ts"], {"total": running_sum("amount")}
    )

    total = as_intermediate_decimal("total")
    target = F.col("target_amount")
    sale_ts = F.col("sale_ts")
    milestones_df = running_totals_df.groupBy(*TARGETS.key).agg(
        F.min(F.when(total >= target * warn_ratio, sale_ts)).alias("near_at"),
        F.min(F.when(total >= target, sale_ts)).alias("reached_at"),
        F.max(F.when(total < target, sale_ts)).alias("last_below_at"),
    )
    dropped_below_target = (F.col("last_below_at") > F.col("reached_at")).eqNullSafe(
        True
    )
    return targets_df.join(milestones_df, list(TARGETS.key), "left").select(
        *TARGETS.key, "near_at", "reached_at", dropped_below_target.alias("fell_back")
    )
