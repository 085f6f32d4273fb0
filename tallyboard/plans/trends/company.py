"""Company-wide sales aggregated by calendar period."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.money import as_total, weighted_discount
from tallyboard.functions.times import date_literal, day_of
from tallyboard.plans.amounts import (
    amount_sums,
    read_sales_with_list_price,
    subtotal_sums,
)
from tallyboard.schema import COUNT, DATE, SALES, Table
from tallyboard.sources.store import Location, Store

LABEL_PATTERNS = {
    "month": "yyyy-MM",
    "quarter": "yyyy-'Q'Q",
    "year": "yyyy",
    "all": "'all'",
}

# Entities with distinct count estimates, mapped to their key columns.
REACH_SUBJECTS = {
    "agent": ("agent_id",),
    "product": ("product_id",),
    "pair": ("agent_id", "product_id"),
}
REACH_SKETCHES = Table(
    "sales_reach_sketches",
    dict(month_start=DATE, sale_count=COUNT, **dict.fromkeys(REACH_SUBJECTS, "binary")),
    key=("month_start",),
)

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def _month_start() -> Column:
    return F.trunc(day_of("sale_ts"), "month").alias("month_start")


def _period_label(grain: str, month_col: str = "month_start") -> Column:
    """Return the label of the period containing ``month_col`` at the given grain."""
    return F.date_format(month_col, LABEL_PATTERNS[grain])


def calendar_rollup(spark: SparkSession, location: Location) -> DataFrame:
    """Roll up exact sales, discount, basket and agent counts by month, quarter, year and all time.

    Each agent is counted only in their first active month of each period. This makes the distinct
    count additive, so only one row per month needs to be exploded to the coarser grains.
    """
    sales_aggs = (F.sum("sale_count").alias("sale_count"), *subtotal_sums())
    rollup_aggs = (F.sum("basket_count").alias("basket_count"), *sales_aggs)
    prev_active_month = F.lag("month_start").over(
        Window.partitionBy("agent_id").orderBy("month_start")
    )
    period_structs = (
        F.struct(
            _period_label(grain).alias("period_label"),
            F.count_if(
                ~_period_label(grain).eqNullSafe(_period_label(grain, "month_before"))
            ).alias("entrants"),
        )
        for grain in LABEL_PATTERNS
    )
    monthly_df = (
        read_sales_with_list_price(spark, location)
        .groupBy("agent_id", "sale_ts")
        .agg(F.count("*").alias("sale_count"), *amount_sums())
        .groupBy("agent_id", _month_start())
        .agg(F.count("*").alias("basket_count"), *sales_aggs)
        .withColumn("month_before", prev_active_month)
        .groupBy("month_start")
        .agg(F.array(*period_structs).alias("periods"), *rollup_aggs)
    )
    return (
        monthly_df.select("*", F.inline("periods"))
        .groupBy("period_label")
        .agg(F.sum("entrants").alias("agent_count"), *rollup_aggs)
        .select(
            "period_label",
            "sale_count",
            "agent_count",
            "basket_count",
            as_total("sales").alias("sales"),
            weighted_discount("listed", "sales").alias("discount_percent"),
        )
    )


def approx_sales_reach(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate distinct agents, products and their pairs with sales per month, year and all time.

    Monthly HyperLogLog sketches are written to the ``sales_reach_sketches`` table so that
    ``sales_reach_between`` can query any range of months without rescanning the sales.
    """
    store = Store(spark, location)
    sketch_aggs = (
        F.hll_sketch_agg(F.xxhash64(*key_cols), SKETCH_BITS).alias(entity)
        for entity, key_cols in REACH_SUBJECTS.items()
    )
    sale_count = F.count("*").alias("sale_count")
    sketches_df = (
        store.read(SALES).groupBy(_month_start()).agg(sale_count, *sketch_aggs)
    )
    labels = F.array(*(_period_label(grain) for grain in ("month", "year", "all")))
    labelled_df = store.replace(REACH_SKETCHES, sketches_df).withColumn(
        "period_label", F.explode(labels)
    )
    return labelled_df.groupBy("period_label").agg(*_reach_estimates())


def sales_reach_between(
    spark: SparkSession, location: Location, *, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct counts for a month range from sketches saved by ``approx_sales_reach``."""
    start, end = (date_literal(day.replace(day=1)) for day in (first_month, last_month))
    sketches_df = Store(spark, location).read(REACH_SKETCHES)
    return sketches_df.filter(F.col("month_start").between(start, end)).agg(
        *_reach_estimates()
    )


def _reach_estimates() -> list[Column]:
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(entity)).alias(f"{entity}_estimate")
        for entity in REACH_SUBJECTS
    )
    return [F.coalesce(F.sum("sale_count"), F.lit(0)).alias("sale_count"), *estimates]
