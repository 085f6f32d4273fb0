"""Sales target planning and allocation."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import BASE_TARGET, PLAN_YEAR, REPORT_YEAR, YEARLY_GROWTH
from tallyboard.functions.money import (
    as_total,
    net_amount,
    ratio,
    as_intermediate_decimal,
)
from tallyboard.functions.times import date_literal
from tallyboard.operators.ordered import with_running_aggregates, running_sum
from tallyboard.plans.dashboard.periods import period_window
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.schema import AGENTS, SALES, TARGETS, days_in_year
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

_PLANNED_AMOUNT_TYPE = "decimal(18,2)"


def plan_targets(
    spark: SparkSession,
    location: Location,
    *,
    year: int = PLAN_YEAR,
    base: Decimal = BASE_TARGET,
    growth: Decimal = YEARLY_GROWTH,
    periods: int = 3,
) -> DataFrame:
    """Overwrite all targets with ``periods`` annual ones per agent, growing to ``base`` in ``year``.

    Amounts are rounded down to whole numbers. They are computed with ``Fraction`` because
    floating-point error would floor an exact quotient such as 115762.5 / 1.05**3 to 99999.
    """
    if periods < 1 or growth <= 0:
        raise ValueError("periods and growth must be positive")
    schedule = []
    for years_before in range(periods):
        amount = floor(Fraction(str(base)) / Fraction(str(growth)) ** years_before)
        start_date = date_literal(date(year - years_before, 1, 1))
        schedule.append(
            F.struct(
                start_date.alias("target_year"), F.lit(amount).alias("target_amount")
            )
        )
    store = Store(spark, location)
    planned_df = store.read(AGENTS).select("agent_id", F.inline(F.array(*schedule)))
    return ArchivableTable(store, TARGETS).replace(planned_df)


def roll_targets_forward(
    spark: SparkSession,
    location: Location,
    *,
    year: int = PLAN_YEAR + 1,
    growth: Decimal = YEARLY_GROWTH,
) -> DataFrame:
    """Return the stored targets plus planned ones for each agent's missing years through ``year``.

    Each planned target is the previous year's times ``growth``, rounded down to a whole number.
    """

    def apply_growth(amount: Column, _: Column) -> Column:
        return F.floor(amount * Decimal(str(growth))).cast(_PLANNED_AMOUNT_TYPE)

    stored_df = (
        Store(spark, location)
        .read(TARGETS)
        .withColumnRenamed("target_year", "from_date")
    )
    gap_end_year = F.least(
        F.year(F.lead("from_date").over(period_window())) - 1, F.lit(year)
    )
    missing_year_count = F.greatest(gap_end_year - F.year("from_date"), F.lit(0))
    exploded_df = stored_df.withColumn("free_years", missing_year_count).withColumn(
        "step", F.explode(F.sequence(F.lit(0), "free_years"))
    )
    is_planned = F.col("step") > 0
    planned_start = F.make_date(F.year("from_date") + F.col("step"), F.lit(1), F.lit(1))
    stored_amount = F.col("target_amount").cast(_PLANNED_AMOUNT_TYPE)
    return exploded_df.select(
        "agent_id",
        F.when(is_planned, planned_start)
        .otherwise(F.col("from_date"))
        .alias("target_year"),
        F.aggregate(F.array_repeat("step", "step"), stored_amount, apply_growth).alias(
            "target_amount"
        ),
        is_planned.alias("is_planned"),
    )


def allocate_company_target(
    spark: SparkSession,
    location: Location,
    *,
    year: int = REPORT_YEAR,
    growth: Decimal = YEARLY_GROWTH,
    lowest: Decimal = Decimal("0.9"),
    highest: Decimal = Decimal("1.25"),
) -> DataFrame:
    """Allocate ``growth`` times the total target for ``year`` in proportion to that year's sales.

    Each allocation is clamped between ``lowest`` and ``highest`` times the agent's old target. If
    the bounds make the total infeasible, every agent with sales gets their upper bound.
    """
    if not 0 <= lowest <= min(growth, highest):
        raise ValueError(
            "the lower limit must lie between 0 and both growth and the upper limit"
        )
    store = Store(spark, location)
    agent_sales_df = (
        store.read(SALES, days_in_year(year))
        .groupBy("agent_id")
        .agg(F.sum(net_amount()).alias("sales"))
    )
    agents_df = materialize(
        store.read(TARGETS)
        .filter(F.col("target_year") == date_literal(date(year, 1, 1)))
        .filter(F.col("target_amount") > 0)
        .join(agent_sales_df, "agent_id", "left")
        .select(
            "agent_id",
            F.col("target_amount").alias("old_target"),
            as_total(F.greatest("sales", F.lit(0))).alias("sales"),
        )
    )
    desired_target, lower_bound, upper_bound = (
        F.col("old_target") * multiplier for multiplier in (growth, lowest, highest)
    )
    factor = _solve_scaling_factor(agents_df, desired_target, lower_bound, upper_bound)
    new_target = F.least(F.greatest(factor * F.col("sales"), lower_bound), upper_bound)
    return agents_df.withColumn("new_target", new_target.cast("double"))


def _solve_scaling_factor(
    agents_df: DataFrame,
    desired_target: Column,
    lower_bound: Column,
    upper_bound: Column,
) -> Column:
    """Find f such that ``f * sales``, clamped per agent, has the same sum as ``desired_target``.

    The total allocated above the lower bounds is a non-decreasing, piecewise linear function of f,
    with a breakpoint wherever an agent leaves the lower bound or reaches the upper bound. Running
    sums over the breakpoints give each segment's slope and intercept. The solution lies on the
    last segment whose starting value does not exceed the amount to allocate.
    """
    sales = as_intermediate_decimal("sales")

    def build_breakpoint(bound: Column, sign: int) -> Column:
        return F.struct(
            ratio(bound, sales).alias("factor"),
            (sales * sign).alias("slope_change"),
            (bound * -sign).alias("level_change"),
        )

    breakpoints_df = agents_df.filter(sales > 0).select(
        F.inline(
            F.array(build_breakpoint(lower_bound, 1), build_breakpoint(upper_bound, -1))
        )
    )
    segments_df = with_running_aggregates(
        breakpoints_df.groupBy("factor").agg(
            F.sum("slope_change").alias("slope_change"),
            F.sum("level_change").alias("level_change"),
        ),
        [],
        ["factor"],
        {"slope": running_sum("slope_change"), "level": running_sum("level_change")},
        spread_like=breakpoints_df,
    )
    (amount_to_allocate,) = agents_df.agg(
        F.sum(desired_target - lower_bound).cast("double")
    ).first()
    remaining = F.lit(amount_to_allocate) - F.col("level")
    is_candidate_segment = F.col("factor") * F.col("slope") <= remaining
    solution = F.coalesce(ratio(remaining, "slope"), "factor")
    (factor,) = (
        segments_df.filter(is_candidate_segment)
        .agg(F.max_by(solution, "factor"))
        .first()
    )
    return F.lit(factor or 0.0)
