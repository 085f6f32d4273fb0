"""Target attainment reports for sales agents."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.defaults import WARN_RATIO
from tallyboard.functions.money import (
    INTERMEDIATE_DECIMAL_TYPE,
    as_total,
    zero_if_null,
    rounded_percent,
    status_color,
    as_intermediate_decimal,
)
from tallyboard.operators.joins import lookup
from tallyboard.operators.ordered import with_running_aggregates, running_sum
from tallyboard.plans.dashboard.figures import target_status
from tallyboard.plans.dashboard.periods import period_window
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location

_LEDGER_ENTRY = f"""struct<
    from_date: date, sales: {INTERMEDIATE_DECIMAL_TYPE},
    carried_in: {INTERMEDIATE_DECIMAL_TYPE}, due_amount: {INTERMEDIATE_DECIMAL_TYPE}, shortfall: {INTERMEDIATE_DECIMAL_TYPE}
>"""


def attainment_leaderboard(spark: SparkSession, location: Location) -> DataFrame:
    """Rank agents by target attainment percentage within each target year.

    Agents with the same rounded percentage get the same rank and decile.
    """
    attainment = rounded_percent("sales", "target_amount").alias("attainment_percent")
    attainment_df = materialize(
        target_status(spark, location)
        .filter(F.col("target_amount") > 0)
        .select("from_date", "agent_id", attainment)
    )
    rank_keys = ["from_date", "attainment_percent"]
    ranks_df = with_running_aggregates(
        attainment_df.groupBy(*rank_keys).agg(F.count("*").alias("tied")),
        ["from_date"],
        ["-attainment_percent"],
        {"at_least_as_good": running_sum("tied")},
        spread_like=attainment_df,
    ).select(
        *rank_keys, (F.col("at_least_as_good") - F.col("tied") + 1).alias("rank_no")
    )
    agent_counts_df = attainment_df.groupBy("from_date").agg(
        F.count("*").alias("field_size")
    )
    return lookup(
        lookup(attainment_df, ranks_df, rank_keys), agent_counts_df, ["from_date"]
    ).withColumn("decile", F.expr("int(1 + 10 * (rank_no - 1) DIV field_size)"))


def status_transitions(
    spark: SparkSession, location: Location, *, warn_ratio: Decimal = WARN_RATIO
) -> DataFrame:
    """Count agents by previous and current status for each target period."""
    prev_status = F.lag("status", 1, "none").over(period_window())
    prev_status_window = Window.partitionBy("from_date", "prev_status")
    return (
        target_status(spark, location, warn_ratio=warn_ratio)
        .withColumn("prev_status", prev_status)
        .groupBy("from_date", "prev_status", "status")
        .agg(F.count("*").alias("agent_count"))
        .withColumn(
            "share",
            F.col("agent_count") / F.sum("agent_count").over(prev_status_window),
        )
    )


def carry_over_shortfall(
    spark: SparkSession, location: Location, *, carry_limit: Decimal = Decimal("0.5")
) -> DataFrame:
    """Compute each period's status with the agent's previous shortfall added to the target.

    The carryover is capped at ``carry_limit`` times the target it is added to, and a surplus is
    never carried over. Each period depends on the previous one, so an agent's periods are
    collected into an array and folded in order. The calendar bounds the array's size.
    """
    period = F.struct(
        "from_date", "target_amount", as_intermediate_decimal("sales").alias("sales")
    )
    carryover_entries = F.aggregate(
        "periods",
        F.array().cast(f"array<{_LEDGER_ENTRY}>"),
        lambda acc, period: F.array_append(acc, _next_entry(acc, period, carry_limit)),
    )
    return (
        target_status(spark, location)
        .groupBy("agent_id")
        .agg(F.sort_array(F.collect_list(period)).alias("periods"))
        .select("agent_id", F.inline(carryover_entries))
        .select(
            "agent_id",
            "from_date",
            *(
                as_total(name).alias(name)
                for name in ("carried_in", "due_amount", "shortfall")
            ),
            status_color("sales", "due_amount").alias("status"),
        )
    )


def _next_entry(entries: Column, period: Column, carry_limit: Decimal) -> Column:
    prev_shortfall = zero_if_null(F.try_element_at(entries, F.lit(-1))["shortfall"])
    max_carryover = F.greatest(period["target_amount"] * carry_limit, F.lit(0))
    carryover = F.least(prev_shortfall, max_carryover)
    due_amount = period["target_amount"] + carryover
    shortfall = F.greatest(due_amount - period["sales"], F.lit(0))
    entry = F.struct(
        period["from_date"], period["sales"], carryover, due_amount, shortfall
    )
    return entry.cast(_LEDGER_ENTRY)
