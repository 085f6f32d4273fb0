"""Row-level sales checks: duplicate detection, return matching and audit sampling."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import SEED
from tallyboard.functions.draws import random_bits
from tallyboard.functions.money import net_amount
from tallyboard.functions.times import span
from tallyboard.operators.joins import lookup
from tallyboard.operators.ordered import (
    running_count,
    preceding_max,
    running_max,
    with_running_aggregates,
    running_sum,
    top_per_group,
)
from tallyboard.schema import SALES
from tallyboard.sources.store import Location, Store


def double_entries(
    spark: SparkSession, location: Location, *, seconds: int = 5
) -> DataFrame:
    """Find duplicate sales entered seconds apart, which the primary key cannot prevent.

    Otherwise identical sales belong to the same run while the gap between consecutive timestamps
    is at most ``seconds``. Every sale except the first in each run is returned.
    """
    sale_ts = F.col("sale_ts")
    max_gap = span(timedelta(seconds=seconds))
    is_run_start = F.isnull("previous_ts") | (sale_ts > F.col("previous_ts") + max_gap)
    runs = with_running_aggregates(
        Store(spark, location).read(SALES),
        ["agent_id", "product_id", "quantity", "unit_price"],
        ["sale_ts"],
        {"previous_ts": preceding_max(sale_ts), "position": running_count()},
        {
            "first_ts": running_max(F.when(is_run_start, sale_ts)),
            "first_position": running_max(F.when(is_run_start, F.col("position"))),
        },
    )
    return runs.filter(~is_run_start).select(
        *SALES.key,
        "first_ts",
        (F.col("position") - F.col("first_position")).alias("repeat_no"),
        net_amount().alias("amount"),
    )


def match_returns(
    spark: SparkSession, location: Location, *, days: int = 90
) -> DataFrame:
    """Match each return to the agent's latest prior sale of that product within ``days`` days.

    ``over_returned`` is true if the cumulative quantity returned since that sale exceeds its quantity.
    """
    sales = Store(spark, location).read(SALES)
    group_keys = ["agent_id", "product_id"]
    quantity = F.col("quantity")
    keys_with_returns = sales.filter(quantity < 0).select(*group_keys).distinct()
    sale = F.struct("sale_ts", "quantity", "unit_price", "returned")
    history = with_running_aggregates(
        lookup(sales, keys_with_returns, group_keys, "left_semi"),
        group_keys,
        ["sale_ts"],
        {"returned": running_sum(F.greatest(-quantity, F.lit(0)))},
        {"last_sale": running_max(F.when(quantity > 0, sale))},
        spread_like=sales,
    )
    is_recent = F.col("sale_ts") <= F.col("last_sale.sale_ts") + span(
        timedelta(days=days)
    )
    returns = history.filter(quantity < 0).withColumn(
        "original", F.when(is_recent, F.col("last_sale"))
    )
    returned_since_sale = F.col("returned") - F.col("original.returned")
    return returns.select(
        *SALES.key,
        "quantity",
        F.col("original.sale_ts").alias("original_ts"),
        F.col("original.quantity").alias("original_quantity"),
        (F.col("unit_price") - F.col("original.unit_price")).alias("price_difference"),
        (returned_since_sale > F.col("original.quantity")).alias("over_returned"),
    )


def audit_sample(
    spark: SparkSession, location: Location, *, size: int = 5, seed: int = SEED
) -> DataFrame:
    """Return a reproducible stratified random sample of ``size`` sales per agent and year.

    Each sampled row represents ``weight`` sales, so weighted sums estimate the population totals.
    """
    stratum_keys = ["agent_id", "sale_year"]
    sales = (
        Store(spark, location).read(SALES).withColumn("sale_year", F.year("sale_ts"))
    )
    stratum_counts = sales.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_count")
    )
    with_random_key = sales.withColumn("lot", random_bits(seed, "audit", *SALES.key))
    sampled = top_per_group(
        with_random_key, stratum_keys, ["lot", "sale_ts", "product_id"], size, "draw_no"
    )
    return sampled.join(stratum_counts, stratum_keys).select(
        *stratum_keys,
        "draw_no",
        "stratum_count",
        (F.col("stratum_count") / F.least("stratum_count", F.lit(size))).alias(
            "weight"
        ),
        "sale_ts",
        "product_id",
        "quantity",
        "unit_price",
    )
