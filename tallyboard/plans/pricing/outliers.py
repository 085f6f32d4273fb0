"""Detect per-product price outliers using the median absolute deviation (MAD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.joins import lookup
from tallyboard.operators.ordered import with_running_aggregates, running_sum
from tallyboard.schema import SALES
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store


def price_outliers(
    spark: SparkSession, location: Location, *, deviations: int = 5, min_sales: int = 10
) -> DataFrame:
    """Return sales whose price is an outlier for the product and may be a data entry error.

    An outlier differs from the product's median price by more than ``deviations`` times the MAD,
    and by more than 25%. Both medians are exact. They are computed from sale counts per price,
    which avoids sorting the individual sales.
    """
    sales = Store(spark, location).read(SALES).filter(F.col("quantity") > 0)
    counts = sales.groupBy("product_id", "unit_price").agg(F.count("*").alias("weight"))
    totals = counts.groupBy("product_id").agg(F.sum("weight").alias("total"))
    prices = materialize(
        lookup(counts, totals.filter(F.col("total") >= min_sales), ["product_id"])
    )

    deviation = F.abs(F.col("unit_price") - F.col("median_price"))
    medians = _get_weighted_median_rows(prices, "unit_price").selectExpr(
        "product_id", "unit_price AS median_price"
    )
    price_deviations = lookup(prices, materialize(medians), ["product_id"]).withColumn(
        "median_deviation", deviation
    )
    price_stats = _get_weighted_median_rows(
        price_deviations, "median_deviation"
    ).select("product_id", "median_price", "median_deviation")
    is_outlier = (deviation > F.col("median_deviation") * deviations) & (
        deviation * 4 > F.abs("median_price")
    )
    return lookup(sales, price_stats, ["product_id"], where=is_outlier).select(
        *SALES.key, "unit_price", "median_price", "median_deviation"
    )


def _get_weighted_median_rows(df: DataFrame, value_col: str) -> DataFrame:
    """Return each product's row where the cumulative weight, by ``value_col``, reaches half the total."""
    cumulative = with_running_aggregates(
        df, ["product_id"], [value_col], {"reached": running_sum("weight")}
    )
    median_rank = F.expr("(total + 1) DIV 2")
    return cumulative.filter(
        median_rank.between(F.col("reached") - F.col("weight") + 1, F.col("reached"))
    )
