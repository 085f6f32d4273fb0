"""Regression models for agent effects on discounts and discount effects on quantity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import sale_discount
from tallyboard.operators.effects import fit_two_way_effects
from tallyboard.plans.amounts import is_discount_computable, read_sales_with_list_price
from tallyboard.sources.store import Location


def _read_plausible_sales(spark: SparkSession, location: Location) -> DataFrame:
    """Read sales with a ``discount`` from 0 to 50%, to exclude mistyped prices from the models."""
    unit_price = F.col("unit_price")
    list_price = F.col("list_price")
    return (
        read_sales_with_list_price(spark, location)
        .filter(
            is_discount_computable()
            & (unit_price <= list_price)
            & (unit_price * 2 >= list_price)
        )
        .withColumn("discount", sale_discount())
    )


def discount_response(
    spark: SparkSession, location: Location, *, min_sales: int = 30
) -> DataFrame:
    """Fit a least-squares regression of log quantity on discount for each product."""
    log_quantity = F.ln("quantity")
    has_variance = [F.min(name) < F.max(name) for name in ("unit_price", "quantity")]
    return (
        _read_plausible_sales(spark, location)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.regr_intercept(log_quantity, "discount").alias("intercept"),
            F.regr_slope(log_quantity, "discount").alias("slope"),
            F.try_divide(F.var_pop("discount"), F.var_pop(log_quantity)).alias(
                "variance_ratio"
            ),
            (has_variance[0] & has_variance[1]).alias("varies"),
        )
        .filter(F.col("varies") & (F.col("sale_count") >= min_sales))
        .withColumn("r_squared", F.col("slope") ** 2 * F.col("variance_ratio"))
        .drop("variance_ratio", "varies")
    )


def agent_discount_effects(
    spark: SparkSession,
    location: Location,
    *,
    penalty: float = 20.0,
    tolerance: float = 0.04
) -> DataFrame:
    """Estimate each agent's effect on discounts in percentage points, controlling for product.

    Agent and product effects are fitted jointly, so selling commonly discounted products does not
    inflate an agent's effect. ``penalty`` shrinks effects towards 0, equivalent to adding that many
    average sales. Each estimate is guaranteed to be within ``tolerance`` of the optimum.
    """
    sales = _read_plausible_sales(spark, location)
    effects = fit_two_way_effects(
        sales, "agent_id", "product_id", "discount", penalty, tolerance
    )
    return effects.withColumnsRenamed(
        {"count": "sale_count", "mean": "mean_discount", "effect": "agent_effect"}
    )
