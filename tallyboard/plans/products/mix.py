"""Product mix and price-volume variance analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import (
    as_total,
    list_amount,
    net_amount,
    zero_if_null,
    ratio,
    weighted_discount,
    as_intermediate_decimal,
)
from tallyboard.functions.text import normalize_text
from tallyboard.plans.amounts import subtotal_sums
from tallyboard.schema import PRODUCTS, SALES
from tallyboard.sources.store import Location, Store

# Cube dimensions, mapped to their one-letter codes in ``grouped_by``.
DIMENSIONS = {"sale_year": "y", "color": "c", "product_size": "s"}


def aggregate_by_product_year(sales: DataFrame) -> DataFrame:
    """Return total ``quantity`` and ``sales`` per product and ``sale_year``."""
    return sales.groupBy("product_id", F.year("sale_ts").alias("sale_year")).agg(
        F.sum("quantity").alias("quantity"), F.sum(net_amount()).alias("sales")
    )


def product_mix_cube(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate quantity, sales and discount by year, colour and size, including all subtotals.

    ``grouped_by`` distinguishes a rolled-up dimension from one whose value is null.
    """
    store = Store(spark, location)
    aggregates = (F.sum("quantity").alias("quantity"), *subtotal_sums())
    base_totals = (
        aggregate_by_product_year(store.read(SALES))
        .join(store.read(PRODUCTS), "product_id")
        .withColumns(
            dict(
                color=normalize_text("color"),
                product_size=normalize_text("product_size"),
                listed=list_amount(),
            )
        )
        .groupBy(*DIMENSIONS)
        .agg(*aggregates)
    )
    grouping_codes = (
        F.when(F.grouping(name) == 0, code).otherwise("-")
        for name, code in DIMENSIONS.items()
    )
    return (
        base_totals.cube(*DIMENSIONS)
        .agg(F.concat(*grouping_codes).alias("grouped_by"), *aggregates)
        .select(
            "grouped_by",
            *DIMENSIONS,
            F.col("quantity").cast("decimal(38,2)"),
            as_total("sales").alias("sales"),
            weighted_discount("listed", "sales").alias("discount_percent"),
        )
    )


def price_volume_bridge(spark: SparkSession, location: Location) -> DataFrame:
    """Decompose each product's year-over-year change in sales into volume and price effects.

    Without a positive quantity in both years there is no average price to compare, so the whole
    change is attributed to ``other_effect``.
    """

    def get_year_total(name: str, years_ago: int) -> Column:
        return zero_if_null(F.max(F.when(F.col("age") == years_ago, F.col(name))))

    yearly_totals = (
        aggregate_by_product_year(Store(spark, location).read(SALES))
        .withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy("product_id", (F.col("sale_year") + F.col("age")).alias("sale_year"))
        .agg(
            get_year_total("sales", 0).alias("sales"),
            get_year_total("sales", 1).alias("prev_sales"),
            get_year_total("quantity", 0).alias("quantity"),
            get_year_total("quantity", 1).alias("prev_quantity"),
        )
    )
    sales = as_intermediate_decimal("sales")
    prev_sales = as_intermediate_decimal("prev_sales")
    quantity = F.col("quantity")
    prev_quantity = F.col("prev_quantity")
    sales_change = (sales - prev_sales).cast("double")
    volume_effect = (quantity - prev_quantity) * ratio(prev_sales, prev_quantity)
    # Decimals give exactly 0 for an unchanged average price, and overflow only for very large amounts.
    price_numerator = F.try_subtract(
        F.try_multiply(sales, prev_quantity), F.try_multiply(prev_sales, quantity)
    )
    price_effect = F.coalesce(
        ratio(price_numerator, prev_quantity), sales_change - volume_effect
    )
    is_comparable = (quantity > 0) & (prev_quantity > 0)
    return yearly_totals.select(
        "product_id",
        "sale_year",
        as_total(sales).alias("sales"),
        as_total(prev_sales).alias("prev_sales"),
        F.when(is_comparable, volume_effect).otherwise(0.0).alias("volume_effect"),
        F.when(is_comparable, price_effect).otherwise(0.0).alias("price_effect"),
        F.when(is_comparable, 0.0).otherwise(sales_change).alias("other_effect"),
    )
