"""Detailed breakdowns of the dashboard's weighted discount metric."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.functions.money import (
    as_total,
    list_amount,
    net_amount,
    sale_discount,
    weighted_discount,
)
from tallyboard.functions.text import normalize_text
from tallyboard.functions.times import timestamp_literal
from tallyboard.operators.joins import asof_join, lookup, union_all
from tallyboard.plans.amounts import (
    amount_sums,
    is_discount_computable,
    read_sales_with_list_price,
)
from tallyboard.plans.loading.products import get_latest_feed_prices
from tallyboard.schema import PRODUCT_FEED, PRODUCTS, SALES
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def discount_bands(spark: SparkSession, location: Location) -> DataFrame:
    """Return the sale count, share and total discount amount per agent, year and discount band."""
    unit_price = F.col("unit_price")
    list_price = F.col("list_price")
    band = (
        F.when(list_price <= 0, "no_list_price")
        .when(unit_price > list_price, "surcharge")
        .when(unit_price == list_price, "list_price")
        .when(unit_price >= list_price * Decimal("0.95"), "up_to_5")
        .when(unit_price >= list_price * Decimal("0.9"), "up_to_10")
        .otherwise("over_10")
    )
    agent_year_window = Window.partitionBy("agent_id", "sale_year")
    return (
        read_sales_with_list_price(spark, location)
        .filter(F.col("quantity") > 0)
        .groupBy("agent_id", F.year("sale_ts").alias("sale_year"), band.alias("band"))
        .agg(
            F.count("*").alias("sale_count"),
            as_total(F.sum(list_amount() - net_amount())).alias("given_away"),
        )
        .withColumn(
            "share", F.col("sale_count") / F.sum("sale_count").over(agent_year_window)
        )
    )


def approx_discount_quantiles(
    spark: SparkSession, location: Location, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate each agent's p50, p90 and p99 discount, with a relative rank error of 1 / ``accuracy``.

    Each task emits one bounded-size sketch per agent, so sales rows are never shuffled by agent.
    """
    quantiles = F.percentile_approx(sale_discount(), list(QUANTILES.values()), accuracy)
    return (
        read_sales_with_list_price(spark, location)
        .filter(is_discount_computable())
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("sale_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def discount_at_historic_price(spark: SparkSession, location: Location) -> DataFrame:
    """Compute each agent's yearly discount against both point-in-time and current list prices.

    A sale that predates all of its product's prices in the catalogue feed falls back to the current
    price; ``fallback_count`` counts these sales.
    """
    store = Store(spark, location)
    catalogue = store.read(PRODUCTS).select(
        "product_id", normalize_text("sku").alias("sku_key"), "list_price"
    )
    feed_prices = get_latest_feed_prices(store.read(PRODUCT_FEED)).withColumnsRenamed(
        {"effective_at": "sale_ts", "list_price": "price_then"}
    )
    # A sentinel row at date.min lets one as-of join return both prices for every known product.
    price_sources = [
        lookup(feed_prices, catalogue, ["sku_key"]),
        catalogue.withColumn("sale_ts", timestamp_literal(date.min)),
    ]
    price_history = materialize(union_all(price_sources).drop("sku_key"))
    sales_with_prices = (
        asof_join(store.read(SALES), price_history, ["product_id"], "sale_ts", "price")
        .filter(F.isnotnull("price"))
        .select(*SALES.columns, "price.price_then", "price.list_price")
    )
    return (
        sales_with_prices.groupBy("agent_id", F.year("sale_ts").alias("sale_year"))
        .agg(
            F.count("*").alias("sale_count"),
            F.count_if(F.isnull("price_then")).alias("fallback_count"),
            F.sum(F.col("quantity") * F.coalesce("price_then", "list_price")).alias(
                "listed_then"
            ),
            *amount_sums(),
        )
        .select(
            "agent_id",
            "sale_year",
            "sale_count",
            "fallback_count",
            as_total("sales").alias("sales"),
            weighted_discount("listed_then", "sales").alias("discount_then"),
            weighted_discount("listed", "sales").alias("discount_now"),
        )
    )
