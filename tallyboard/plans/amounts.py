"""Sales amounts at the price charged and at the current list price."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import list_amount, net_amount
from tallyboard.operators.joins import lookup
from tallyboard.plans.database import PRODUCT_SALES
from tallyboard.schema import PRODUCTS, SALES
from tallyboard.sources.store import Location, Store


def with_list_price(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's current ``list_price`` to each sale, dropping sales of unknown products."""
    return lookup(sales, products.select("product_id", "list_price"), ["product_id"])


def read_sales_with_list_price(spark: SparkSession, location: Location) -> DataFrame:
    """Read the sales of known products, with their ``list_price``."""
    store = Store(spark, location)
    if (product_sales := store.registered(PRODUCT_SALES)) is not None:
        return product_sales.select(*SALES.columns, "list_price")
    return with_list_price(store.read(SALES), store.read(PRODUCTS))


def is_discount_computable() -> Column:
    """Return a predicate for sales with a positive quantity (not returns) and a positive list price."""
    return (F.col("quantity") > 0) & (F.col("list_price") > 0)


def amount_sums() -> list[Column]:
    """Return aggregates for the net amount (``sales``) and the amount at list price (``listed``)."""
    return [F.sum(net_amount()).alias("sales"), F.sum(list_amount()).alias("listed")]


def subtotal_sums() -> list[Column]:
    """Return aggregates that roll up existing ``sales`` and ``listed`` subtotals."""
    return [F.sum("sales").alias("sales"), F.sum("listed").alias("listed")]
