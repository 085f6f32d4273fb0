"""Market basket analysis. A basket is one agent's sales at one timestamp, excluding returns."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.baskets import Baskets
from tallyboard.operators.components import connected_components
from tallyboard.operators.joins import lookup
from tallyboard.schema import PRODUCTS, SALES
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store


def build_baskets(sales: DataFrame) -> Baskets:
    """Group sales with a positive quantity into baskets by agent and timestamp."""
    return Baskets(
        sales.filter(F.col("quantity") > 0), ["agent_id", "sale_ts"], "product_id"
    )


def _with_item_counts(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = lookup(pairs, item_counts.toDF(side, f"baskets_{side}"), [side])
    return pairs


def products_sold_together(
    spark: SparkSession, location: Location, *, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets.

    ``confidence`` is the share of the first product's baskets that also contain the second.
    ``lift`` is the ratio of observed co-occurrence to that expected if they sold independently.
    """
    baskets = build_baskets(Store(spark, location).read(SALES))
    confidence = F.col("baskets") / F.col("baskets_a")
    return _with_item_counts(
        baskets.frequent_pairs(min_baskets), baskets.item_counts()
    ).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("baskets").alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * baskets.count() / F.col("baskets_b")).alias("lift"),
    )


def frequent_bundles(
    spark: SparkSession, location: Location, *, min_baskets: int = 10
) -> DataFrame:
    """Find bundle candidates: itemsets of three or more products in at least ``min_baskets`` baskets."""
    baskets = build_baskets(Store(spark, location).read(SALES))
    return baskets.frequent_sets(min_baskets).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("bundle_size"),
        F.col("baskets").alias("basket_count"),
    )


def product_families(
    spark: SparkSession,
    location: Location,
    *,
    min_baskets: int = 3,
    min_share: Decimal = Decimal("0.1"),
) -> DataFrame:
    """Group the catalogue into families, the connected components of the co-occurrence graph.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and in at least
    ``min_share`` of each product's baskets. A family's id is its smallest product id.
    """
    store = Store(spark, location)
    catalogue = store.read(PRODUCTS).select("product_id")
    baskets = build_baskets(store.read(SALES))
    item_counts = baskets.item_counts().join(
        catalogue.toDF("item"), "item", "left_semi"
    )
    edges = materialize(
        _with_item_counts(baskets.frequent_pairs(min_baskets), item_counts)
        .filter(F.col("baskets") >= F.greatest("baskets_a", "baskets_b") * min_share)
        .select("a", "b")
    )
    components = materialize(connected_components(edges)).toDF(
        "product_id", "component"
    )
    families = components.groupBy("component").agg(
        F.min("product_id").alias("family_id"), F.count("*").alias("family_size")
    )
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("product_id"))
        .groupBy("product_id")
        .agg(F.count("*").alias("link_count"))
    )
    return (
        catalogue.join(
            lookup(components, families, ["component"]), "product_id", "left"
        )
        .join(degrees, "product_id", "left")
        .withColumn("family_id", F.coalesce("family_id", "product_id"))
        .fillna({"family_size": 1, "link_count": 0})
        .select("product_id", "family_id", "family_size", "link_count")
    )
