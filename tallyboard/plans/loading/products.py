"""Maintain the product catalogue and its price history from the product feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import OPEN_END_DATE
from tallyboard.functions.columns import any_null
from tallyboard.functions.money import to_cents
from tallyboard.functions.text import any_too_long, normalize_text
from tallyboard.functions.times import timestamp_literal
from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.ordered import (
    running_count,
    get_last_per_key,
    preceding_max,
    number_rows,
    with_running_aggregates,
)
from tallyboard.operators.screening import OUTCOME, RuleChain
from tallyboard.plans.identities import reset_high_water_mark, next_id
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.intake import (
    LOADED,
    USABLE,
    assign_ids,
    quarantine_rejected,
)
from tallyboard.schema import MONEY, PRODUCT_FEED, PRODUCTS, TEXT, TIME, Table
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

PRICE_HISTORY = Table(
    "product_price_history",
    dict(
        sku_key=TEXT, version_no="int", valid_from=TIME, valid_to=TIME, list_price=MONEY
    ),
    key=("sku_key", "version_no"),
)

_ATTRIBUTE_COLUMNS = ("product_name", "color", "product_size", "list_price")


def _validate_catalogue(
    feed: DataFrame, required_columns: tuple[str, ...]
) -> RuleChain:
    is_out_of_bounds = any_too_long(PRODUCT_FEED.widths) | F.isnull(
        to_cents("list_price")
    )
    return (
        RuleChain(feed.withColumn("sku_key", normalize_text("sku")))
        .reject("missing", any_null(required_columns))
        .reject("out_of_bounds", is_out_of_bounds)
    )


def load_products(
    spark: SparkSession, location: Location, *, strict: bool = False
) -> DataFrame:
    """Overwrite the catalogue with the first valid feed line per SKU, assigning ids from 2000."""
    store = Store(spark, location)
    feed = store.read(PRODUCT_FEED)
    rules = _validate_catalogue(feed, PRODUCT_FEED.required)
    validated = rules.reject_repeats("duplicate", ["sku_key"]).accept(LOADED)
    lines = materialize(
        assign_ids(validated, LOADED, "product_id", PRODUCTS.first_id, feed)
    )
    with store.transaction() as txn:
        ArchivableTable(txn, PRODUCTS).replace(
            quarantine_rejected(txn, PRODUCT_FEED, lines, LOADED, strict)
        )
        reset_high_water_mark(txn, PRODUCTS)
    stored_price = F.when(F.col(OUTCOME) == LOADED, to_cents("list_price"))
    return lines.select(
        "line_id", OUTCOME, "product_id", "sku", stored_price.alias("list_price")
    )


def upsert_products(spark: SparkSession, location: Location) -> DataFrame:
    """Upsert the latest valid feed line per SKU into the catalogue.

    Existing products, including archived ones, keep their id and original SKU spelling. New
    products continue the id sequence. Archived products are restored if the feed changes them.
    Returns the full catalogue with a ``merge_result`` for each product.
    """
    with Store(spark, location).transaction() as store:
        products = ArchivableTable(store, PRODUCTS)
        required_columns = ("effective_at", *PRODUCT_FEED.required)
        validated = _validate_catalogue(
            store.read(PRODUCT_FEED), required_columns
        ).accept(USABLE)
        valid_lines = quarantine_rejected(store, PRODUCT_FEED, validated, USABLE)
        rounded = valid_lines.withColumn("list_price", to_cents("list_price"))
        latest = materialize(
            get_last_per_key(rounded, ["sku_key"], ["effective_at", "line_id"])
        )
        merged = materialize(
            _merged(products.known(), latest, next_id(store, PRODUCTS))
        )
        changed = merged.filter(F.col("merge_result") != "unchanged")
        products.restore(changed)
        products.merge(changed)
    return merged


def _merged(products: DataFrame, latest: DataFrame, first_id: int) -> DataFrame:
    existing = products.withColumn("sku_key", normalize_text("sku"))
    attributes = F.struct(*_ATTRIBUTE_COLUMNS)
    incoming = latest.select("sku_key", attributes.alias("sent"))
    merge_result = F.when(F.col("sent") != attributes, "updated").otherwise("unchanged")
    merged_existing = (
        lookup(existing, incoming, ["sku_key"], "left")
        .withColumns(
            {"merge_result": merge_result, "merged": F.coalesce("sent", attributes)}
        )
        .select("product_id", "sku", "merged.*", "merge_result")
    )
    unmatched = latest.join(existing, "sku_key", "left_anti")
    inserts = number_rows(
        unmatched, [], ["line_id"], "product_id", start=first_id
    ).select(*PRODUCTS.columns, F.lit("inserted").alias("merge_result"))
    return union_all([merged_existing, inserts])


def get_latest_feed_prices(feed: DataFrame) -> DataFrame:
    """Return the last ``list_price`` received for each ``sku_key`` and ``effective_at``."""
    lines = feed.select(
        normalize_text("sku").alias("sku_key"),
        "effective_at",
        "line_id",
        to_cents("list_price").alias("list_price"),
    )
    grouped = lines.dropna().groupBy("sku_key", "effective_at")
    return grouped.agg(F.max_by("list_price", "line_id").alias("list_price"))


def build_price_versions(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 list price history per SKU. Unchanged prices create no new version."""
    prices = materialize(get_latest_feed_prices(feed))
    price = F.struct("effective_at", "list_price")
    with_previous = with_running_aggregates(
        prices, ["sku_key"], ["effective_at"], {"earlier": preceding_max(price)}
    )
    changes = with_previous.filter(
        ~F.equal_null("list_price", "earlier.list_price")
    ).drop("earlier")

    # Each version is emitted by the row that ends it, so add a sentinel to close each SKU's last.
    sentinels = prices.select(
        "sku_key", timestamp_literal(OPEN_END_DATE).alias("effective_at")
    ).distinct()
    boundaries = union_all(
        [
            changes.withColumn("is_last", F.lit(False)),
            sentinels.withColumn("is_last", F.lit(True)),
        ]
    )
    versions = with_running_aggregates(
        boundaries,
        ["sku_key"],
        ["is_last", "effective_at"],
        {"version": preceding_max(price), "position": running_count()},
        spread_like=prices.withColumn("is_last", F.lit(False)),
    )
    return versions.filter(F.col("position") > 1).select(
        "sku_key",
        (F.col("position") - 1).alias("version_no"),
        F.col("version.effective_at").alias("valid_from"),
        F.col("effective_at").alias("valid_to"),
        "version.list_price",
    )


def product_price_history(spark: SparkSession, location: Location) -> DataFrame:
    """Write the validity period of each list price to ``product_price_history``."""
    store = Store(spark, location)
    return store.replace(PRICE_HISTORY, build_price_versions(store.read(PRODUCT_FEED)))
