"""Best-seller rankings and ABC classification."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import (
    as_total,
    net_amount,
    ratio,
    as_intermediate_decimal,
)
from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.ordered import (
    running_count,
    with_running_aggregates,
    running_sum,
    top_per_group,
)
from tallyboard.schema import PRODUCTS, SALES
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

# A sketch that tracks n products has an error of at most 2.7 / n of the sale count. Tracking this
# many products per possible heavy hitter keeps the error below 1/8 of the share threshold.
_TRACKED_PER_NOTABLE = 24


def top_products_per_agent(
    spark: SparkSession, location: Location, *, count: int = 3
) -> DataFrame:
    """Return each agent's best-selling products per year, with their share of the agent's sales."""
    store = Store(spark, location)
    product_names = store.read(PRODUCTS).select("product_id", "product_name")
    group_keys = ["agent_id", "sale_year"]
    product_sales = (
        lookup(store.read(SALES), product_names, ["product_id"], "left_semi")
        .groupBy("agent_id", F.year("sale_ts").alias("sale_year"), "product_id")
        .agg(F.sum(net_amount()).alias("sales"))
    )
    totals = product_sales.groupBy(*group_keys).agg(F.sum("sales").alias("total"))
    top_products = top_per_group(
        product_sales, group_keys, ["-sales", "product_id"], count, "rank_no"
    )
    return lookup(
        top_products.join(totals, group_keys), product_names, ["product_id"]
    ).select(
        *group_keys,
        "rank_no",
        "product_id",
        "product_name",
        as_total("sales").alias("sales"),
        F.when(F.col("total") > 0, ratio("sales", "total")).alias("share"),
    )


def product_abc_classes(
    spark: SparkSession, location: Location, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class based on cumulative revenue share.

    The best sellers that make up the first ``a_percent`` are class A, those up to ``b_percent``
    are B, and the rest are C. Products without positive revenue are ``unsold`` or ``no_revenue``.
    """
    store = Store(spark, location)
    product_sales = (
        store.read(SALES)
        .groupBy("product_id")
        .agg(as_total(F.sum(net_amount())).alias("sales"))
    )
    catalogue = materialize(
        store.read(PRODUCTS)
        .select("product_id")
        .join(product_sales, "product_id", "left")
    )
    sales = F.col("sales")
    with_revenue = catalogue.filter(sales > 0)
    ranked = with_running_aggregates(
        with_revenue,
        [],
        ["-sales", "product_id"],
        {"rank_no": running_count(), "so_far": running_sum(sales)},
    ).withColumn(
        "total", with_revenue.agg(as_intermediate_decimal(F.sum(sales))).scalar()
    )
    preceding_sales_x100 = (
        as_intermediate_decimal("so_far") - as_intermediate_decimal(sales)
    ) * 100
    abc_class = (
        F.when(preceding_sales_x100 < F.col("total") * a_percent, "A")
        .when(preceding_sales_x100 < F.col("total") * b_percent, "B")
        .otherwise("C")
    )
    classified = ranked.select(
        "product_id",
        "sales",
        "rank_no",
        ratio("so_far", "total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
    without_revenue = catalogue.filter(sales.isNull() | (sales <= 0)).withColumn(
        "abc_class", F.when(sales.isNull(), "unsold").otherwise("no_revenue")
    )
    return union_all([classified, without_revenue])


def approx_best_sellers(
    spark: SparkSession, location: Location, *, share: float = 0.002
) -> DataFrame:
    """Find products with at least ``share`` of a year's sale count, in one pass with fixed memory.

    There are no false negatives, and no product below 3/4 of the threshold is returned. The error
    in each count is less than 1/8 of the threshold, regardless of row order.
    """
    max_heavy_hitters = ceil(1 / share)
    top_k_expr = f"approx_top_k(product_id, {2 * max_heavy_hitters}, {_TRACKED_PER_NOTABLE * max_heavy_hitters})"
    return (
        Store(spark, location)
        .read(SALES)
        .groupBy(F.year("sale_ts").alias("sale_year"))
        .agg(F.expr(top_k_expr).alias("leaders"), F.count("*").alias("year_count"))
        .selectExpr(
            "sale_year", "inline(leaders) AS (product_id, count_estimate)", "year_count"
        )
        .filter(F.col("count_estimate") >= F.col("year_count") * (share * 7 / 8))
    )
