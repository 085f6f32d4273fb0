"""Cluster agents by selling style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import SEED
from tallyboard.functions.money import weighted_discount
from tallyboard.plans.amounts import (
    amount_sums,
    is_discount_computable,
    read_sales_with_list_price,
    subtotal_sums,
)
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location

STYLE_FEATURES = ("log_quantity", "discount_percent", "basket_size")

# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def build_style_features(sales: DataFrame, min_sales: int) -> DataFrame:
    """Compute ``STYLE_FEATURES`` per agent, requiring ``min_sales`` sales for meaningful values."""
    return (
        sales.filter(is_discount_computable())
        .groupBy("agent_id", "sale_ts")
        .agg(
            F.count("*").alias("size"),
            F.sum(F.ln("quantity")).alias("logs"),
            *amount_sums(),
        )
        .groupBy("agent_id")
        .agg(
            F.sum("size").alias("sale_count"),
            (F.sum("logs") / F.sum("size")).alias("log_quantity"),
            F.avg("size").alias("basket_size"),
            *subtotal_sums(),
        )
        .filter(F.col("sale_count") >= min_sales)
        .withColumn("discount_percent", weighted_discount("listed", "sales"))
        .select("agent_id", *STYLE_FEATURES)
    )


def segment_agents(
    spark: SparkSession,
    location: Location,
    *,
    segments: int = 4,
    min_sales: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Cluster agents into selling styles by their quantities, discounts and basket sizes.

    Segments are numbered from 0 in the order of their smallest agent id.
    """
    features = materialize(
        build_style_features(read_sales_with_list_price(spark, location), min_sales)
    )
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    scaled = features.withColumn("features", _standardize_features(features))
    estimators = (
        KMeans(k=segments, seed=seed + run, maxIter=100, tol=1e-3)
        for run in range(NUM_INITIALIZATIONS)
    )
    best_model = min(
        (kmeans.fit(scaled) for kmeans in estimators),
        key=lambda model: model.summary.trainingCost,
    )
    clustered = best_model.transform(scaled)
    min_agent_ids = clustered.groupBy("prediction").agg(F.min("agent_id")).collect()
    cluster_order = [
        cluster for cluster, _ in sorted(min_agent_ids, key=lambda row: row[1])
    ]
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return clustered.select(*features.columns, segment.cast("int").alias("segment"))


def _standardize_features(features: DataFrame) -> Column:
    """Return a vector of the features scaled to mean 0 and variance 1. Constant features become 0."""
    stats = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in STYLE_FEATURES)
    ).first()
    scaled = (
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(STYLE_FEATURES, stats, strict=True)
    )
    return array_to_vector(F.array(*scaled))
