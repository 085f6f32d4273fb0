"""SparkSession builder and default configuration for the tallyboard jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Bind SQL parameters as values instead of substituting them into the query text.
    "spark.sql.legacy.parameterSubstitution.constantsOnly": "true",
    # The default codegen cache is too small to retain generated classes between micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid launching one listing task per directory on tables with thousands of daily partitions.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Under ``spark-submit``, set ``master`` on the command line."""
    builder = SparkSession.builder.appName("tallyboard")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
