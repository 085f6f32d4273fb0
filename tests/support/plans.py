"""Helpers for inspecting Spark physical plans."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Make Spark plan a few thousand rows as it would plan terabytes: disable automatic broadcast
# joins and lower the skewed partition threshold to 1 KB.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def build_cluster_like_session(spark: SparkSession) -> SparkSession:
    """Create a separate session configured with ``CLUSTER_LIKE_SETTINGS``."""
    session = spark.newSession()
    for name, value in CLUSTER_LIKE_SETTINGS.items():
        session.conf.set(name, value)
    return session


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def executed_operators(df: DataFrame) -> list[JavaObject]:
    """Execute a DataFrame and return the operators in its executed plan."""
    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    """Yield a plan node and all its descendants, including those inside AQE query stages."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from walk_plan(child)


def find_table_scans(nodes: list[JavaObject], table_name: str) -> list[JavaObject]:
    """Return the Parquet scan operators that read the given table."""
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return [
        scan
        for scan in scans
        if f"/{table_name}" in scan.relation().location().rootPaths().head().toString()
    ]


def count_files_read(df: DataFrame, table_name: str) -> int:
    """Execute a DataFrame and count the files it read from the given table."""
    # A plan reports file metrics only on its first execution, so force a new plan.
    scans = find_table_scans(executed_operators(df.select("*")), table_name)
    return sum(scan.metrics().apply("numFiles").value() for scan in scans)
