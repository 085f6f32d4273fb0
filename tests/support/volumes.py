"""Helpers for generating bulk sales data and measuring row counts per shuffle and per task."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.support.plans import executed_operators


def generate_sales(count: int, agents: int = 1, products: int = 1) -> list[tuple]:
    """Generate sales one second apart from a fixed date, cycling through agents and products."""
    start = datetime(2023, 5, 5)
    return [
        (start + timedelta(seconds=n), 1000 + n % agents, 2000 + n % products, 1, "90")
        for n in range(count)
    ]


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute a DataFrame and return the number of rows written by each shuffle."""
    exchanges = (
        node for node in executed_operators(df) if node.nodeName() == "Exchange"
    )
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges]


def record_sales_shuffles(monkeypatch) -> list[int]:
    """Return a list that accumulates ``shuffle_row_counts`` for later writes that read sales."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        if any("/agent_sales" in input_file for input_file in writer._df.inputFiles()):
            row_counts.extend(shuffle_row_counts(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return row_counts
