"""String normalization and length checks for names and article numbers."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.columns import ColumnLike, any_of


def normalize_text(text: ColumnLike) -> Column:
    """Lowercase a string and trim trailing spaces for comparison. Accents are preserved."""
    return F.lower(F.rtrim(text))


def trimmed_length(text: ColumnLike) -> Column:
    """Return the number of characters, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def any_too_long(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any of the given columns exceeds its maximum length."""
    return any_of(
        trimmed_length(name) > max_length for name, max_length in max_lengths.items()
    )


def secret_column(spark: SparkSession, secret: str) -> Column:
    """Wrap a secret in a scalar subquery. A literal would leak into query plans and logs."""
    return spark.createDataFrame(pa.table({"secret": [secret]})).scalar()
