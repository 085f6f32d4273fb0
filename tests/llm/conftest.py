"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture
def corpus(spark):
    """Build a documents DataFrame from texts (assigned zero-based ids) or ``(id, text)`` rows."""

    def build(rows: list, partitions: int = 3):
        documents = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return spark.createDataFrame(documents, "doc_id long, text string").coalesce(
            partitions
        )

    return build
