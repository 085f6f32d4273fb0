"""Rule-based validation that assigns each input line the outcome of the first rule it matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.joins import lookup

OUTCOME = "outcome"


class RuleChain:
    """A chain of validation rules. In ``lines``, a null outcome means no rule has matched yet."""

    def __init__(self, lines: DataFrame):
        if OUTCOME not in lines.columns:
            lines = lines.withColumn(OUTCOME, F.lit(None).cast("string"))
        self.lines = lines

    def reject(self, outcome: str, condition: Column) -> RuleChain:
        """Reject lines where the condition is true. Lines where it evaluates to null pass."""
        return _apply_outcome(self.lines, outcome, condition)

    def settle(self, outcome: str, condition: Column) -> RuleChain:
        """Accept lines where the condition is true, skipping the remaining rules for them."""
        return _apply_outcome(self.lines, outcome, condition)

    def reject_unknown(
        self, outcome: str, parent_df: DataFrame, key: Sequence[str]
    ) -> RuleChain:
        """Reject lines whose key is not in ``parent_df``, which must have unique keys."""
        return _apply_outcome(
            self._matched(parent_df, key), outcome, F.isnull("_match")
        )

    def reject_stored(
        self, outcome: str, existing_df: DataFrame, key: Sequence[str]
    ) -> RuleChain:
        """Reject lines whose key is already in ``existing_df``, which must have unique keys."""
        return _apply_outcome(
            self._matched(existing_df, key), outcome, F.isnotnull("_match")
        )

    def reject_repeats(self, outcome: str, key: Sequence[str]) -> RuleChain:
        """Reject duplicates among lines still passing, keeping the smallest ``line_id`` per key."""
        duplicate_keys = (
            self.passed()
            .groupBy(*key)
            .agg(F.min("line_id").alias("_match"), F.count("*").alias("_lines"))
            .filter(F.col("_lines") > 1)
            .drop("_lines")
        )
        lines = lookup(self.lines, duplicate_keys, key, "left")
        return _apply_outcome(lines, outcome, F.col("line_id") > F.col("_match"))

    def accept(self, outcome: str) -> DataFrame:
        """Return all lines, assigning ``outcome`` to those that passed every rule."""
        return self.lines.withColumn(OUTCOME, F.coalesce(OUTCOME, F.lit(outcome)))

    def passed(self) -> DataFrame:
        """Return only the lines that passed every rule."""
        return self.lines.filter(F.isnull(OUTCOME)).drop(OUTCOME)

    def _matched(self, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
        return lookup(
            self.lines, lookup_df.select(*key, F.lit(True).alias("_match")), key, "left"
        )


def _apply_outcome(lines: DataFrame, outcome: str, condition: Column) -> RuleChain:
    updated_outcome = F.coalesce(OUTCOME, F.when(condition, outcome))
    return RuleChain(lines.withColumn(OUTCOME, updated_outcome).drop("_match"))
