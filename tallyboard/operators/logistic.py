"""Logistic regression, fitted by MLlib and applied as a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PENALTY = 0.001

# The last digits of a floating-point sum depend on row order. Rounding the weights makes the
# model reproducible regardless of how the training data is partitioned.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit to a boolean label, falling back to the smoothed base rate if a class is missing."""
        feature_array = F.array(*(F.col(name).cast("double") for name in feature_cols))
        training_df = df.select(
            array_to_vector(feature_array).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        class_counts = dict(training_df.groupBy("label").count().collect())
        if len(class_counts) < 2:
            return cls(
                log((class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1)), {}
            )
        model = LogisticRegression(regParam=PENALTY, tol=1e-5).fit(training_df)
        weights = model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
        intercept = round(model.intercept, WEIGHT_DECIMALS)
        return cls(intercept, dict(zip(feature_cols, weights, strict=True)))

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (
            F.col(name).cast("double") * self.weights[name]
            for name in sorted(self.weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
