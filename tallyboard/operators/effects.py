"""Ridge regression on two categorical factors, each of which may have billions of levels.

The model is ``value = mean + a[level] + b[other]``. The optimal ``b`` follows from ``a`` by a
grouped sum, which leaves one linear system ``S a = r``. It is solved by conjugate gradients with
a diagonal preconditioner. Multiplying by ``S`` takes two joins and two grouped sums over the
cells. Every vector stays a DataFrame, and the driver collects only a few scalars per iteration.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.joins import lookup
from tallyboard.sources.scratch import LoopState, materialize

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 1000


def fit_two_way_effects(
    df: DataFrame,
    factor: str,
    other_factor: str,
    value_col: str,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Return the ``count``, unadjusted ``mean`` and fitted ``effect`` of each level of ``factor``.

    ``S`` is diagonally dominant with no positive off-diagonal entries, so the error of each effect
    is bounded by the largest ratio of a residual to its row sum of ``S``. Iteration stops when
    that bound is within ``tolerance``.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive")
    cells = materialize(
        df.groupBy(
            F.col(factor).alias("level"), F.col(other_factor).alias("other")
        ).agg(F.count("*").alias("size"), F.sum(value_col).alias("total"))
    )
    loop = LoopState()
    state = loop.advance(_initial_state(cells, penalty))
    previous_rho = float("inf")
    for iteration in range(MAX_ITERATIONS):
        error_bound, rho = state.selectExpr(
            "max(abs(residual) / row_sum)", "sum(residual * residual / diagonal)"
        ).first()
        logger.info(
            "after %d steps, no effect is off by more than %s", iteration, error_bound
        )
        if error_bound is None or error_bound <= tolerance:
            return state.select(F.col("level").alias(factor), "count", "mean", "effect")
        state = _conjugate_gradient_step(
            loop, cells, state, penalty, rho, rho / previous_rho
        )
        previous_rho = rho
    raise RuntimeError(
        f"the effects were not within {tolerance} after {MAX_ITERATIONS} steps"
    )


def _initial_state(cells: DataFrame, penalty: float) -> DataFrame:
    """Return each level's zero effect, residual, and diagonal entry and row sum of ``S``."""
    (mean,) = cells.selectExpr("coalesce(sum(total) / sum(size), 0)").first()
    size = F.col("size")
    centered_total = F.col("total") - size * mean
    other_stats = cells.groupBy("other").agg(
        (1 / (F.sum(size) + penalty)).alias("other_weight"),
        F.sum(centered_total).alias("other_excess"),
    )
    cell_weight = size * F.col("other_weight")
    return (
        lookup(cells, other_stats, ["other"])
        .groupBy("level")
        .agg(
            F.sum(size).alias("count"),
            (F.sum("total") / F.sum(size)).alias("mean"),
            (penalty + F.sum(size * (1 - cell_weight))).alias("diagonal"),
            (penalty * (1 + F.sum(cell_weight))).alias("row_sum"),
            F.sum(centered_total - cell_weight * F.col("other_excess")).alias(
                "residual"
            ),
            F.lit(0.0).alias("effect"),
            F.lit(0.0).alias("direction"),
        )
    )


def _conjugate_gradient_step(
    loop: LoopState,
    cells: DataFrame,
    state: DataFrame,
    penalty: float,
    rho: float,
    beta: float,
) -> DataFrame:
    """Compute the next conjugate direction and step to the minimum along it.

    ``rho`` is the dot product of the residual and the preconditioned residual, and ``beta`` is the
    weight of the previous direction.
    """
    state = state.withColumn(
        "direction", F.expr("residual / diagonal") + F.col("direction") * beta
    )
    other_means = (
        lookup(cells, state.select("level", "direction"), ["level"])
        .groupBy("other")
        .agg(
            (F.expr("sum(size * direction)") / (F.sum("size") + penalty)).alias(
                "absorbed"
            )
        )
    )
    corrections = (
        lookup(cells, other_means, ["other"])
        .groupBy("level")
        .agg(F.expr("sum(size * absorbed) AS returned"))
    )
    matvec = (F.col("count") + penalty) * F.col("direction") - F.col("returned")
    state = loop.advance(
        state.join(corrections, "level").withColumn("image", matvec).drop("returned")
    )
    (curvature,) = state.selectExpr("sum(direction * image)").first()
    step_size = rho / curvature
    return state.withColumns(
        {
            "effect": F.col("effect") + F.col("direction") * step_size,
            "residual": F.col("residual") - F.col("image") * step_size,
        }
    )
