"""Forecast each agent's quarterly sales."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import REPORT_YEAR
from tallyboard.functions.money import as_total, net_amount, zero_if_null
from tallyboard.schema import SALES, Table, days_before_year
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

logger = logging.getLogger(__name__)

FORECAST_ERRORS = Table(
    "forecast_errors",
    dict(
        forecast_year="int",
        forecast_error="double",
        year_ago_error="double",
        forecast_total="double",
        actual_total="double",
    ),
    key=("forecast_year",),
)

_MIN_SEASONAL_INDEX = 0.01


def forecast_agent_sales(
    spark: SparkSession,
    location: Location,
    *,
    year: int = REPORT_YEAR,
    decay: float = 0.8,
) -> DataFrame:
    """Forecast quarterly sales in ``year`` for every agent with sales in the previous year.

    The forecast is the agent's level times the company-wide seasonal index. The level is an
    exponentially weighted mean of the quarters since the agent's first sale, each weighted
    ``decay`` times the next. It uses all sales before ``year`` and none later. The total absolute
    errors of the forecast and of a seasonal naive baseline (repeating last year) are logged and
    written to the ``forecast_errors`` table.
    """
    store = Store(spark, location)
    sales = store.read(SALES, days_before_year(year + 1))
    # Offsets are relative to Q1 of the forecast year, so historical quarters are negative.
    quarter_offset = (F.year("sale_ts") - year) * 4 + F.quarter("sale_ts") - 1
    agent_sales = materialize(
        sales.groupBy("agent_id", quarter_offset.alias("quarter"))
        .agg(F.sum(net_amount()).alias("sales"))
        .groupBy("agent_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("quarter", "sales"))).alias(
                "sold"
            ),
            F.min("quarter").alias("first_quarter"),
            F.bool_or(F.col("quarter").between(-4, -1)).alias("is_active"),
        )
    )
    seasonal_indices = F.lit(_compute_seasonal_indices(agent_sales))
    quarter_index = F.col("quarter_no") - 1
    forecasts = (
        agent_sales.filter("is_active")
        .withColumn("level", _deseasonalized_level(seasonal_indices, decay))
        .withColumn("quarter_no", F.explode(F.lit([1, 2, 3, 4])))
        .select(
            "agent_id",
            "quarter_no",
            as_total(_quarter_sales(quarter_index)).alias("actual_sales"),
            as_total(_quarter_sales(quarter_index - 4)).alias("year_ago_sales"),
            F.greatest(
                F.col("level") * seasonal_indices[quarter_index], F.lit(0.0)
            ).alias("forecast"),
        )
    )
    _report_errors(store, forecasts, year)
    return forecasts


def _quarter_sales(quarter: Column) -> Column:
    return zero_if_null(F.col("sold")[quarter])


def _compute_seasonal_indices(agent_sales: DataFrame) -> list[float]:
    """Return each quarter's sales relative to the average, or all 1.0 without a full year of sales.

    Sums every rolling window of four consecutive quarters with sales. Each window covers every
    season once, so the indices are not biased toward the season in which the history starts.
    """
    history = agent_sales.select(F.explode("sold").alias("quarter", "sales")).filter(
        "quarter < 0"
    )
    sales_by_quarter = dict(history.groupBy("quarter").sum("sales").collect())
    totals = [0.0] * 4
    for window in (range(start, start + 4) for start in sorted(sales_by_quarter)):
        if all(sales_by_quarter.get(quarter, 0) > 0 for quarter in window):
            for quarter in window:
                totals[quarter % 4] += float(sales_by_quarter[quarter])
    if not any(totals):
        return [1.0] * 4
    return [max(4 * total / sum(totals), _MIN_SEASONAL_INDEX) for total in totals]


def _deseasonalized_level(seasonal_indices: Column, decay: float) -> Column:
    """Return the agent's exponentially weighted, seasonally adjusted mean quarterly sales."""
    history_quarters = F.sequence("first_quarter", F.lit(-1))

    def weighted_sum(value_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            history_quarters,
            F.lit(0.0),
            lambda acc, quarter: acc * decay + value_fn(quarter),
        )

    return weighted_sum(_quarter_sales) / weighted_sum(
        lambda quarter: seasonal_indices[F.pmod(quarter, F.lit(4))]
    )


def _report_errors(store: Store, forecasts: DataFrame, year: int) -> None:
    errors = forecasts.selectExpr(
        f"{year} AS forecast_year",
        "sum(abs(forecast - actual_sales)) AS forecast_error",
        "sum(abs(year_ago_sales - actual_sales)) AS year_ago_error",
        "sum(forecast) AS forecast_total",
        "sum(actual_sales) AS actual_total",
    )
    logger.info(
        "forecast errors: %s", store.replace(FORECAST_ERRORS, errors).first().asDict()
    )
