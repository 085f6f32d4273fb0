"""Predict at mid-year which agents will reach their annual target."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import REPORT_YEAR
from tallyboard.functions.money import as_total, net_amount, zero_if_null
from tallyboard.functions.times import date_literal
from tallyboard.operators.logistic import LogisticModel
from tallyboard.schema import SALES, TARGETS, days_before_year
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

# Clip attainment to these multiples of the target; beyond them the outcome is almost certain.
_PROGRESS_RANGE = (0.05, 5.0)


def predict_target_attainment(
    spark: SparkSession, location: Location, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Predict the probability, as of 30 June, that each agent reaches their target for ``year``.

    A logistic regression is trained on the first-half features and outcomes of earlier years. The
    actual outcome is returned alongside the prediction, which uses no sales after June.
    """
    store = Store(spark, location)
    sales = store.read(SALES, days_before_year(year + 1))
    features = {
        "progress": _log_attainment(F.col("half_year_sales")),
        "progress_if_repeated": _log_attainment(
            F.col("half_year_sales") + F.coalesce("last_second_half", "half_year_sales")
        ),
        "is_new": F.isnull("last_second_half"),
        "sold_lately": zero_if_null("spring_sales") > 0,
    }
    dataset = materialize(
        _build_mid_year_features(store.read(TARGETS), sales).withColumns(features)
    )
    model = LogisticModel.fit(
        dataset.filter(F.col("year") < year), list(features), "reached"
    )
    return dataset.filter(
        F.col("target_year") == date_literal(date(year, 1, 1))
    ).select(
        "agent_id",
        "target_amount",
        "half_year_sales",
        "reached",
        model.probability().alias("probability"),
    )


def _build_mid_year_features(targets: DataFrame, sales: DataFrame) -> DataFrame:
    """Build each target's features as of 30 June of its year, along with the ``reached`` label."""
    month = F.month("sale_ts")
    yearly_sales = sales.groupBy("agent_id", F.year("sale_ts").alias("year")).agg(
        F.sum(F.when(month <= 6, net_amount())).alias("first_half"),
        F.sum(F.when(month > 6, net_amount())).alias("second_half"),
        F.count_if(month.between(5, 6)).alias("spring_sales"),
    )
    prior_year_sales = yearly_sales.selectExpr(
        "agent_id", "year + 1 AS year", "second_half AS last_second_half"
    )
    return (
        targets.withColumn("year", F.year("target_year"))
        .join(yearly_sales, ["agent_id", "year"], "left")
        .join(prior_year_sales, ["agent_id", "year"], "left")
        .withColumns(
            {
                "half_year_sales": as_total(zero_if_null("first_half")),
                "reached": zero_if_null("first_half") + zero_if_null("second_half")
                >= F.col("target_amount"),
            }
        )
    )


def _log_attainment(sales_amount: Column) -> Column:
    """Return the log of the sales-to-target ratio after clipping it to ``_PROGRESS_RANGE``."""
    lower_bound, upper_bound = (F.lit(limit) for limit in _PROGRESS_RANGE)
    target = F.col("target_amount").cast("double")
    attainment = F.when(target > 0, sales_amount / target).otherwise(upper_bound)
    return F.ln(F.least(F.greatest(attainment, lower_bound), upper_bound))
