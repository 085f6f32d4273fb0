"""Target periods. A target is effective until the agent's next target, not for a calendar year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tallyboard.defaults import OPEN_END_DATE
from tallyboard.functions.columns import ColumnLike, as_column
from tallyboard.functions.times import date_literal, start_of_day


def open_end_date() -> Column:
    """Return the sentinel end date for an agent's last period."""
    return date_literal(OPEN_END_DATE)


def period_window() -> WindowSpec:
    """Return a window over each agent's periods by start date. The calendar bounds its size."""
    return Window.partitionBy("agent_id").orderBy("from_date")


def build_periods(targets_df: DataFrame) -> DataFrame:
    """Derive each target's effective date range as ``from_date`` and ``to_date``."""
    starts_df = targets_df.withColumnRenamed("target_year", "from_date")
    to_date = F.coalesce(F.lead("from_date").over(period_window()), open_end_date())
    return starts_df.select(
        "agent_id", "from_date", to_date.alias("to_date"), "target_amount"
    )


def within_period(time: ColumnLike) -> Column:
    """Return whether a sale's timestamp or date is in the row's period, excluding ``to_date``."""
    return (as_column(time) >= F.col("from_date")) & (
        as_column(time) < F.col("to_date")
    )


def is_shown_at(time: ColumnLike) -> Column:
    """Return whether a page view at ``time`` matches the row's period.

    Both bounds are inclusive, so midnight on a boundary matches two periods; the later is shown.
    """
    return as_column(time).between(start_of_day("from_date"), start_of_day("to_date"))
