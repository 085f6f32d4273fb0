"""Sales history queries, ordered newest first."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import CLOSING_TIME
from tallyboard.functions.times import day_of, timestamp_literal
from tallyboard.operators.joins import lookup
from tallyboard.operators.ordered import fetch_page, number_rows, top_per_group
from tallyboard.plans.database import SalesDatabase
from tallyboard.schema import AGENTS, SALES, days_between
from tallyboard.sources.store import Location, Store

NEWEST_FIRST = ["-sale_ts", "product_id"]


def get_sales_history(database: SalesDatabase) -> DataFrame:
    """Return sales of known products with ``product_name`` and a per-agent ``line_no``."""
    sales_df = database.product_sales().select(*SALES.columns, "product_name")
    return number_rows(
        sales_df, ["agent_id"], NEWEST_FIRST, "line_no", spread_like=database.sales
    )


def sales_details(
    spark: SparkSession, location: Location, *, user_name: str | None = None
) -> DataFrame:
    """Return the full numbered sales history for all agents, or for a single user.

    Target periods are ignored, so totals may differ from the dashboard metrics. The result is
    sorted only for a single user; otherwise ``line_no`` gives the order, avoiding a global sort.
    """
    database = SalesDatabase.read(spark, location).of_user(user_name)
    user_names_df = database.agents.select("agent_id", "user_name")
    history_df = lookup(
        get_sales_history(database), user_names_df, ["agent_id"]
    ).select(
        "agent_id",
        "user_name",
        "line_no",
        "sale_ts",
        "product_id",
        "product_name",
        "quantity",
        "unit_price",
    )
    return history_df if user_name is None else history_df.orderBy("line_no")


def page_of_sales(
    spark: SparkSession,
    location: Location,
    *,
    skip: int | None = None,
    fetch: int = 500
) -> DataFrame:
    """Return one page of all sales, newest first. ``skip`` defaults to half the row count."""
    sales_df = Store(spark, location).read(SALES)
    offset = (lambda row_count: row_count // 2) if skip is None else skip
    page_df = fetch_page(
        sales_df, ["-sale_ts", "agent_id", "product_id"], offset, fetch, "row_no"
    )
    return page_df.select("row_no", *SALES.columns).orderBy("row_no")


def latest_sale_per_agent(
    spark: SparkSession, location: Location, *, as_of: datetime = CLOSING_TIME
) -> DataFrame:
    """Return each agent's latest sale up to ``as_of``, if any, and the days since that sale."""
    store = Store(spark, location)
    partition_filter = days_between(last=as_of.date())
    sales_df = store.read(SALES, partition_filter).filter(
        F.col("sale_ts") <= timestamp_literal(as_of)
    )
    latest_df = top_per_group(sales_df, ["agent_id"], NEWEST_FIRST, 1, "line_no")
    return (
        store.read(AGENTS)
        .join(latest_df, "agent_id", "left")
        .select(
            "agent_id",
            F.isnotnull("sale_ts").alias("has_sales"),
            "sale_ts",
            "product_id",
            "quantity",
            "unit_price",
            F.datediff(day_of(timestamp_literal(as_of)), day_of("sale_ts")).alias(
                "idle_days"
            ),
        )
    )
