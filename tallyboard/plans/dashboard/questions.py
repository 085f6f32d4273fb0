"""Dashboard queries for a single page, a page view log, or ad hoc SQL."""

import json
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import CLOSING_TIME, REPORT_YEAR, WARN_RATIO
from tallyboard.functions.text import normalize_text
from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.ordered import number_rows
from tallyboard.plans.access.accounts import agents_by_name
from tallyboard.plans.dashboard.figures import (
    DASHBOARD,
    compute_period_metrics,
    sales_dashboard,
)
from tallyboard.plans.dashboard.history import NEWEST_FIRST
from tallyboard.plans.dashboard.periods import is_shown_at
from tallyboard.plans.database import SalesDatabase
from tallyboard.schema import AGENTS, PAGE_VIEWS, SALES, STORED_TABLES
from tallyboard.sources.statements import Parameter, run_statements
from tallyboard.sources.store import Location, Store

PAGE_METRIC_COLUMNS = [
    "from_date",
    "target_amount",
    "sales",
    "sales_prev_year",
    "discount_percent",
]
PAGE_DETAIL_COLUMNS = ["sale_ts", "product_name", "quantity", "unit_price"]

_SIGNED_IN_AGENT = """
    SELECT min(agent_id) FROM sales_agents
    WHERE lower(rtrim(user_name)) = lower(rtrim(:user_name))
"""
PAGE_STATEMENTS = (
    f"""
    SELECT agent_id, {", ".join(PAGE_METRIC_COLUMNS)}
    FROM sales_dashboard
    WHERE agent_id = ({_SIGNED_IN_AGENT}) AND :as_of BETWEEN from_date AND to_date
    ORDER BY from_date DESC LIMIT 1
    """,
    f"""
    SELECT agent_id, product_id, {", ".join(PAGE_DETAIL_COLUMNS)}
    FROM agent_sales JOIN products USING (product_id)
    WHERE agent_id = ({_SIGNED_IN_AGENT})
    """,
)

_REVIEW_FILTER = "sale_day BETWEEN :year_start AND date(:as_of) AND sale_ts <= :as_of"
# Year-end review: underperforming agents, product returns, and agents with sales but no target.
REVIEW_STATEMENTS = (
    """
    SELECT user_name, target_amount, sales, discount_percent
    FROM sales_dashboard
    WHERE from_date = :year_start AND coalesce(sales, 0) < :warn_ratio * target_amount
    """,
    f"""
    SELECT sku, product_name, returned
    FROM (
        SELECT product_id, -sum(quantity) AS returned
        FROM agent_sales
        WHERE quantity < 0 AND {_REVIEW_FILTER}
        GROUP BY product_id
    ) JOIN products USING (product_id)
    """,
    f"""
    SELECT user_name, sales
    FROM (
        SELECT agent_id, sum(quantity * unit_price) AS sales
        FROM agent_sales
        WHERE {_REVIEW_FILTER}
        GROUP BY agent_id
    ) JOIN sales_agents USING (agent_id) LEFT ANTI JOIN sales_targets USING (agent_id)
    """,
)
REVIEW_PARAMETERS = (
    Parameter("year_start", "date", date(REPORT_YEAR, 1, 1)),
    Parameter("as_of", "datetime2", CLOSING_TIME),
    Parameter("warn_ratio", "numeric(5,4)", WARN_RATIO),
)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def query_database(
    spark: SparkSession,
    location: Location,
    statements: Sequence[str],
    parameters: Sequence[Parameter] = (),
) -> list[DataFrame]:
    """Run queries against the four stored tables and the ``sales_dashboard`` view.

    ``agent_sales`` also exposes its partition column, ``sale_day``. Filtering or joining on it
    enables partition pruning.
    """
    store = Store(spark, location)
    for table in STORED_TABLES:
        # The projection makes the view read-only; Spark allows inserts into a view of a bare table.
        store.scan(table).select("*").createOrReplaceTempView(table.name)
    sales_dashboard(spark, location)
    return run_statements(spark, statements, parameters)


def run_statement_batch(
    spark: SparkSession,
    location: Location,
    *,
    statements: Sequence[str] = REVIEW_STATEMENTS,
    parameters: Sequence[Parameter] = REVIEW_PARAMETERS,
) -> DataFrame:
    """Run SQL queries with shared typed parameters, defaulting to the year-end review.

    The result schemas differ, so each result is serialized as JSON and tagged with its statement
    number: one ``header`` record with column names and types, and zero or more ``row`` records.
    Use ``query_database`` to get separate, typed DataFrames instead.
    """
    if not statements:
        raise ValueError("give at least one statement")
    output_dfs = []
    for statement_no, result_df in enumerate(
        query_database(spark, location, statements, parameters), 1
    ):
        dfs_by_kind = {
            "header": spark.sql("VALUES (0)").select(
                F.lit(json.dumps(result_df.dtypes))
            ),
            "row": result_df.select(F.to_json(F.struct("*"), _JSON_OPTIONS)),
        }
        output_dfs += [
            df.select(F.lit(statement_no), F.lit(kind), "*")
            for kind, df in dfs_by_kind.items()
        ]
    return union_all(
        df.toDF("result_set", "row_kind", "result_row") for df in output_dfs
    )


def query_agent_page(
    spark: SparkSession, location: Location, user_name: str | None, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the metrics and sales history for a user's page, each numbered by ``row_no``."""
    parameters = [
        Parameter("user_name", "nvarchar", user_name),
        Parameter("as_of", "datetime2", as_of),
    ]
    metrics_df, history_df = query_database(
        spark, location, PAGE_STATEMENTS, parameters
    )
    return (
        metrics_df.withColumn("row_no", F.lit(1).cast("bigint")),
        number_rows(history_df, [], NEWEST_FIRST, "row_no"),
    )


def agent_page_queries(
    spark: SparkSession,
    location: Location,
    *,
    user_name: str | None = None,
    as_of: datetime = CLOSING_TIME,
) -> DataFrame:
    """Return a user's page, with metrics as result set 1 and sales history as result set 2.

    The result is empty for an anonymous or unknown user.
    """
    combined_df = union_all(
        result_df.withColumn("result_set", F.lit(statement_no))
        for statement_no, result_df in enumerate(
            query_agent_page(spark, location, user_name, as_of), start=1
        )
    )
    return combined_df.select(
        "result_set", "row_no", "agent_id", *PAGE_METRIC_COLUMNS, *PAGE_DETAIL_COLUMNS
    )


def busiest_agent_page(spark: SparkSession, location: Location) -> DataFrame:
    """Return the page of the agent with the most sales, which is the most expensive to query."""
    store = Store(spark, location)
    counts_df = (
        store.read(SALES)
        .groupBy("agent_id")
        .count()
        .join(store.read(AGENTS), "agent_id")
    )
    top_agent = (
        counts_df.orderBy(F.desc("count"), "agent_id").select("user_name").first()
    )
    return agent_page_queries(
        spark, location, user_name=top_agent and top_agent.user_name
    )


def answer_dashboard_requests(spark: SparkSession, location: Location) -> DataFrame:
    """Return the metrics for each logged page view, or the reason none are available."""
    database = SalesDatabase.read(spark, location)
    log_df = Store(spark, location).read(PAGE_VIEWS)
    views_df = log_df.select(
        "request_id", "requested_at", normalize_text("user_name").alias("user_key")
    )
    agent_views_df = lookup(
        views_df.distinct(), agents_by_name(database.agents), ["user_key"], "left"
    )
    periods_df = DASHBOARD.conform(compute_period_metrics(database)).select(
        "agent_id",
        "from_date",
        "to_date",
        F.struct(*PAGE_METRIC_COLUMNS).alias("figures"),
    )
    responses_df = (
        lookup(
            agent_views_df,
            periods_df,
            ["agent_id"],
            "left",
            where=is_shown_at("requested_at"),
        )
        .groupBy("request_id", F.isnull("user_key").alias("is_anonymous"), "agent_id")
        .agg(
            F.size(F.collect_set("from_date")).alias("matched_periods"),
            F.max_by("figures", "from_date").alias("figures"),
        )
    )
    outcome = (
        F.when(F.col("is_anonymous"), "anonymous")
        .when(F.isnull("agent_id"), "unknown_user")
        .when(F.col("matched_periods") == 0, "no_period")
        .otherwise("ok")
    )
    return responses_df.select(
        "request_id",
        outcome.alias("outcome"),
        "agent_id",
        "matched_periods",
        "figures.*",
    )
