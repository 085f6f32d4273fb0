"""Render dashboard metrics as display values, statements and personalized notices."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import CLOSING_TIME
from tallyboard.functions.markup import escape_html, fill_template
from tallyboard.functions.money import (
    format_fixed_point,
    list_amount,
    net_amount,
    zero_if_null,
    rounded_percent,
    status_color,
    as_intermediate_decimal,
)
from tallyboard.functions.times import day_of, timestamp_literal
from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.ordered import (
    running_count,
    group_sum,
    with_running_aggregates,
    top_per_group,
)
from tallyboard.plans.dashboard.figures import get_metrics_as_of
from tallyboard.plans.dashboard.history import NEWEST_FIRST
from tallyboard.plans.dashboard.periods import (
    period_window,
    build_periods,
    is_shown_at,
    within_period,
)
from tallyboard.plans.database import SalesDatabase
from tallyboard.schema import ID, TEMPLATES, TEXT, Table
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

STATEMENTS = Table(
    "statements",
    dict(agent_id=ID, page_no="int", line_count="int", document=TEXT),
    key=("agent_id", "page_no"),
    # Keep row groups small: readers load one at a time, and a document can be hundreds of kilobytes.
    write_options={
        "parquet.block.row.count.limit": "128",
        "parquet.enable.dictionary": "false",
    },
)

# Placeholders available to every template, mapped to their tile columns.
TILE_PLACEHOLDERS = {
    "Year": "tile_year",
    "PrevYear": "prev_year",
    "Sales": "sales_text",
    "PrevSales": "prev_sales_text",
    "SalesTarget": "target_text",
    "Discount": "discount_text",
    "Status": "status",
}
_TILE_METRICS = ("from_date", "target_amount", "sales", "listed", "sales_prev_year")

# HTML table row for one sale in a statement.
LINE_TEMPLATE = (
    "<tr><td><%=Date%></td><td><%=Product%></td>"
    '<td class="number"><%=Quantity%></td><td class="number"><%=UnitPrice%></td></tr>'
)

NOTICE_TEMPLATES = ("notice_red", "notice_orange", "notice_green")


def with_tile_values(metrics: DataFrame) -> DataFrame:
    """Add display values to period metrics. Each exact value is rounded only once."""
    discount = rounded_percent(
        as_intermediate_decimal("listed") - as_intermediate_decimal("sales"), "listed"
    )
    return metrics.withColumns(
        {
            "tile_year": F.year("from_date"),
            "prev_year": F.year("from_date") - 1,
            "sales_text": format_fixed_point(zero_if_null("sales")),
            "prev_sales_text": format_fixed_point(zero_if_null("sales_prev_year")),
            "target_text": format_fixed_point("target_amount"),
            "discount_text": F.concat(format_fixed_point(discount), F.lit("%")),
            "status": status_color("sales", "target_amount"),
        }
    )


def dashboard_tiles(
    spark: SparkSession, location: Location, *, as_of: datetime = CLOSING_TIME
) -> DataFrame:
    """Return the display text and status color for each agent's four tiles at ``as_of``."""
    metrics = get_metrics_as_of(SalesDatabase.read(spark, location), as_of)
    return with_tile_values(metrics).select("agent_id", *TILE_PLACEHOLDERS.values())


def render_statements(
    spark: SparkSession,
    location: Location,
    *,
    as_of: datetime = CLOSING_TIME,
    page_size: int = 1000,
) -> DataFrame:
    """Write each agent's statement (tiles and full sales history) to the ``statements`` table.

    The history is paginated, so document and task sizes stay bounded however many sales an agent
    has. The table is plain Parquet, and a rerun overwrites the previous documents.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one line")
    store = Store(spark, location)
    database = SalesDatabase.read(spark, location)
    current_periods = materialize(_get_current_periods(database, as_of))
    is_page_start = F.expr(f"(line_no - 1) % {page_size} = 0")
    lines = _lines_with_totals(database, current_periods).select(
        "agent_id",
        F.expr(f"(line_no - 1) DIV {page_size} + 1").alias("page_no"),
        "line_no",
        _render_sale_row().alias("markup"),
        *(F.when(is_page_start, F.col(name)).alias(name) for name in _TILE_METRICS),
    )
    first_pages = current_periods.selectExpr(
        "agent_id", "1 AS page_no", "from_date", "target_amount"
    )
    pages = (
        union_all([lines, first_pages])
        .groupBy("agent_id", "page_no")
        .agg(
            F.count("line_no").alias("line_count"),
            F.expr("listagg(markup) WITHIN GROUP (ORDER BY line_no)").alias("details"),
            *(F.max(name).alias(name) for name in _TILE_METRICS),
        )
    )
    template = _read_templates(store, ["statement"]).get("statement")
    document = fill_template(template, {**TILE_PLACEHOLDERS, "SalesDetails": "details"})
    documents = with_tile_values(pages).withColumn("document", document)
    return store.published(STATEMENTS).replace(
        documents.sortWithinPartitions(*STATEMENTS.key)
    )


def _get_current_periods(database: SalesDatabase, as_of: datetime) -> DataFrame:
    """Return each known agent's period at ``as_of``, with the prior period's start as ``previous_start``."""
    periods = build_periods(
        database.targets.join(database.agents, "agent_id", "left_semi")
    )
    periods = periods.withColumn(
        "previous_start", F.lag("from_date").over(period_window())
    )
    matching_periods = periods.filter(is_shown_at(timestamp_literal(as_of)))
    return top_per_group(
        matching_periods, ["agent_id"], ["-from_date"], 1, "_rank"
    ).drop("_rank")


def _lines_with_totals(
    database: SalesDatabase, current_periods: DataFrame
) -> DataFrame:
    """Number each agent's sales of known products and compute the tile totals in the same pass."""
    sales = lookup(database.product_sales(), current_periods, ["agent_id"])
    is_current = within_period("sale_ts")
    is_previous = F.expr("sale_ts >= previous_start AND sale_ts < from_date")
    aggregates = {
        "line_no": running_count(),
        "sales": group_sum(F.when(is_current, net_amount())),
        "listed": group_sum(F.when(is_current, list_amount())),
        "sales_prev_year": group_sum(F.when(is_previous, net_amount())),
    }
    return with_running_aggregates(
        sales, ["agent_id"], NEWEST_FIRST, aggregates, spread_like=database.sales
    )


def _render_sale_row() -> Column:
    values = {
        "Date": day_of("sale_ts"),
        "Product": escape_html("product_name"),
        "Quantity": format_fixed_point("quantity", places=1),
        "UnitPrice": format_fixed_point("unit_price"),
    }
    return fill_template(LINE_TEMPLATE, values)


def render_status_notices(
    spark: SparkSession, location: Location, *, as_of: datetime = CLOSING_TIME
) -> DataFrame:
    """Render a personalized notice for each agent, using the template for their status color."""
    templates = _read_templates(Store(spark, location), NOTICE_TEMPLATES)
    values = {
        **TILE_PLACEHOLDERS,
        "FirstName": escape_html("first_name"),
        "LastName": escape_html("last_name"),
    }
    notices = (
        F.when(
            F.col("template_name") == name, fill_template(templates.get(name), values)
        )
        for name in NOTICE_TEMPLATES
    )
    return (
        with_tile_values(get_metrics_as_of(SalesDatabase.read(spark, location), as_of))
        .withColumn("template_name", F.concat(F.lit("notice_"), "status"))
        .select("agent_id", "template_name", F.coalesce(*notices).alias("notice"))
    )


def _read_templates(store: Store, names: Sequence[str]) -> dict[str, str]:
    """Return template text by name, omitting missing templates. Collects at most one row per name."""
    return dict(
        store.read(TEMPLATES).filter(F.col("template_name").isin(*names)).collect()
    )
