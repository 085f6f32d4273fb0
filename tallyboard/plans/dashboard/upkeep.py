"""Refresh the dashboard incrementally, publish its underlying sales, and reconcile its totals."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import as_total, list_amount, net_amount
from tallyboard.functions.times import day_of
from tallyboard.operators.joins import union_all
from tallyboard.operators.key_filter import KeyFilter
from tallyboard.operators.spread import SkewPartitioner, compute_key_sizes
from tallyboard.plans.dashboard.basis import SourceFingerprint
from tallyboard.plans.dashboard.figures import DASHBOARD, compute_period_metrics
from tallyboard.plans.dashboard.periods import (
    open_end_date,
    build_periods,
    within_period,
)
from tallyboard.plans.database import SalesDatabase
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.corrections import (
    apply_changes,
    get_latest_changes,
    validate_corrections,
)
from tallyboard.plans.loading.targets import (
    get_latest_revisions,
    upsert_revisions,
    validate_revisions,
)
from tallyboard.schema import (
    AGENTS,
    CORRECTIONS,
    DATE,
    ID,
    PRODUCTS,
    SALES,
    TARGET_FEED,
    TARGETS,
    TEXT,
    TIME,
    Partition,
    Table,
    days_in_year,
)
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

PRICED_SALES = Table(
    "priced_sales",
    dict(
        sale_ts=TIME,
        agent_id=ID,
        product_id=ID,
        sku=TEXT,
        sale_year="int",
        net_amount="decimal(25,4)",
        list_amount="decimal(25,4)",
        from_date=DATE,
    ),
    key=SALES.key,
    partition=Partition("sale_year", "year(sale_ts)"),
)

_RESTATABLE_COLUMNS = ("to_date", "target_amount", "sales", "sales_prev_year")


def refresh_dashboard(spark: SparkSession, location: Location) -> DataFrame:
    """Incrementally refresh the stored dashboard with sale corrections and target revisions.

    Builds ``sales_dashboard`` first if it does not exist. An agent is recomputed only if the
    content of their rows or pending changes, or the list price of a product they sold, differs
    from the last refresh. This holds however the tables were modified, and whether or not the
    changes have already been applied. Each row is labeled ``new``, ``restated`` or ``same``.
    """
    with Store(spark, location).transaction() as store:
        inputs = _RefreshInputs(store)
        dashboard = store.open(DASHBOARD)
        if not dashboard.written:
            dashboard.replace(compute_period_metrics(inputs.database))
        before_df = dashboard.read()
        stale_ids_df = materialize(inputs.causes().select("agent_id").distinct())
        unchanged_df = before_df.join(stale_ids_df, "agent_id", "left_anti")
        dashboard.replace(union_all([unchanged_df, inputs.figures_of(stale_ids_df)]))
        inputs.basis.record(store)
    return _compare_dashboards(before_df, dashboard.read())


def outdated_figures(spark: SparkSession, location: Location) -> DataFrame:
    """Return the agents a refresh would recompute, with the source tables that changed for each."""
    return _RefreshInputs(Store(spark, location)).causes()


class _RefreshInputs:
    """The source tables, their pending changes, and a fingerprint of both."""

    def __init__(self, store: Store):
        # A pending change may restore an archived parent, which has no live rows until then.
        agents_df, products_df = (
            ArchivableTable(store, parent).known() for parent in (AGENTS, PRODUCTS)
        )
        self.database = SalesDatabase(
            agents_df, products_df, store.read(TARGETS), store.read(SALES)
        )
        self._changes = materialize(get_latest_changes(validate_corrections(store)))
        self._revisions = materialize(
            get_latest_revisions(validate_revisions(store).passed())
        )
        fingerprint = SourceFingerprint.of(self.database)
        self._earlier = (
            SourceFingerprint.recorded(store)
            if store.open(DASHBOARD).written
            else fingerprint
        )
        self.basis = fingerprint.including(
            {CORRECTIONS: self._changes, TARGET_FEED: self._revisions}
        )

    def causes(self) -> DataFrame:
        sales_df = union_all([self.database.sales, self._changes])
        return self.basis.changes_since(self._earlier, sales_df)

    def figures_of(self, agent_ids_df: DataFrame) -> DataFrame:
        filtered_db = self.database.of_agents(agent_ids_df)
        targets_df = TARGETS.conform(
            upsert_revisions(filtered_db.targets, self._revisions)
        )
        # The filter's few false positives are dropped later because their agents are excluded.
        candidates_df = KeyFilter(agent_ids_df, AGENTS.key).candidates(
            self.database.sales
        )
        sales_df = apply_changes(candidates_df, self._changes)
        return DASHBOARD.conform(
            compute_period_metrics(
                replace(filtered_db, targets=targets_df, sales=sales_df)
            )
        )


def _compare_dashboards(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    metrics = F.struct(*_RESTATABLE_COLUMNS)
    old_metrics_df = before_df.select(*DASHBOARD.key, metrics.alias("old"))
    refresh_result = F.when(F.isnull("old"), "new").when(
        metrics == F.col("old"), "same"
    )
    return after_df.join(old_metrics_df, list(DASHBOARD.key), "left").select(
        *DASHBOARD.key,
        *_RESTATABLE_COLUMNS,
        "discount_percent",
        F.col("old.sales").alias("old_sales"),
        refresh_result.otherwise("restated").alias("refresh_result"),
    )


def publish_priced_sales(
    spark: SparkSession, location: Location, *, year: int | None = None
) -> DataFrame:
    """Publish each sale with its amounts and target period to the ``priced_sales`` table.

    The table is plain Parquet, partitioned by year. With ``year``, only that partition is replaced.
    """
    store = Store(spark, location)
    sales_df = store.read(SALES, None if year is None else days_in_year(year))
    targets_df = store.read(TARGETS)
    products_df = store.read(PRODUCTS)
    # Each write task sorts its rows by year, so the row count per task must stay bounded.
    partitioner = SkewPartitioner.over(union_all([sales_df, targets_df, products_df]))
    period_sales_df = partitioner.lookup(
        sales_df,
        build_periods(targets_df),
        ["agent_id"],
        "left",
        within_period("sale_ts"),
        hashed=True,
    )
    # Join products last to avoid shuffling the SKU and list price with every sale.
    enriched_df = partitioner.lookup(
        period_sales_df.select(*SALES.columns, "from_date"),
        products_df,
        ["product_id"],
        sizes=compute_key_sizes(sales_df, ["product_id"]),
        hashed=True,
    )
    derived_columns = dict(
        sale_year=F.year("sale_ts"), net_amount=net_amount(), list_amount=list_amount()
    )
    with partitioner.scanning(spark):
        return store.published(PRICED_SALES).replace(
            enriched_df.withColumns(derived_columns), year
        )


def reconcile_dashboard(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate each agent's sales by dashboard coverage category.

    The dashboard total consists of ``own_year`` and ``carried`` (counted under an earlier year's
    target). It excludes ``no_target``, ``before_first_target`` and ``after_end``.
    """
    store = Store(spark, location)
    daily_sales_df = (
        store.read(SALES)
        .groupBy("agent_id", day_of("sale_ts").alias("day"))
        .agg(
            F.count("*").alias("sale_count"),
            F.sum(net_amount()).alias("amount"),
            F.min("sale_ts").alias("first_ts"),
            F.max("sale_ts").alias("last_ts"),
        )
    )
    target_years_df = (
        store.read(TARGETS)
        .groupBy("agent_id")
        .agg(
            F.min("target_year").alias("first_target"),
            F.collect_set(F.year("target_year")).alias("target_years"),
        )
    )
    coverage = (
        F.when(F.isnull("first_target"), "no_target")
        .when(F.col("day") < F.col("first_target"), "before_first_target")
        .when(F.col("day") >= open_end_date(), "after_end")
        .when(F.array_contains("target_years", F.year("day")), "own_year")
        .otherwise("carried")
    )
    return (
        daily_sales_df.join(target_years_df, "agent_id", "left")
        .groupBy("agent_id", coverage.alias("coverage"))
        .agg(
            F.sum("sale_count").alias("sale_count"),
            as_total(F.sum("amount")).alias("amount"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
