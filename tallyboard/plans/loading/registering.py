"""Register a snapshot of the four stored tables in the Spark catalog for SQL and reporting."""

from collections.abc import Mapping
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tallyboard.defaults import OPEN_END_DATE
from tallyboard.functions.money import INTERMEDIATE_DECIMAL_TYPE
from tallyboard.operators.buckets import MAX_BUCKETS, SALT_COLUMN, salt_join_keys
from tallyboard.plans.dashboard.figures import DASHBOARD, sales_dashboard
from tallyboard.plans.database import PRODUCT_SALES, SalesDatabase
from tallyboard.schema import (
    AGENTS,
    PRODUCTS,
    SALES,
    STORED_TABLES,
    TARGETS,
    TOTAL,
    Table,
)
from tallyboard.sources.catalog import BucketSpec, Namespace
from tallyboard.sources.files import Folder
from tallyboard.sources.published import new_edition
from tallyboard.sources.store import Location, Store

DEFAULT_NAMESPACE = "tallyboard"
# Trial runs use a separate namespace so they don't overwrite the tables SQL clients query.
TRIAL_NAMESPACE = "tallyboard_trial"

BUCKETED_PRODUCTS, BUCKETED_SALES = (
    Table(f"bucketed_{table.name}", {**table.columns, SALT_COLUMN: "int"}, table.key)
    for table in (PRODUCTS, SALES)
)
SALES_PER_BUCKET = 50_000_000
# Sized to fit in a single task's hash table, which, unlike a sort, cannot spill to disk.
PRODUCTS_PER_BUCKET = 1_000_000


class CatalogSnapshot:
    """A catalog namespace backed by files in the warehouse."""

    def __init__(self, store: Store, namespace: str | None):
        self.name = namespace or (
            TRIAL_NAMESPACE if store.is_trial else DEFAULT_NAMESPACE
        )
        self.catalog = Namespace(store.spark, self.name, store.path("_catalog"))
        self._warehouse = Folder(store.spark, store.folders.warehouse)

    def clear(self) -> None:
        """Drop the views and then the tables, child tables first."""
        tables = (*STORED_TABLES, BUCKETED_PRODUCTS, BUCKETED_SALES)
        names = (
            DASHBOARD.name,
            PRODUCT_SALES,
            SALES.name,
            *(t.name for t in reversed(tables)),
        )
        for name in dict.fromkeys(names):
            self.catalog.drop(name)

    def replace(
        self,
        tables: Mapping[Table, DataFrame],
        views: Mapping[str, str],
        buckets: BucketSpec | None = None,
    ) -> None:
        """Replace the tables and views. The old ones stay queryable until all files are written."""
        bucket_specs = {
            table: buckets if SALT_COLUMN in table.columns else None for table in tables
        }
        snapshot_dir = self._warehouse.child(f"_snapshots/{self.name.lower()}")
        with new_edition(snapshot_dir, self._warehouse) as staging_dir:
            for table, df in tables.items():
                self.catalog.write_files(
                    table, df, f"{staging_dir.path}/{table.name}", bucket_specs[table]
                )
            self.clear()
        for table in tables:
            self.catalog.create_table(
                table, f"{snapshot_dir.path}/{table.name}", bucket_specs[table]
            )
        for name, query in {
            **views,
            DASHBOARD.name: dashboard_view(self.catalog.name),
        }.items():
            self.catalog.create_view(name, query)


def register_sales_database(
    spark: SparkSession, location: Location, *, namespace: str | None = None
) -> DataFrame:
    """Register a snapshot of the four tables in the catalog and return its dashboard view.

    SQL clients see this snapshot until the tables are registered again. The namespace defaults to
    ``tallyboard``.
    """
    store = Store(spark, location)
    snapshot = CatalogSnapshot(store, namespace)
    sales_table, products_table = (
        f"{snapshot.catalog.name}.{table.name}" for table in (SALES, PRODUCTS)
    )
    join_query = f"SELECT * FROM {sales_table} JOIN {products_table} USING (product_id)"
    snapshot.replace(SalesDatabase.of(store).by_table(), {PRODUCT_SALES: join_query})
    return snapshot.catalog.read(DASHBOARD.name)


def bucket_sales_database(
    spark: SparkSession,
    location: Location,
    *,
    namespace: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Register the tables with sales and products co-bucketed, and return their dashboard.

    Once the products table is too large to broadcast, every report would shuffle all sales for the
    join. This job pays for that shuffle once. Reports that use the namespace as their ``catalog``,
    and queries on its ``product_sales`` view, then use a bucketed join. Skewed product keys are
    salted across several buckets. The default bucket count is derived from the two table sizes.
    """
    store = Store(spark, location)
    snapshot = CatalogSnapshot(store, namespace)
    database = SalesDatabase.of(store)
    min_hash_buckets = ceil(database.products.count() / PRODUCTS_PER_BUCKET)
    if buckets is None:
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        desired_buckets = max(
            min_hash_buckets,
            shuffle_partitions,
            ceil(database.sales.count() / SALES_PER_BUCKET),
        )
        buckets = min(desired_buckets, MAX_BUCKETS)
    tables = {
        AGENTS: database.agents,
        PRODUCTS: database.products,
        TARGETS: database.targets,
    }
    tables[BUCKETED_SALES], tables[BUCKETED_PRODUCTS] = salt_join_keys(
        database.sales, database.products, "product_id", buckets
    )

    hint = "/*+ SHUFFLE_HASH(p) */" if buckets >= min_hash_buckets else ""
    sales_table, products_table = (
        f"{snapshot.catalog.name}.{table.name}"
        for table in (BUCKETED_SALES, BUCKETED_PRODUCTS)
    )
    views = {
        SALES.name: f"SELECT * EXCEPT ({SALT_COLUMN}) FROM {sales_table}",
        PRODUCT_SALES: f"""SELECT {hint} * EXCEPT ({SALT_COLUMN})
            FROM {sales_table} JOIN {products_table} p USING (product_id, {SALT_COLUMN})""",
    }
    snapshot.replace(tables, views, BucketSpec(buckets, ["product_id", SALT_COLUMN]))
    return sales_dashboard(spark, replace(store.folders, catalog=snapshot.name))


def dashboard_view(namespace: str) -> str:
    """Return the SQL definition of the dashboard view, including each period's ``sale_count``."""
    return f"""
        WITH periods AS (
            SELECT agent_id, target_amount, target_year AS from_date,
                   lead(target_year, 1, DATE '{OPEN_END_DATE}')
                       OVER (PARTITION BY agent_id ORDER BY target_year) AS to_date
            FROM {namespace}.sales_targets
        ), days AS (
            SELECT agent_id AS seller_id, CAST(sale_ts AS date) AS day, count(*) AS sale_count,
                   sum(quantity * unit_price) AS sales, sum(quantity * list_price) AS listed
            FROM {namespace}.{PRODUCT_SALES}
            GROUP BY ALL
        ), totals AS (
            SELECT periods.*, coalesce(sum(sale_count), 0) AS sale_count,
                   CAST(sum(sales) AS {TOTAL}) AS sales, CAST(sum(listed) AS {INTERMEDIATE_DECIMAL_TYPE}) AS listed
            FROM periods
            LEFT JOIN days ON seller_id = agent_id AND day >= from_date AND day < to_date
            GROUP BY ALL
        )
        SELECT agent_id, user_name, first_name, last_name, from_date, to_date, target_amount,
               sale_count, sales,
               lag(sales, 1, 0) OVER (PARTITION BY agent_id ORDER BY from_date) AS sales_prev_year,
               100 * try_divide(double(listed - CAST(sales AS {INTERMEDIATE_DECIMAL_TYPE})), double(listed))
                   AS discount_percent
        FROM totals JOIN {namespace}.sales_agents USING (agent_id)
    """
