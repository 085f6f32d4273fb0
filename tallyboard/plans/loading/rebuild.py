"""Rebuild the full sales database from the roster and catalogue feeds."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from tallyboard.defaults import PLAN_YEAR, SEED
from tallyboard.functions.text import secret_column
from tallyboard.plans.loading.agents import initial_credential, replace_agents
from tallyboard.plans.loading.products import load_products
from tallyboard.plans.loading.registering import (
    CatalogSnapshot,
    register_sales_database,
)
from tallyboard.plans.loading.starter import synthesize_sales
from tallyboard.plans.quality.stored import require_no_violations, verify_stored_tables
from tallyboard.plans.targets.planning import plan_targets
from tallyboard.schema import DATABASE_TABLES
from tallyboard.sources.files import Folder
from tallyboard.sources.store import Location, Store

CREDENTIAL_SECRET_PATH = "_secrets/initial_credentials"


def _get_or_create_secret(store: Store) -> str:
    """Return the warehouse's random secret, generating it on first use."""
    warehouse = Folder(store.spark, store.folders.warehouse)
    if not warehouse.has(CREDENTIAL_SECRET_PATH):
        warehouse.create_text(CREDENTIAL_SECRET_PATH, secrets.token_hex(32))
    return warehouse.read_text(CREDENTIAL_SECRET_PATH)


def rebuild_sales_database(
    spark: SparkSession,
    location: Location,
    *,
    namespace: str | None = None,
    year: int = PLAN_YEAR,
    seed: int = SEED,
) -> DataFrame:
    """Truncate the tables, load agents and products, generate targets and sales, then validate.

    The new database replaces the old one and its archive only after passing validation. Until then
    the namespace stays empty, so an interrupted run exposes no partial data. Output is
    deterministic for a given seed and warehouse. Initial credentials are derived from a random
    secret stored in the warehouse. Returns the rows of the dashboard view.
    """
    store = Store(spark, location)
    snapshot = CatalogSnapshot(store, namespace)
    snapshot.clear()
    with store.transaction() as txn:
        for table in filter(txn.has, reversed(DATABASE_TABLES)):
            txn.open(table).clear()
        replace_agents(
            txn, initial_credential(secret_column(spark, _get_or_create_secret(store)))
        )
        load_products(spark, txn.folders)
        plan_targets(spark, txn.folders, year=year)
        synthesize_sales(spark, txn.folders, year=year, seed=seed)
        require_no_violations(verify_stored_tables(spark, txn.folders))

    dashboard = register_sales_database(spark, store.folders, namespace=snapshot.name)
    return dashboard.drop("first_name", "last_name")
