"""Fingerprint the dashboard's source data for content-based change detection.

An agent's metrics depend only on that agent's rows and the list prices of the products they sold,
so it is enough to store a digest of each agent's rows, plus the prices.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.differences import (
    DIGEST_COLUMNS,
    compute_content_digests,
    diff_keys,
)
from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.key_filter import KeyFilter
from tallyboard.plans.database import SalesDatabase
from tallyboard.schema import AGENTS, ID, MONEY, PRODUCTS, SALES, TARGETS, TEXT, Table
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Store

DASHBOARD_DIGESTS = Table(
    "dashboard_digests",
    dict(agent_id=ID, table_name=TEXT, **DIGEST_COLUMNS),
    ("agent_id", "table_name"),
)
DASHBOARD_PRICES = Table(
    "dashboard_prices", dict(product_id=ID, list_price=MONEY), PRODUCTS.key
)


@dataclass(frozen=True)
class SourceFingerprint:
    """A content digest per agent and source table, plus every product's list price."""

    digests: DataFrame
    prices: DataFrame

    @classmethod
    def of(cls, database: SalesDatabase) -> SourceFingerprint:
        """Fingerprint the current tables. Sales rows are scanned once and never shuffled."""
        agents = database.agents.drop("credential")
        tables = {AGENTS: agents, TARGETS: database.targets, SALES: database.sales}
        prices = DASHBOARD_PRICES.conform(database.products)
        return cls(materialize(_compute_agent_digests(tables)), materialize(prices))

    @classmethod
    def recorded(cls, store: Store) -> SourceFingerprint:
        """Load the fingerprint of the stored dashboard."""
        return cls(
            store.read_or_empty(DASHBOARD_DIGESTS),
            store.read_or_empty(DASHBOARD_PRICES),
        )

    def including(self, tables: Mapping[Table, DataFrame]) -> SourceFingerprint:
        """Return a copy extended with digests of ``tables``, whose rows must each belong to an agent."""
        return SourceFingerprint(
            union_all([self.digests, _compute_agent_digests(tables)]), self.prices
        )

    def record(self, store: Store) -> None:
        """Save this as the fingerprint of the stored dashboard."""
        store.open(DASHBOARD_DIGESTS).replace(self.digests)
        store.open(DASHBOARD_PRICES).replace(self.prices)

    def changes_since(self, previous: SourceFingerprint, sales: DataFrame) -> DataFrame:
        """Return each ``agent_id`` whose metrics may have changed, once per changed ``table_name``.

        An inserted, updated or deleted price affects the agents who have that product in ``sales``.
        """
        changed_keys = diff_keys(previous.digests, self.digests, DASHBOARD_DIGESTS.key)
        repriced_products = materialize(
            diff_keys(previous.prices, self.prices, PRODUCTS.key)
        )
        if repriced_products.isEmpty():
            return changed_keys
        candidate_sales = KeyFilter(repriced_products, PRODUCTS.key).candidates(sales)
        affected_agents = (
            lookup(candidate_sales, repriced_products, PRODUCTS.key)
            .select("agent_id")
            .distinct()
        )
        return union_all(
            [
                changed_keys,
                affected_agents.withColumn("table_name", F.lit(PRODUCTS.name)),
            ]
        )


def _compute_agent_digests(tables: Mapping[Table, DataFrame]) -> DataFrame:
    return union_all(
        compute_content_digests(df, ["agent_id"]).withColumn(
            "table_name", F.lit(table.name)
        )
        for table, df in tables.items()
    )
