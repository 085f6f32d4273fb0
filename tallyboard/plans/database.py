"""A container for the four stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.text import normalize_text
from tallyboard.operators.joins import lookup
from tallyboard.schema import STORED_TABLES, Table
from tallyboard.sources.store import Location, Store

# Name of the catalog view that joins sales to products.
PRODUCT_SALES = "product_sales"


@dataclass(frozen=True)
class SalesDatabase:
    """Agents, products, targets and sales, plus the catalog's ``joined`` view if it has one."""

    agents: DataFrame
    products: DataFrame
    targets: DataFrame
    sales: DataFrame
    joined: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, location: Location) -> SalesDatabase:
        """Read the current state of the tables at ``location``."""
        return cls.of(Store(spark, location))

    @classmethod
    def of(cls, store: Store) -> SalesDatabase:
        """Read the tables through an existing store."""
        return cls(*map(store.read, STORED_TABLES), store.registered(PRODUCT_SALES))

    def product_sales(self) -> DataFrame:
        """Return sales joined to products, excluding sales of unknown products."""
        if self.joined is not None:
            return self.joined
        return lookup(self.sales, self.products, ["product_id"])

    def by_table(self) -> dict[Table, DataFrame]:
        """Map each table to its DataFrame, parent tables first."""
        dfs = self.agents, self.products, self.targets, self.sales
        return dict(zip(STORED_TABLES, dfs, strict=True))

    def of_user(self, user_name: str | None) -> SalesDatabase:
        """Filter to the agent with this user name, or keep all rows if it is ``None``.

        An unknown name matches no rows. The agent id filter is pushed down to the scans.
        """
        if user_name is None:
            return self
        matched_df = self.agents.filter(
            normalize_text("user_name") == normalize_text(F.lit(user_name))
        )
        agent_filter = F.col("agent_id") == matched_df.agg(F.min("agent_id")).scalar()
        agents_df, targets_df, sales_df, joined_df = (
            None if df is None else df.filter(agent_filter)
            for df in (self.agents, self.targets, self.sales, self.joined)
        )
        return SalesDatabase(agents_df, self.products, targets_df, sales_df, joined_df)

    def of_agents(self, agent_ids_df: DataFrame) -> SalesDatabase:
        """Filter to the given agent ids, which must be distinct."""
        agents_df, targets_df, sales_df = (
            lookup(df, agent_ids_df, ["agent_id"], "left_semi")
            for df in (self.agents, self.targets, self.sales)
        )
        return SalesDatabase(agents_df, self.products, targets_df, sales_df)
