"""Export a pseudonymized copy of the database that preserves all metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.text import secret_column
from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.ordered import number_rows
from tallyboard.plans.dashboard.figures import DASHBOARD, compute_period_metrics
from tallyboard.plans.database import SalesDatabase
from tallyboard.plans.loading.agents import initial_credential
from tallyboard.schema import AGENTS
from tallyboard.sources.published import PublishedDatabase
from tallyboard.sources.scratch import materialize, scratch_block, new_scratch_path
from tallyboard.sources.store import Location

# This secret is public, so it must only be used for dry runs that persist nothing.
TRIAL_SECRET = "trial-secret"


def export_masked_copy(
    spark: SparkSession,
    location: Location,
    *,
    secret: str | None = None,
    destination: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Export the four tables with agent identities masked, and return the export's dashboard.

    Agents get new names, credentials and ids. Ids start at 1000 and are ordered by a hash of
    ``secret`` and the original id, so they are deterministic for a given secret. ``destination``
    becomes a standalone source folder. It must be new or contain a previous export, in which case
    all four tables are replaced atomically.

    Two exports could be linked through their sales, so the destination never holds more than one.
    Staged and previous exports are kept in ``workspace``, which defaults to the parent folder.
    """
    if destination is not None and not secret:
        raise ValueError("an export that is kept needs a secret")
    path = destination or new_scratch_path(spark, "masked")
    export = PublishedDatabase(spark, path, "_masked_copy", workspace)
    with scratch_block(spark):
        masked = _mask_database(
            SalesDatabase.read(spark, location), secret or TRIAL_SECRET
        ).by_table()
        # Sort by the masked keys, since the original row order would leak the original ids.
        export.replace(
            {
                table: table.conform(masked[table]).orderBy(*table.key)
                for table in masked
            }
        )
    dashboard = DASHBOARD.conform(
        compute_period_metrics(SalesDatabase.read(spark, path))
    )
    return dashboard.drop("first_name", "last_name")


def _mask_database(database: SalesDatabase, secret: str) -> SalesDatabase:
    dfs_to_mask = database.agents, database.targets, database.sales
    agent_ids = union_all(df.select("agent_id") for df in dfs_to_mask).distinct()
    token = F.sha2(
        F.concat_ws(":", secret_column(agent_ids.sparkSession, secret), "agent_id"), 256
    )
    tokens = materialize(agent_ids.withColumn("token", token))
    numbered = number_rows(tokens, [], ["token"], "new_id", AGENTS.first_id)
    id_mapping = materialize(numbered.drop("token"))
    agents, targets, sales = (
        lookup(df, id_mapping, ["agent_id"]).withColumn("agent_id", F.col("new_id"))
        for df in dfs_to_mask
    )
    masked_columns = {
        "first_name": F.lit("Agent"),
        "last_name": F.col("agent_id"),
        "user_name": F.concat(F.lit("agent."), "agent_id"),
        "credential": initial_credential(),
    }
    return SalesDatabase(
        agents.withColumns(masked_columns), database.products, targets, sales
    )
