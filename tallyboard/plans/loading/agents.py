"""Create agent accounts from a roster."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.columns import any_null
from tallyboard.functions.money import zero_if_null
from tallyboard.functions.text import any_too_long, normalize_text
from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.screening import OUTCOME, RuleChain
from tallyboard.plans.access.accounts import agents_by_name
from tallyboard.plans.identities import reset_high_water_mark, next_id, get_used_names
from tallyboard.plans.ledger import ArchivableTable
from tallyboard.plans.loading.intake import LOADED, assign_ids, quarantine_rejected
from tallyboard.schema import AGENTS, ID, ROSTER, TEXT, Table
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

ADDED = "added"
ONBOARDED = Table(
    "onboarded_lines",
    {**ROSTER.columns, "agent_id": ID, "user_name": TEXT},
    key=("agent_id",),
)

_REPORT_COLUMNS = ["line_id", OUTCOME, "agent_id", "user_name"]


def with_user_names(roster_df: DataFrame, all_names_df: DataFrame) -> DataFrame:
    """Add ``namesakes``, the first name's count in ``all_names_df``, and derive ``user_name``."""
    counts_df = all_names_df.groupBy(
        normalize_text("first_name").alias("_first")
    ).count()
    joined_df = lookup(
        roster_df.withColumn("_first", normalize_text("first_name")),
        counts_df,
        ["_first"],
        "left",
    )
    full_name = F.concat("first_name", F.lit("."), "last_name")
    user_name = F.when(F.col("count") == 1, F.col("first_name")).otherwise(full_name)
    return joined_df.select(
        *roster_df.columns,
        zero_if_null("count").alias("namesakes"),
        F.lower(user_name).alias("user_name")
    )


def assign_new_user_names(roster_df: DataFrame, agents_df: DataFrame) -> DataFrame:
    """Add ``user_name``, accounting for existing agents; null if the first or last name is null."""
    all_names_df = union_all(df.select("first_name") for df in (roster_df, agents_df))
    named_df = with_user_names(roster_df, all_names_df)
    return named_df.withColumn(
        "user_name", F.when(F.isnotnull("last_name"), F.col("user_name"))
    )


def initial_credential(secret: Column | None = None) -> Column:
    """Generate an account token: securely random, or reproducible by anyone with ``secret``."""
    if secret is None:
        return F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    return F.sha2(F.concat_ws("/", secret, "agent_id", "user_name"), 256)


def _validate_roster(roster_df: DataFrame) -> RuleChain:
    max_lengths = {**ROSTER.widths, "user_name": AGENTS.widths["user_name"]}
    return (
        RuleChain(roster_df.withColumn("user_key", normalize_text("user_name")))
        .reject("missing", any_null(ROSTER.required))
        .reject("too_long", any_too_long(max_lengths))
    )


def derive_user_names(spark: SparkSession, location: Location) -> DataFrame:
    """Derive a user name for each roster row: the first name if unique, otherwise first.last."""
    roster_df = Store(spark, location).read(ROSTER)
    return with_user_names(roster_df, roster_df)


def replace_agents(store: Store, credential: Column, strict: bool = False) -> DataFrame:
    """Overwrite the agents table with the valid roster rows and return every row's outcome."""
    roster_df = store.read(ROSTER)
    rules = _validate_roster(with_user_names(roster_df, roster_df))
    validated_df = rules.reject_repeats("duplicate", ["user_key"]).accept(LOADED)
    outcomes_df = materialize(
        assign_ids(validated_df, LOADED, "agent_id", AGENTS.first_id, roster_df)
    )
    with store.transaction() as txn:
        accepted_df = quarantine_rejected(txn, ROSTER, outcomes_df, LOADED, strict)
        ArchivableTable(txn, AGENTS).replace(
            accepted_df.withColumn("credential", credential)
        )
        reset_high_water_mark(txn, AGENTS)
    return outcomes_df.select(*_REPORT_COLUMNS)


def load_agents(
    spark: SparkSession, location: Location, *, strict: bool = False
) -> DataFrame:
    """Reload all agents from the roster, assigning ids from 1000 in roster order."""
    return replace_agents(Store(spark, location), initial_credential(), strict)


def onboard_agents(spark: SparkSession, location: Location) -> DataFrame:
    """Append new agents from the roster, leaving existing accounts unchanged.

    Archived agents count as existing, so their ids and names are never reused.

    The ``onboarded_lines`` table makes reruns idempotent. Without it, someone onboarded as ``eva``
    would collide with their own first name and be added again as ``eva.berg``. A roster row counts
    as processed for as long as its account exists.
    """
    with Store(spark, location).transaction() as store:
        agents = ArchivableTable(store, AGENTS)
        onboarding_log = store.open(ONBOARDED)
        existing_df = agents.known()
        roster_df = store.read(ROSTER)
        onboarded_df = onboarding_log.read().join(
            existing_df, ["agent_id", "user_name"], "left_semi"
        )
        processed_df = roster_df.join(onboarded_df, list(ROSTER.columns)).withColumn(
            OUTCOME, F.lit(ADDED)
        )
        pending_df = roster_df.join(onboarded_df, list(ROSTER.columns), "left_anti")
        validated_df = (
            _validate_roster(assign_new_user_names(pending_df, existing_df))
            .reject_stored("duplicate", agents_by_name(processed_df), ["user_key"])
            .reject_stored(
                "taken", agents_by_name(get_used_names(store, AGENTS)), ["user_key"]
            )
            .reject_repeats("duplicate", ["user_key"])
            .accept(ADDED)
        )
        outcomes_df = materialize(
            assign_ids(
                validated_df, ADDED, "agent_id", next_id(store, AGENTS), roster_df
            )
        )

        accepted_df = quarantine_rejected(store, ROSTER, outcomes_df, ADDED)
        onboarding_log.merge(accepted_df)
        agents.append(accepted_df.withColumn("credential", initial_credential()))
    return union_all([outcomes_df, processed_df]).select(*_REPORT_COLUMNS)
