"""Match login requests to accounts.

Usernames match ignoring case and trailing spaces; credentials must match exactly. Form values are
only ever compared as data, so user input cannot broaden a match through injection.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import zero_if_null
from tallyboard.functions.text import normalize_text
from tallyboard.operators.joins import lookup
from tallyboard.schema import AGENTS, LOGINS
from tallyboard.sources.store import Location, Store

FORM_FIELDS = ["user_name", "credential"]


def agents_by_name(agents: DataFrame) -> DataFrame:
    """Map each normalized username (``user_key``) to its agent, using the lowest ID on collisions."""
    by_name = agents.groupBy(normalize_text("user_name").alias("user_key"))
    return by_name.agg(F.min("agent_id").alias("agent_id"))


def with_account(requests: DataFrame, agents: DataFrame) -> DataFrame:
    """Add ``user_key`` to all requests, and ``agent_id`` and ``stored_name`` to successful ones."""
    accounts = agents.groupBy(
        normalize_text("user_name").alias("user_key"), "credential"
    ).agg(
        F.min("agent_id").alias("agent_id"),
        F.min_by("user_name", "agent_id").alias("stored_name"),
    )
    keyed_requests = requests.withColumn("user_key", normalize_text("user_name"))
    return lookup(keyed_requests, accounts, ["user_key", "credential"], "left")


def read_login_forms(store: Store) -> DataFrame:
    """Read the deduplicated form values submitted with each login request."""
    return store.read(LOGINS).select("request_id", *FORM_FIELDS).distinct()


def match_accounts(spark: SparkSession, location: Location) -> DataFrame:
    """Return whether each login request is accepted, along with the matching agent."""
    store = Store(spark, location)
    return with_account(read_login_forms(store), store.read(AGENTS)).select(
        "request_id",
        F.isnotnull("agent_id").alias("accepted"),
        "agent_id",
        F.col("stored_name").alias("user_name"),
    )


def shared_credentials(spark: SparkSession, location: Location) -> DataFrame:
    """Find accounts whose credential should be rotated because it is shared or used in guesses.

    A guess is a failed login that tried the credential against an existing username.
    Accounts that share a credential have the same ``first_agent_id``.
    """
    store = Store(spark, location)
    agents = store.read(AGENTS)
    attempts = read_login_forms(store).groupBy("user_name", "credential").count()
    failed_logins = with_account(attempts, agents).filter(F.isnull("agent_id"))
    guess_counts = (
        lookup(
            failed_logins,
            agents_by_name(agents).select("user_key"),
            ["user_key"],
            "left_semi",
        )
        .groupBy("credential")
        .agg(F.sum("count").alias("guess_count"))
    )
    exposed_credentials = (
        agents.groupBy("credential")
        .agg(
            F.min("agent_id").alias("first_agent_id"),
            F.count("*").alias("account_count"),
        )
        .join(guess_counts, "credential", "left")
        .filter((F.col("account_count") > 1) | F.isnotnull("guess_count"))
    )
    return lookup(agents, exposed_credentials, ["credential"]).select(
        "agent_id",
        "first_agent_id",
        "account_count",
        zero_if_null("guess_count").alias("guess_count"),
    )
