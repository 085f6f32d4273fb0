"""Identify accounts and sales potentially exposed by attacks on the login form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.money import zero_if_null
from tallyboard.functions.text import normalize_text
from tallyboard.operators.joins import lookup, union_all
from tallyboard.plans.access.accounts import agents_by_name, with_account
from tallyboard.plans.access.guessing import BURST_FAILURE_THRESHOLD, burst_window
from tallyboard.plans.access.tampering import flag_tampered_logins
from tallyboard.plans.amounts import read_sales_with_list_price
from tallyboard.schema import AGENTS, LOGINS, PAGE_VIEWS
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store


def trace_account_exposure(spark: SparkSession, location: Location) -> DataFrame:
    """Classify the accounts that hostile addresses compromised, put at risk or only targeted.

    An address is hostile if it ever attempted SQL injection or sent a burst of failed logins.
    An account is ``entered`` if it had a successful login or a page view from such an address; its
    sales up to the last such access count as exposed. ``same_credential`` marks an account that
    shares a credential with a compromised one, and ``tried`` one where every attempt failed.
    """
    store = Store(spark, location)
    agents = store.read(AGENTS)
    logins = materialize(
        with_account(store.read(LOGINS).distinct(), agents).select(
            "request_id", "requested_at", "client_addr", "user_key", "agent_id"
        )
    )
    page_views = (
        store.read(PAGE_VIEWS)
        .distinct()
        .withColumn("user_key", normalize_text("user_name"))
    )
    requests = union_all(
        [
            logins.withColumn("is_entry", F.isnotnull("agent_id")),
            page_views.withColumn("is_entry", F.lit(True)),
        ]
    ).withColumnRenamed("agent_id", "accepted_as")
    hostile_addresses = _find_hostile_addresses(
        logins, flag_tampered_logins(spark, location)
    )
    hostile_requests = lookup(requests, hostile_addresses, ["client_addr"], "left_semi")
    accessed_at = F.when(F.col("is_entry"), F.col("requested_at"))
    targeted = materialize(
        lookup(hostile_requests, agents_by_name(agents), ["user_key"])
        .groupBy(F.coalesce("accepted_as", "agent_id").alias("agent_id"))
        .agg(
            F.count(accessed_at).alias("entry_count"),
            F.count_if(~F.col("is_entry")).alias("attempt_count"),
            F.min(accessed_at).alias("first_entry_at"),
            F.max(accessed_at).alias("last_entry_at"),
        )
    )

    compromised = targeted.filter("entry_count > 0").select("agent_id", "last_entry_at")
    exposed_credentials = agents.join(compromised, "agent_id").select(
        "credential", F.lit(True).alias("is_known")
    )
    was_visible = F.col("sale_ts") <= F.col("last_entry_at")
    exposed_sales = lookup(
        read_sales_with_list_price(spark, location),
        compromised,
        ["agent_id"],
        where=was_visible,
    )
    exposure = (
        F.when(F.col("entry_count") > 0, "entered")
        .when(F.col("is_known"), "same_credential")
        .when(F.col("attempt_count") > 0, "tried")
    )
    return (
        lookup(agents, exposed_credentials.distinct(), ["credential"], "left")
        .join(targeted, "agent_id", "left")
        .join(exposed_sales.groupBy("agent_id").count(), "agent_id", "left")
        .filter(exposure.isNotNull())
        .select(
            "agent_id",
            exposure.alias("exposure"),
            *(
                zero_if_null(name).alias(name)
                for name in ("entry_count", "attempt_count")
            ),
            "first_entry_at",
            "last_entry_at",
            zero_if_null("count").alias("exposed_sales"),
        )
    )


def _find_hostile_addresses(logins: DataFrame, verdicts: DataFrame) -> DataFrame:
    injection_attempts = logins.join(
        verdicts.filter("verdict = 'tampered'"), "request_id", "left_semi"
    )
    failure_bursts = (
        logins.filter(F.isnull("agent_id"))
        .groupBy("client_addr", burst_window())
        .count()
        .filter(F.col("count") >= BURST_FAILURE_THRESHOLD)
    )
    return union_all(
        df.select("client_addr") for df in (injection_attempts, failure_bursts)
    ).distinct()
