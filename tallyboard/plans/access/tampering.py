"""Detect SQL injection attempts in login form values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.columns import any_of
from tallyboard.functions.text import normalize_text
from tallyboard.operators.joins import lookup
from tallyboard.plans.access.accounts import FORM_FIELDS, agents_by_name
from tallyboard.schema import AGENTS, LOGINS
from tallyboard.sources.store import Location, Store

QUOTE = "'"

# Tokens that can alter a SQL statement once a quote has terminated its string literal.
SQL_INJECTION_PATTERNS = {
    "has_comment": r"--|/\*",
    "has_separator": ";",
    "has_keyword": r"(?i)(?<![a-z])(or|and|union|select)(?![a-z])",
}


def detect_injection_patterns(value: Column) -> dict[str, Column]:
    """Flag each injection pattern found after the first quote in ``value``, which must contain one."""
    after_quote = F.substr(value, F.instr(value, QUOTE) + 1)
    return {
        name: after_quote.rlike(pattern)
        for name, pattern in SQL_INJECTION_PATTERNS.items()
    }


def flag_tampered_logins(spark: SparkSession, location: Location) -> DataFrame:
    """Classify each login field containing a quote as a known username, SQL injection or a stray quote."""
    store = Store(spark, location)
    value = F.col("value")
    fields_with_quotes = (
        store.read(LOGINS)
        .unpivot("request_id", FORM_FIELDS, "field_name", "value")
        .filter(value.contains(QUOTE))
        .withColumns(
            {
                "quote_count": F.length(value)
                - F.length(F.replace(value, F.lit(QUOTE))),
                "user_key": F.when(
                    F.col("field_name") == "user_name", normalize_text(value)
                ),
                **detect_injection_patterns(value),
            }
        )
        .drop("value")
        .distinct()
    )
    verdict = (
        F.when(F.isnotnull("agent_id"), "known_name")
        .when(any_of(F.col(name) for name in SQL_INJECTION_PATTERNS), "tampered")
        .otherwise("stray_quote")
    )
    return lookup(
        fields_with_quotes, agents_by_name(store.read(AGENTS)), ["user_key"], "left"
    ).select(
        "request_id",
        "field_name",
        "quote_count",
        *SQL_INJECTION_PATTERNS,
        verdict.alias("verdict")
    )
