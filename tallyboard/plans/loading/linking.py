"""Link roster records to existing agent accounts by exact and fuzzy name matching."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.names import (
    DIGRAPHS,
    latin_name_variants,
    wildcard_hashes,
    typo_correction_hashes,
)
from tallyboard.operators.joins import lookup, union_all
from tallyboard.operators.ordered import top_per_group
from tallyboard.schema import AGENTS, BRANCH_ROSTER, ROSTER, TRANSLITERATIONS
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

_SPELLING_FORMS = ("plain_text", "digraph_text")
_RESPELLED = "respelled"
_MATCH = "struct(account, match_kind, confidence, candidate_count)"


def link_roster_to_agents(
    spark: SparkSession, location: Location, *, min_confidence: float = 0.5
) -> DataFrame:
    """Return the roster lines that likely match an existing agent, each with its best match.

    ``match_kind`` is ``same_name``; ``respelled``, for different accents, punctuation or script; or
    a single additional typo: ``missing_letter``, ``extra_letter``, ``swapped_letters`` or
    ``wrong_letter``. Different people's names can also be one edit apart. The rate of such pairs
    among existing agents is used to estimate the probability of a true match, which must be at
    least ``min_confidence``. If ``candidate_count`` agents tie, for example by sharing a name, the
    one with the smallest id is returned and ``confidence`` is divided by that count.
    """
    store = Store(spark, location)
    return _link_records(
        store.read(ROSTER), store.read(AGENTS), [{}, DIGRAPHS], min_confidence
    )


def link_branch_roster(
    spark: SparkSession, location: Location, *, min_confidence: float = 0.5
) -> DataFrame:
    """Link branch rosters to existing agents using the company's transliteration table.

    See ``link_roster_to_agents`` for the output. The transliteration table has one row per letter
    and is collected to the driver.
    """
    store = Store(spark, location)
    transliterations = sorted(store.read(TRANSLITERATIONS).collect())
    char_maps = [
        {row.letter: row[form] for row in transliterations} for form in _SPELLING_FORMS
    ]
    return _link_records(
        store.read(BRANCH_ROSTER), store.read(AGENTS), char_maps, min_confidence
    )


def _link_records(
    roster: DataFrame,
    agents: DataFrame,
    char_maps: Sequence[Mapping[str, str]],
    min_confidence: float,
) -> DataFrame:
    people = materialize(
        union_all([roster, agents.drop("credential")])
        .filter(
            F.col("first_name").rlike(r"\p{L}") & F.col("last_name").rlike(r"\p{L}")
        )
        .withColumns(
            {
                "spelling": F.expr(
                    "lower(concat(trim(first_name), '/', trim(last_name)))"
                ),
                "names": latin_name_variants("first_name", "last_name", char_maps),
                "is_stored": F.isnotnull("agent_id"),
            }
        )
        .withColumn("name_id", F.md5(F.array_join("names", "/")))
    )
    exact_matches = (
        people.filter("is_stored").groupBy("spelling").agg(*_account_aggregates())
    )
    exact_matches = exact_matches.withColumns(
        {"match_kind": F.lit("same_name"), "confidence": F.lit(1.0)}
    )

    names = people.groupBy("is_stored", "names", "name_id").agg(*_account_aggregates())
    fuzzy_matches = (
        _with_confidence(_find_fuzzy_matches(names), names)
        .filter(F.col("confidence") >= min_confidence)
        .groupBy(
            "name_id",
            "confidence",
            (F.col("match_kind") != _RESPELLED).alias("is_slip"),
        )
        .agg(
            F.min("account").alias("account"),
            F.min_by("match_kind", "account").alias("match_kind"),
            F.sum("candidate_count").alias("candidate_count"),
        )
    )
    best_matches = top_per_group(
        fuzzy_matches, ["name_id"], ["is_slip", "-confidence"], 1, "rank"
    )
    lines = people.filter("NOT is_stored").select(
        *ROSTER.columns, "spelling", "name_id"
    )
    lines = lookup(
        lines,
        exact_matches.selectExpr("spelling", f"{_MATCH} AS same"),
        ["spelling"],
        "left",
    )
    return (
        lookup(
            lines,
            best_matches.selectExpr("name_id", f"{_MATCH} AS near"),
            ["name_id"],
            "left",
        )
        .withColumn("match", F.coalesce("same", "near"))
        .filter(F.isnotnull("match"))
        .selectExpr(
            *ROSTER.columns,
            "match.account.*",
            "match.match_kind",
            "match.confidence / match.candidate_count AS confidence",
            "match.candidate_count",
        )
    )


def _account_aggregates() -> list[Column]:
    first_account = F.min(F.struct("agent_id", "user_name"))
    return [first_account.alias("account"), F.count("*").alias("candidate_count")]


def _find_fuzzy_matches(names: DataFrame) -> DataFrame:
    """Match each roster or stored name to stored names that are spelling variants or one edit away.

    Names are already deduplicated, so the alphabet size bounds the stored names per join key.
    """
    variants = names.withColumn("name", F.explode("names"))
    first_name = F.substring_index(F.col("names")[0], " ", 1).alias("first")
    is_common = (F.count("*") > 1).alias("is_common")
    first_name_stats = names.filter("is_stored").groupBy(first_name).agg(is_common)
    stored_variants = variants.filter("is_stored").select("*", first_name)
    index = lookup(stored_variants, first_name_stats, ["first"]).select(
        F.explode(wildcard_hashes("name")).alias("form"),
        F.col("name_id").alias("stored_id"),
        "account",
        "candidate_count",
        "is_common",
    )
    probe_structs = (
        F.struct(F.lit(kind).alias("match_kind"), hashes.alias("forms"))
        for kind, hashes in {
            _RESPELLED: F.array(F.md5("name")),
            **typo_correction_hashes("name"),
        }.items()
    )
    probes = variants.select(
        "is_stored", "name_id", F.inline(F.array(*probe_structs))
    ).select(
        "is_stored",
        "name_id",
        "match_kind",
        F.explode(F.array_distinct("forms")).alias("form"),
    )
    best_kind = F.min_by(
        "match_kind", F.struct(F.col("match_kind") != _RESPELLED, "match_kind")
    )
    # Force a sort-merge join: Spark uses pre-explode size estimates and would broadcast too much.
    return materialize(
        probes.join(index.hint("merge"), "form")
        .filter("NOT is_stored OR name_id != stored_id")
        .groupBy("is_stored", "name_id", "account", "candidate_count", "is_common")
        .agg(best_kind.alias("match_kind"))
    )


def _with_confidence(matches: DataFrame, names: DataFrame) -> DataFrame:
    """Score each fuzzy roster match by the fraction of its group not explained by chance.

    Matches are grouped by match kind and by whether the first name is common.
    """
    group_columns = ["match_kind", "is_common"]
    stored_count = F.count_if("is_stored")
    roster_count = F.count_if(~F.col("is_stored"))
    roster_to_stored_ratio = names.agg(
        F.try_divide(roster_count, stored_count)
    ).scalar()
    rates = matches.groupBy(*group_columns).agg(
        F.try_divide(stored_count, roster_count).alias("stored_per_listed")
    )
    precision = F.greatest(
        1 - F.col("stored_per_listed") * roster_to_stored_ratio, F.lit(0.0)
    )
    confidence = F.when(F.col("match_kind") == _RESPELLED, 1.0).otherwise(precision)
    confidences = rates.select(*group_columns, confidence.alias("confidence"))
    return lookup(matches.filter("NOT is_stored"), confidences, group_columns)
