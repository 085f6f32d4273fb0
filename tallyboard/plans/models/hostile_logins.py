"""Detect hostile login requests with a classifier trained on labeled requests."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.defaults import PLAN_YEAR
from tallyboard.functions.text import normalize_text
from tallyboard.functions.times import before_year, span
from tallyboard.operators.joins import lookup
from tallyboard.operators.logistic import LogisticModel
from tallyboard.operators.ordered import (
    preceding_max,
    with_running_aggregates,
    running_sum,
)
from tallyboard.plans.access.accounts import FORM_FIELDS, with_account
from tallyboard.plans.access.tampering import SQL_INJECTION_PATTERNS
from tallyboard.schema import AGENTS, LOGINS, Table
from tallyboard.sources.scratch import materialize
from tallyboard.sources.store import Location, Store

LOGIN_MODEL = Table(
    "hostile_login_model",
    dict(intercept="double", weights="map<string,double>"),
    key=(),
)

_REQUEST_COLUMNS = ["request_id", "requested_at", "client_addr", "judged_hostile"]
_QUOTE_PATTERN = "['’]|%27"
_TYPO_DISTANCE = 2
_QUICK_RETRY = timedelta(minutes=2)


def classify_hostile_logins(
    spark: SparkSession,
    location: Location,
    *,
    year: int = PLAN_YEAR,
    train: bool = True
) -> DataFrame:
    """Predict the probability that each login request from ``year`` onward is hostile.

    The model is trained on labeled requests from before that year and saved to the
    ``hostile_login_model`` table, which holds only feature names and weights. Without ``train``,
    the saved model is used. Scores never depend on later requests or labels.
    """
    store = Store(spark, location)
    form_features = materialize(
        _form_features(store.read(LOGINS).distinct(), store.read(AGENTS))
    )
    requests = materialize(_with_address_history(form_features))
    in_training_period = before_year("requested_at", year)
    if train:
        feature_columns = [
            name for name in requests.columns if name not in _REQUEST_COLUMNS
        ]
        training_data = requests.filter(
            in_training_period & F.isnotnull("judged_hostile")
        )
        model = LogisticModel.fit(training_data, feature_columns, "judged_hostile")
        _save_model(store, model)
    else:
        model = LogisticModel(**store.read(LOGIN_MODEL).first().asDict())
    score = model.probability().alias("score")
    return requests.filter(~in_training_period).select(
        "request_id", "judged_hostile", score
    )


def _save_model(store: Store, model: LogisticModel) -> None:
    feature_names = F.lit(list(model.weights))
    weights = F.lit(list(model.weights.values()))
    model_df = store.spark.range(1, numPartitions=1).select(
        F.lit(model.intercept).alias("intercept"),
        F.map_from_arrays(feature_names, weights).alias("weights"),
    )
    store.open(LOGIN_MODEL).replace(model_df)


def _form_features(logins: DataFrame, agents: DataFrame) -> DataFrame:
    """Derive features from the login form and account lookups, dropping the raw form input."""
    user_credentials = agents.groupBy(
        normalize_text("user_name").alias("user_key")
    ).agg(F.min_by("credential", "agent_id").alias("own_credential"))
    credential_counts = agents.groupBy("credential").agg(F.count("*").alias("holders"))
    enriched_logins = lookup(
        with_account(logins, agents), user_credentials, ["user_key"], "left"
    )
    is_refused = F.isnull("agent_id")
    is_known_user = F.isnotnull("own_credential")
    untrusted_input = F.concat_ws(
        " ", F.when(~is_known_user, F.col("user_name")), "credential"
    )
    edit_distance = F.levenshtein(
        F.lower("credential"), F.lower("own_credential"), _TYPO_DISTANCE
    )
    features = {
        "refused": is_refused,
        "unknown_name": ~is_known_user,
        "has_quote": is_refused & untrusted_input.rlike(_QUOTE_PATTERN),
        "has_sql": is_refused
        & untrusted_input.rlike("|".join(SQL_INJECTION_PATTERNS.values())),
        "overlong": F.length(untrusted_input)
        > sum(AGENTS.widths[name] for name in FORM_FIELDS),
        "no_name": F.isnull("user_name"),
        "no_credential": F.isnull("credential"),
        "nearly_own_credential": is_refused & (edit_distance >= 0),
        "personal_credential": is_refused & (F.col("holders") == 1),
        "common_credential": F.col("holders") > 1,
        "at_night": ~F.hour("requested_at").between(6, 21),
    }
    return lookup(enriched_logins, credential_counts, ["credential"], "left").select(
        *_REQUEST_COLUMNS,
        *(_is_true(flag).alias(name) for name, flag in features.items())
    )


def _with_address_history(form_features: DataFrame) -> DataFrame:
    """Add login history features per client address, up to and including the current request."""
    is_refused = F.col("refused")
    has_address = F.isnotnull("client_addr")
    history = with_running_aggregates(
        form_features,
        ["client_addr"],
        ["requested_at", "request_id"],
        {
            "refusals": running_sum((has_address & is_refused).cast("int")),
            "acceptances": running_sum((has_address & ~is_refused).cast("int")),
            "last_refusal": preceding_max(
                F.when(has_address & is_refused, F.col("requested_at"))
            ),
        },
    )
    features = {
        "address_refusals": F.log1p("refusals"),
        "address_acceptances": F.log1p("acceptances"),
        "quick_retry": _is_true(
            F.col("requested_at") < F.col("last_refusal") + span(_QUICK_RETRY)
        ),
    }
    return history.withColumns(features).select(*form_features.columns, *features)


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
