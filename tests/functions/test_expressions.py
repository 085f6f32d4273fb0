"""Tests for column expressions against known results."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyboard.functions.conversion import (
    parse_amount,
    parse_timestamp,
    to_storage_timestamp,
    count_integer_digits,
)
from tallyboard.functions.draws import uniform
from tallyboard.functions.markup import escape_html, fill_template
from tallyboard.functions.money import format_fixed_point, rounded_percent, status_color
from tallyboard.functions.names import latin_name_variants
from tallyboard.functions.text import normalize_text, trimmed_length
from tallyboard.functions.times import floor_minutes, millis_between


@pytest.fixture
def check(spark):
    """Assert that an expression over columns ``a`` and ``b`` gives each input's expected result."""

    def assert_results(expression, data_type: str, cases: dict):
        rows = [
            value if isinstance(value, tuple) else (value, value) for value in cases
        ]
        input_df = spark.createDataFrame(rows, f"a {data_type}, b {data_type}")
        results = [result for (result,) in input_df.select(expression).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_results


def test_text_normalization_ignores_case_and_trailing_spaces(check):
    texts = ["ÅSA  ", " Eva", "Eva\t", "İ", "ΟΔΟΣ", ""]
    check(
        normalize_text("a"),
        "string",
        {text: text.rstrip(" ").lower() for text in texts},
    )
    check(trimmed_length("a"), "string", {"😀😀 ": 2, " a": 2, "é": 2, None: None})


def test_timestamps_are_parsed_strictly_and_rounded_half_up(check):
    cases = {
        " 2026-01-05T09:58:12.1635 ": datetime(2026, 1, 5, 9, 58, 12, 164000),
        "2025-12-31 23:59:59.9995": datetime(2026, 1, 1),
        "1960-01-01 00:00:00.000499": datetime(1960, 1, 1),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-02-29 10:00:00": None,
        "9999-12-31 23:59:59.9995": None,
        "2026-01-05": None,
        "now": None,
    }
    check(to_storage_timestamp(parse_timestamp("a")), "string", cases)


def test_amounts_are_parsed_strictly_and_rounded_half_away_from_zero(check):
    cases = {
        " +7 ": Decimal(7),
        "-0.005": Decimal("-0.01"),
        "1.00" + "4" * 500: Decimal(1),
        "9999999999.995": None,
        "1e3": None,
        "1,5": None,
    }
    check(parse_amount("a"), "string", cases)


def test_integer_digits_are_counted_after_rounding(check):
    cases = {
        "0.4": 0,
        "0.995": 1,
        "-0099.995": 3,
        "98.995": 2,
        "9" * 900: 900,
        "1e3": None,
    }
    check(count_integer_digits("a"), "string", cases)


def test_percentages_are_rounded_only_once(check):
    rng = Random(1)
    pairs = [
        ("1", "32"),
        ("-1", "32"),
        ("1", "-32"),
        ("49999999999.9999", "1000000000000000"),
    ]
    pairs += [
        (rng.randint(-(10**20), 10**20), rng.randint(1, 10**9)) for _ in range(50)
    ]
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    cases = {
        (Decimal(numerator), Decimal(denominator)): context.quantize(
            context.divide(100 * Decimal(numerator), Decimal(denominator)),
            Decimal("0.01"),
        )
        for numerator, denominator in pairs
    }
    check(
        rounded_percent("a", "b"),
        "decimal(38,4)",
        cases | {(Decimal(1), Decimal(0)): None},
    )


def test_amounts_are_formatted_as_fixed_point(check):
    cases = {
        "1234567.005": "1234567.01",
        "-0.004": "0.00",
        "-0.005": "-0.01",
        "0": "0.00",
    }
    check(
        format_fixed_point("a"),
        "decimal(38,4)",
        {Decimal(key): text for key, text in cases.items()},
    )


def test_status_color_uses_exact_comparison(check):
    cases = {
        (Decimal("0.9"), Decimal(1)): "orange",
        (Decimal("0.9"), Decimal("1.0001")): "red",
        (Decimal("0.0008"), Decimal("0.0009")): "red",
        (Decimal(1), Decimal(1)): "green",
        (None, Decimal(0)): "green",
    }
    check(status_color("a", "b"), "decimal(38,4)", cases)


def test_html_special_characters_are_escaped(check):
    check(
        escape_html("a"),
        "string",
        {"A&B <x> & <y>": "A&amp;B &lt;x&gt; &amp; &lt;y&gt;"},
    )


def test_templates_are_rendered_in_one_pass(check):
    rendered = fill_template("<%=A%>|<%=B%><%=a%>|<%=A%> $1 <%=A", {"A": "a", "B": "b"})
    cases = {("<%=B%>", "\\"): "<%=B%>|\\|<%=B%> $1 <%=A", (None, "b"): "|b| $1 <%=A"}
    check(rendered, "string", cases)
    check(fill_template(None, {}), "string", {"x": None})


def test_time_arithmetic_ignores_dst_transitions(check):
    before, in_dst_gap, after = (datetime(2025, 3, 9, hour, 37) for hour in (1, 2, 3))
    check(
        floor_minutes("a", 10),
        "timestamp_ntz",
        {in_dst_gap: in_dst_gap.replace(minute=30)},
    )
    later = after.replace(microsecond=1999)
    check(millis_between("a", "b"), "timestamp_ntz", {(before, later): 7_200_001})


def test_names_are_transliterated_without_accents_or_punctuation(check):
    cases = {
        (" Łukasz", "O'Nệil "): "lukasz oneil",
        ("Réné", "Groß"): "rene gross",
        ("Юрий", "Щукин"): "yuriy shchukin",
    }
    check(latin_name_variants("a", "b", [{}])[0], "string", cases)


def test_random_samples_are_uniform_and_independent(spark):
    samples = spark.range(100_000).select(
        uniform(1, "x", "id").alias("x"), uniform(1, "y", "id").alias("y")
    )
    low, high, mean, correlation = samples.select(
        F.min("x"), F.max("x"), F.avg("x"), F.corr("x", "y")
    ).first()
    assert 0 <= low < 0.001 and 0.999 < high < 1
    assert mean == pytest.approx(0.5, abs=0.005)
    assert correlation == pytest.approx(0, abs=0.015)
