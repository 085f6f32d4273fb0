"""Tests for SQL statements with typed parameters."""

from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from uuid import UUID

import pytest
from pyspark.errors import PySparkException

from tallyboard.sources.statements import (
    SPARK_TYPES,
    Parameter,
    run_statements,
    to_spark_type,
)
from tests.support.compare import collect_sorted_tuples

DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 123456)
DST_OVERLAP_TIME = datetime(2025, 11, 2, 9, 30, tzinfo=UTC)
# Synthetic SQL injection payload.
SQL_INJECTION_TEXT = "x\\' OR '1'='1' -- :other ${spark.app.name}"

# Each case is (declared type names, input value, expected Spark type, expected value).
BINDINGS = [
    ("bit", "1", "boolean", True),
    ("tinyint smallint", 200, "smallint", 200),
    ("int", "-7", "int", -7),
    ("bigint", -5, "bigint", -5),
    ("numeric(5,2) decimal(5,2)", "123.455", "decimal(5,2)", Decimal("123.46")),
    ("numeric(9,3)", 1, "decimal(9,3)", Decimal(1)),
    ("smallmoney", 0.5, "decimal(10,4)", Decimal("0.5")),
    ("money", 0.5, "decimal(19,4)", Decimal("0.5")),
    ("float", "1e3", "double", 1000.0),
    ("real", 1.5, "float", 1.5),
    (
        "smalldatetime datetime datetime2(7)",
        DST_GAP_TIME,
        "timestamp_ntz",
        DST_GAP_TIME,
    ),
    ("datetimeoffset", "2025-11-02 10:30:00+01:00", "timestamp", DST_OVERLAP_TIME),
    (
        "time",
        time(9, 5, 1),
        "interval hour to second",
        timedelta(hours=9, minutes=5, seconds=1),
    ),
    ("date", "2024-02-29", "date", date(2024, 2, 29)),
    (
        "char varchar(max) text nchar nvarchar(100) ntext xml",
        SQL_INJECTION_TEXT,
        "string",
        SQL_INJECTION_TEXT,
    ),
    ("binary varbinary image", b"\x00'", "binary", b"\x00'"),
    ("uniqueidentifier", UUID(int=1), "string", str(UUID(int=1))),
    ("sql_variant", 3, "int", 3),
]


@pytest.mark.parametrize(("type_names", "given", "kind", "seen"), BINDINGS)
def test_binds_parameters_with_declared_types(spark, type_names, given, kind, seen):
    for type_name in type_names.split():
        (result,) = run_statements(
            spark, ["SELECT :p AS p"], [Parameter("p", type_name, given)]
        )
        assert (result.dtypes, collect_sorted_tuples(result)) == (
            [("p", kind)],
            [(seen,)],
        )


def test_bindings_cover_all_supported_types():
    names = {
        name.partition("(")[0] for binding in BINDINGS for name in binding[0].split()
    }
    assert names == set(SPARK_TYPES)


def test_empty_result_set_is_returned_in_statement_order(spark):
    statements = ["SELECT 1 AS n WHERE :p IS NOT NULL", "SELECT 2 AS n"]
    results = run_statements(spark, statements, [Parameter("p", "int", None)])
    assert [collect_sorted_tuples(result) for result in results] == [[], [(2,)]]


@pytest.mark.parametrize(
    ("type_name", "value"), [("smallint", 70_000), ("date", SQL_INJECTION_TEXT)]
)
def test_invalid_cast_raises(spark, type_name, value):
    with pytest.raises(PySparkException):
        run_statements(spark, ["SELECT :p"], [Parameter("p", type_name, value)])


def test_unknown_type_raises():
    with pytest.raises(ValueError, match="unknown type"):
        to_spark_type("geography")


@pytest.mark.parametrize(
    "type_name", ["int", "money", "datetime2", "time", "nvarchar(5)", "image"]
)
def test_null_keeps_declared_type(spark, type_name):
    (result,) = run_statements(
        spark, ["SELECT :p AS p"], [Parameter("p", type_name, None)]
    )
    assert (result.dtypes, collect_sorted_tuples(result)) == (
        [("p", to_spark_type(type_name))],
        [(None,)],
    )


@pytest.mark.parametrize(
    ("type_name", "value"),
    [
        ("tinyint", -300),
        ("tinyint", 256),
        ("smallmoney", 214749),
        ("datetime", "1752-12-31"),
        ("char(2)", "abc"),
    ],
)
def test_value_outside_declared_range_raises(spark, type_name, value):
    with pytest.raises(ValueError, match="no valid"):
        run_statements(spark, ["SELECT :p"], [Parameter("p", type_name, value)])


def test_colon_in_literal_identifier_comment_or_type_is_not_a_parameter_marker(spark):
    statement = r"SELECT 'it\'s :p' AS `:p`, /* ' */ :p, CAST(NULL AS struct<a:int>) LIMIT :int;"
    parameters = [Parameter("p", "bigint", 1), Parameter("int", "int", 5)]
    (result,) = run_statements(spark, [statement], parameters)
    assert (result.columns[0], collect_sorted_tuples(result)) == (
        ":p",
        [("it's :p", 1, None)],
    )
