"""Run SQL queries with named, typed parameters. Values are bound, never interpolated."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

# Maps each Transact-SQL type to a Spark type that can represent its values.
SPARK_TYPES = {
    "bit": "boolean",
    "tinyint": "smallint",
    "smallint": "smallint",
    "int": "int",
    "bigint": "bigint",
    "numeric": "decimal",
    "decimal": "decimal",
    "smallmoney": "decimal(10,4)",
    "money": "decimal(19,4)",
    "float": "double",
    "real": "float",
    "smalldatetime": "timestamp_ntz",
    "datetime": "timestamp_ntz",
    "datetime2": "timestamp_ntz",
    "datetimeoffset": "timestamp_ltz",
    "time": "interval hour to second",
    "date": "date",
    "char": "string",
    "varchar": "string",
    "text": "string",
    "nchar": "string",
    "nvarchar": "string",
    "ntext": "string",
    "binary": "binary",
    "varbinary": "binary",
    "image": "binary",
    "uniqueidentifier": "string",
    "sql_variant": "variant",
    "xml": "string",
}

# Inclusive (min, max) bounds for types that are narrower than their Spark equivalents.
RANGES = {
    "tinyint": ("0", "255"),
    "smallmoney": ("-214748.3648", "214748.3647"),
    "money": ("-922337203685477.5808", "922337203685477.5807"),
    "smalldatetime": ("1900-01-01", "2079-06-06 23:59:00"),
    "datetime": ("1753-01-01", "9999-12-31 23:59:59.997"),
}

# Also matches string literals, quoted identifiers and comments, to skip any colons inside them.
_PARAMETER_MARKER = re.compile(
    r"""(?<![\w:`)\]]):(?P<name>\w+) | \b[rR]'[^']*' | \b[rR]"[^"]*"
      | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/""",
    re.DOTALL | re.VERBOSE,
)
_TYPE_NAME = re.compile(r"(\w+)(\([\w, ]+\))?")
_DEFAULT_DECIMAL_SIZE = "(18,0)"
# Spark cannot compare variants, so a variant parameter keeps the type inferred from its value.
_UNTYPED = "variant"


def to_spark_type(type_name: str) -> str:
    """Return the Spark type for a database type such as ``nvarchar(100)`` or ``numeric(12,2)``."""
    match = _TYPE_NAME.fullmatch(type_name.strip().lower())
    if match is None or match[1] not in SPARK_TYPES:
        raise ValueError(
            f"unknown type {type_name!r}; use one of {', '.join(SPARK_TYPES)}"
        )
    spark_type = SPARK_TYPES[match[1]]
    return (
        spark_type + (match[2] or _DEFAULT_DECIMAL_SIZE)
        if spark_type == "decimal"
        else spark_type
    )


@dataclass(frozen=True)
class Parameter:
    """A bind parameter for the ``:name`` marker. A value of any type may be given as a string."""

    name: str
    type_name: str
    value: object


def run_statements(
    spark: SparkSession, statements: Sequence[str], parameters: Sequence[Parameter] = ()
) -> list[DataFrame]:
    """Run the statements and return one DataFrame for each, in order, including empty results.

    Nothing is run if any statement is not a query or any value is invalid for its type. Each
    marker is cast to its declared type, since Spark would otherwise infer it from the value.
    """
    spark_types = {
        parameter.name: to_spark_type(parameter.type_name) for parameter in parameters
    }
    bind_values = {
        parameter.name: _to_bind_value(parameter) for parameter in parameters
    }

    def cast_marker(match: re.Match) -> str:
        spark_type = spark_types.get(match["name"], _UNTYPED)
        return (
            match[0] if spark_type == _UNTYPED else f"CAST({match[0]} AS {spark_type})"
        )

    def run_query(statement: str) -> DataFrame:
        return spark.sql(
            _PARAMETER_MARKER.sub(cast_marker, statement), args=bind_values
        )

    for number, statement in enumerate(statements, start=1):
        _require_query(spark, number, statement)
    if parameters:
        check_results = run_query(
            f"SELECT {', '.join(map(_build_bounds_check_sql, parameters))} FROM VALUES (0)"
        ).first()
        for parameter, is_valid in zip(parameters, check_results, strict=True):
            if not is_valid and parameter.value is not None:
                raise ValueError(
                    f"parameter {parameter.name} is no valid {parameter.type_name}"
                )
    return [run_query(statement) for statement in statements]


def _require_query(spark: SparkSession, number: int, statement: str) -> None:
    """Reject non-queries using Spark's parser, since ``spark.sql`` executes commands eagerly."""
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(
            statement.rstrip("; \t\n")
        )
    except ParseException as error:
        raise ValueError(
            f"statement {number} is not a query: {error.getMessage()}"
        ) from error


def _to_bind_value(parameter: Parameter) -> object:
    """Convert the value to a string so that its cast is exact and avoids time zone conversion.

    Variants, bytes and None are returned unchanged.
    """
    is_untyped = to_spark_type(parameter.type_name) == _UNTYPED
    is_passthrough = is_untyped or isinstance(parameter.value, bytes | None)
    return parameter.value if is_passthrough else str(parameter.value)


def _build_bounds_check_sql(parameter: Parameter) -> str:
    """Build a SQL predicate that checks a value against its declared type's range or length."""
    base_type, size = _TYPE_NAME.fullmatch(parameter.type_name.strip().lower()).groups(
        ""
    )
    spark_type = to_spark_type(parameter.type_name)
    if base_type in RANGES:
        lower_bound, upper_bound = (
            f"CAST('{bound}' AS {spark_type})" for bound in RANGES[base_type]
        )
        return f":{parameter.name} BETWEEN {lower_bound} AND {upper_bound}"
    if spark_type in ("string", "binary") and size[1:-1].isdigit():
        return f"length(:{parameter.name}) <= {size}"
    return f":{parameter.name} IS NOT NULL"
