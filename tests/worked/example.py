"""Test case definition pairing a few input rows with a hand-computed expected result."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa

_VALUE_PARSERS = (
    (pa.types.is_boolean, {"true": True, "false": False}.__getitem__),
    (pa.types.is_integer, int),
    (pa.types.is_floating, lambda text: float(Fraction(text))),
    (pa.types.is_decimal, Decimal),
    (pa.types.is_date, date.fromisoformat),
    (pa.types.is_timestamp, datetime.fromisoformat),
    (pa.types.is_string, lambda text: text.removeprefix('"').removesuffix('"')),
)


class Example:
    """Table overrides for the ``SHOP`` dataset and the ``result`` a job is expected to return.

    The result is pipe-delimited text with one line per row. A dash means null, doubles may be
    written as fractions, and double quotes preserve a string's leading and trailing whitespace.
    """

    def __init__(self, result: str, **tables: list[tuple]):
        self.tables = tables
        lines = result.strip().splitlines()
        self._rows = [[value.strip() for value in line.split("|")] for line in lines]

    def expected(self, schema: pa.Schema) -> pa.Table:
        """Parse the expected result into an Arrow table using the given schema."""
        columns = {}
        for field, raw_values in zip(
            schema, zip(*self._rows, strict=True), strict=True
        ):
            parse = next(
                parser
                for matches_type, parser in _VALUE_PARSERS
                if matches_type(field.type)
            )
            values = [None if text == "-" else parse(text) for text in raw_values]
            columns[field.name] = pa.array(values, field.type)
        return pa.table(columns)
