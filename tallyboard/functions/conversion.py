"""Strict parsing of input strings into typed columns.

Spark's casts accept values that point-of-sale feeds should not send, such as ``today`` or ``1e3``,
so strings are cast only if they match the expected format. Invalid input yields null, not an error.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.functions.columns import ColumnLike
from tallyboard.functions.money import to_cents
from tallyboard.functions.times import timestamp_literal, round_to_millis
from tallyboard.schema import TIME

TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)
NUMBER_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"

# Timestamps at or after this bound would overflow the year 9999 when rounded to milliseconds.
_TIMESTAMP_UPPER_BOUND = datetime(9999, 12, 31, 23, 59, 59, 999500)
# Matches numbers that gain an integer digit when rounded to two decimal places.
_ROUNDING_CARRY_PATTERN = r"\A[+-]?0*+9*+\.99[5-9]"


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse a timestamp string without rounding."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(TIMESTAMP_PATTERN), trimmed.try_cast(TIME))


def to_storage_timestamp(time: Column) -> Column:
    """Round a timestamp to the millisecond precision of the sales key; null on overflow."""
    return F.when(
        time < timestamp_literal(_TIMESTAMP_UPPER_BOUND), round_to_millis(time)
    )


def parse_amount(text: ColumnLike) -> Column:
    """Parse an amount and round it to cents; null on overflow."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), to_cents(trimmed))


def count_integer_digits(text: ColumnLike) -> Column:
    """Count the digits before the decimal point after rounding to cents.

    Operates on the string, so it also handles values too large for any numeric type.
    """
    trimmed = F.trim(text)
    digits = F.length(F.regexp_extract(trimmed, r"\A[+-]?0*(\d*)", 1))
    carry = trimmed.rlike(_ROUNDING_CARRY_PATTERN).cast("int")
    return F.when(trimmed.rlike(NUMBER_PATTERN), digits + carry)
