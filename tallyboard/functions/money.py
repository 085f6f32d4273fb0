"""Exact arithmetic on monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyboard.defaults import WARN_RATIO
from tallyboard.functions.columns import ColumnLike, as_column
from tallyboard.schema import MONEY, TOTAL

# Spark silently reduces the scale when a result's precision could exceed 38 digits. Totals are
# narrowed to this type before further arithmetic, which leaves eight digits of headroom.
INTERMEDIATE_DECIMAL_TYPE = "decimal(30,4)"


def as_intermediate_decimal(amount: ColumnLike) -> Column:
    """Cast a total to a decimal type that can be added, scaled and compared without rounding."""
    return as_column(amount).cast(INTERMEDIATE_DECIMAL_TYPE)


def as_total(amount: ColumnLike) -> Column:
    """Cast a total to the type used in job output."""
    return as_column(amount).cast(TOTAL)


def zero_if_null(amount: ColumnLike) -> Column:
    """Replace null with zero."""
    return F.coalesce(as_column(amount), F.lit(0))


def to_cents(amount: ColumnLike) -> Column:
    """Round half away from zero to two decimal places; null on overflow."""
    return as_column(amount).try_cast(MONEY)


def net_amount() -> Column:
    """Compute a sale's net revenue."""
    return F.col("quantity") * F.col("unit_price")


def list_amount() -> Column:
    """Compute a sale's value at list price."""
    return F.col("quantity") * F.col("list_price")


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def sale_discount() -> Column:
    """Compute a sale's discount as a percentage of its list price."""
    return 100 * ratio(F.col("list_price") - F.col("unit_price"), "list_price")


def weighted_discount(list_total: ColumnLike, net_total: ColumnLike) -> Column:
    """Compute the discount percentage from totals, weighting each sale by its list amount."""
    return 100 * ratio(
        as_intermediate_decimal(list_total) - as_intermediate_decimal(net_total),
        list_total,
    )


def rounded_percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Compute ``100 * numerator / denominator``, rounded half away from zero to two decimals.

    Decimal division already rounds, and double rounding can be off by one in the last digit.
    Rounding based on the remainder avoids this. Returns null if ``denominator`` is zero.
    """
    numerator = as_intermediate_decimal(numerator)
    denominator = as_intermediate_decimal(denominator)
    scaled = F.abs(numerator) * 10000
    divisor = F.abs(denominator)
    remainder = F.try_mod(scaled, divisor)
    quotient = F.try_divide(scaled - remainder, divisor).cast("decimal(32,0)")
    hundredths = quotient + (remainder * 2 >= divisor).cast("int")
    signed_unit = F.when(
        (numerator < 0) == (denominator < 0), Decimal("0.01")
    ).otherwise(Decimal("-0.01"))
    return (hundredths * signed_unit).cast("decimal(38,2)")


def format_fixed_point(amount: ColumnLike, places: int = 2) -> Column:
    """Format an amount with a fixed number of decimal places and no thousands separator."""
    return as_column(amount).cast(f"decimal(38,{places})").cast("string")


def status_color(
    sales: ColumnLike, target: ColumnLike, warn_ratio: Decimal | None = WARN_RATIO
) -> Column:
    """Return red below ``warn_ratio`` of target (if set), else green if met and orange if not."""
    sales_amount = as_intermediate_decimal(zero_if_null(sales))
    target_amount = as_intermediate_decimal(target)
    color = F.when(sales_amount >= target_amount, "green").otherwise("orange")
    if warn_ratio is None:
        return color
    return F.when(
        sales_amount < target_amount * Decimal(str(warn_ratio)), "red"
    ).otherwise(color)
