"""Report formatting: comma separators, rounding half away from zero, and no negative zero.

The functions take exact (decimal or integer) columns and propagate nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_VALUE = "—"


def format_integer(value: Column) -> Column:
    """Format a value as an integer, e.g. ``-5,678``."""
    rounded = F.round(value)
    # Formatting a bigint is several times faster than formatting a decimal.
    return F.coalesce(
        F.format_number(rounded.try_cast("bigint"), 0), F.format_number(rounded, 0)
    )


def format_thousands(value: Column) -> Column:
    """Format an amount in thousands with one decimal place, e.g. ``1,234.3``."""
    return F.format_number(F.round(value, -2) / 1000, 1)


def format_quotient(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as an integer; null when the denominator is 0."""
    return F.format_number(_rounded_quotient(numerator, denominator), 0)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage, e.g. ``12.3%``; null when the denominator is 0."""
    return F.concat(
        F.format_number(_rounded_quotient(numerator * 1000, denominator) / 10, 1),
        F.lit("%"),
    )


def format_signed_percent(
    numerator: Column, denominator: Column, plus: str = ""
) -> Column:
    """Format a ratio as a signed percentage, e.g. ``-1234.5%``; null when the denominator is 0.

    A negative ratio keeps its sign even when it rounds to ``-0.0%``.
    """
    sign = F.when(F.signum(numerator) * F.signum(denominator) < 0, "-").otherwise(plus)
    tenths = _round_if_unambiguous(
        F.abs(F.try_divide(numerator.cast("double"), denominator.cast("double"))) * 1000
    )
    fast_path = F.concat(
        F.floor(tenths / 10).cast("string"), F.lit("."), (tenths % 10).cast("string")
    )
    exact = _rounded_quotient(F.abs(numerator) * 1000, F.abs(denominator)) / 10
    magnitude = F.coalesce(fast_path, exact.cast("decimal(38,1)").cast("string"))
    return F.concat(sign, magnitude, F.lit("%"))


def fill_null_with_dash(text: Column) -> Column:
    """Replace null with an em dash."""
    return F.coalesce(text, F.lit(NO_VALUE))


def format_period(months: Column) -> Column:
    """Format an array of months as a range, e.g. ``2024-01 → 2024-05 (4 months)``.

    An empty array gives an empty string, and a single month is returned as is.
    """
    first = F.array_min(months)
    last = F.array_max(months)
    n_months = F.size(months)
    return (
        F.when(n_months == 0, "")
        .when(n_months == 1, first)
        .otherwise(F.format_string("%s → %s (%d months)", first, last, n_months))
    )


def _round_if_unambiguous(estimate: Column) -> Column:
    """Round a double quotient to an integer; null if floating-point error could change the result.

    Below 1e9 the error is under 1e-6, so only near ties and huge ratios need decimal division.
    """
    nearest = F.rint(estimate)
    return F.when(
        (estimate < 1e9) & (F.abs(estimate - nearest) < 0.4999), nearest.cast("bigint")
    )


def _rounded_quotient(numerator: Column, denominator: Column) -> Column:
    # Decimal division rounds its result, which could cause a double-rounding error near a tie.
    # Subtracting the remainder first makes the division exact.
    divisor = F.nullif(F.abs(denominator) * 2, F.lit(0))
    dividend = F.abs(numerator) * 2 + F.abs(denominator)
    magnitude = (dividend - dividend % divisor) / divisor
    return F.when((numerator < 0) != (denominator < 0), -magnitude).otherwise(magnitude)
