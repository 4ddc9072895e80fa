"""Exact decimal arithmetic for monetary amounts.

Amounts are parsed to four decimal places and only rounded to cents for reporting, half away from
zero. Sums never use floating point, so results do not depend on partitioning.

The ``*_sql`` functions return SQL strings. Statement plans repeat them for about fifty columns, and
parsing SQL is much faster than building that many expressions through the Column API.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,4)"
DEAL_VALUE_TYPE = "decimal(18,2)"
CELL_VALUE_TYPE = "decimal(26,2)"

_NUMERIC_TEXT = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_SHORT_DECIMAL_TEXT = r"\A-?[0-9]{1,11}+(?:\.[0-9]{1,4}+)?+\z"
_LOW_BITS = 20


def amount_sql(column: str, dtype: str) -> str:
    """Cast a column to an amount; null for null, NaN, non-numeric text and magnitudes >= 1e14."""
    cast_sql = f"try_cast({column} AS {AMOUNT_TYPE})"
    if dtype != "string":
        return cast_sql
    # Short-circuit near-zero strings so that extreme exponents do not reach the decimal parser.
    return (
        f"CASE WHEN {column} RLIKE r'{_NUMERIC_TEXT}' "
        f"THEN IF(abs(double({column})) < 1e-5, 0, {cast_sql}) END"
    )


def fixed_point_sql(column: str, dtype: str) -> str:
    """Parse an amount like :func:`amount_sql`, but as a fixed-point bigint scaled by 10,000.

    A double preserves values with up to eleven integer digits and four decimal places. Nearly all
    amounts fit, so they take a fast path that avoids the much slower cast to decimal.
    """
    decimal_sql = f"bigint({amount_sql(column, dtype)} * 10000)"
    if dtype == "double":
        scaled = f"rint({column} * 1e4)"
        fits_double = f"abs({column}) < 1e11 AND {scaled} / 1e4 = {column}"
    elif dtype == "string":
        scaled = f"rint(double({column}) * 1e4)"
        fits_double = f"{column} RLIKE r'{_SHORT_DECIMAL_TEXT}'"
    else:
        return decimal_sql
    return f"IF({fits_double}, bigint({scaled}), {decimal_sql})"


def add_fixed_point_sql(*terms: str) -> str:
    """Add fixed-point terms row-wise, producing an exact decimal amount."""
    return _combine_high_low_sql(*_split_high_low_sql(terms))


def sum_fixed_point_sql(*terms: str) -> str:
    """Aggregate fixed-point terms into a *split sum* (see :func:`split_sum_to_amount_sql`).

    A single bigint sum could overflow and a wide decimal sum is several times slower, so the high
    and low bits are summed separately. This is exact up to 8e12 values and a 9e20 total per group.
    """
    high, low = _split_high_low_sql(terms)
    return f"struct(sum({high}) AS high, sum({low}) AS low)"


def merge_sums_sql(split_sum: str, factor: str | None = None) -> str:
    """Aggregate split sums into one, optionally multiplying each by an integer ``factor``."""
    times = f" * {factor}" if factor else ""
    return f"struct(sum({split_sum}.high{times}) AS high, sum({split_sum}.low{times}) AS low)"


def split_sum_to_amount_sql(split_sum: str) -> str:
    """Convert a split sum to an exact decimal amount."""
    return _combine_high_low_sql(f"{split_sum}.high", f"{split_sum}.low")


def amount(df: DataFrame, column: str) -> Column:
    """Cast a column of ``df`` to an amount, returning null for missing or invalid values."""
    return F.expr(amount_sql(column, df.schema[column].dataType.simpleString()))


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null when the denominator is 0.

    Whole cents are exact as doubles, so equal fractions give identical results and tie correctly.
    """
    quotient = F.try_divide(
        (numerator * 100).cast("double"), (denominator * 100).cast("double")
    )
    return quotient + 0.0  # Normalize -0.0 to 0.0


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a percentage, or null when the denominator is 0."""
    return ratio(numerator * 100, denominator)


def cast_amounts_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns (all by default) for presentation, casting decimal columns to double."""
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            (
                f"double(`{name}`) AS `{name}`"
                if dtypes[name].startswith("decimal")
                else f"`{name}`"
            )
            for name in columns or df.columns
        )
    )


def _split_high_low_sql(terms: tuple[str, ...]) -> tuple[str, str]:
    high = " + ".join(f"shiftright({term}, {_LOW_BITS})" for term in terms)
    low = " + ".join(f"(({term}) & {2**_LOW_BITS - 1}L)" for term in terms)
    return high, low


def _combine_high_low_sql(high: str, low: str) -> str:
    return f"(({high}) * {2**_LOW_BITS}BD + ({low})) * 0.0001"
