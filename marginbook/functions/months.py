"""Column functions for months stored as ``YYYY-MM`` strings, which sort chronologically."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(date: Column | str) -> Column:
    """Return the ``YYYY-MM`` month of a date or timestamp."""
    # date_format is ten times slower per row, so use it only for years outside 1000-9999.
    year = F.year(date)
    fast_path = F.concat_ws("-", year, F.lpad(F.month(date), 2, "0"))
    fallback = F.date_format(F.to_date(date), "yyyy-MM")
    return F.when(year.between(1000, 9999), fast_path).otherwise(fallback)


def year_of(month: Column | str) -> Column:
    """Return the calendar year of a month."""
    return F.left(month, F.length(month) - 3).cast("int")


def month_number(month: Column | str) -> Column:
    """Return the month of the year, from 1 to 12."""
    return F.substring_index(month, "-", -1).cast("int")


def month_to_index(month: Column | str) -> Column:
    """Convert a month to an integer index that increases by one per calendar month."""
    return year_of(month) * 12 + month_number(month) - 1


def index_to_month(index: Column) -> Column:
    """Convert an index from :func:`month_to_index` back to a ``YYYY-MM`` month."""
    return F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)


def quarter_of(month: Column | str) -> Column:
    """Return the calendar quarter of a month, e.g. ``2025-Q3``."""
    return F.format_string("%04d-Q%d", year_of(month), F.ceil(month_number(month) / 3))
