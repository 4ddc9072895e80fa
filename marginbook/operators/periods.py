"""Reporting periods.

A period is a range of months on the *axis*: the months with at least one sale in any region.
It never depends on the current date. The axis has at most one entry per calendar month regardless
of data volume, so it is collected once and periods become literal filters that prune files.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.chart import validate_choices
from marginbook.functions.months import month_of, year_of
from marginbook.functions.text import format_period

_TRAILING_MONTHS = {"last_3": 3, "last_6": 6, "last_12": 12}
_QUARTERS_SEARCHED = 8

COMPARISON_PRESETS = (*_TRAILING_MONTHS, "full_quarter")
PRESETS = ("all", "year", *COMPARISON_PRESETS)
MODES = (*PRESETS, "range")


@dataclass(frozen=True)
class Period:
    """A selection of reporting months.

    ``year`` applies in ``year`` mode and defaults to the latest year. ``first`` and ``last`` apply
    in ``range`` mode and default to the axis bounds. If ``first`` is after ``last``, both are set
    to the most recently changed bound, given by ``changed_bound`` (``from`` or ``to``).
    """

    mode: str = "all"
    year: int | None = None
    first: str | None = None
    last: str | None = None
    changed_bound: str = "from"

    def __post_init__(self) -> None:
        validate_choices("period", [self.mode], MODES)

    def months(self, axis: Sequence[str]) -> list[str]:
        """Return the months of ``axis`` in this period. ``axis`` must be sorted ascending."""
        if not axis or self.mode == "all":
            return list(axis)
        if self.mode in _TRAILING_MONTHS:
            return list(axis[-_TRAILING_MONTHS[self.mode] :])
        if self.mode == "full_quarter":
            return _last_full_quarter(axis) or list(axis[-3:])
        if self.mode == "year":
            year = latest_year(axis) if self.year is None else self.year
            return [month for month in axis if _year(month) == year]
        first = axis[0] if self.first is None else self.first
        last = axis[-1] if self.last is None else self.last
        if first > last:
            first = last = last if self.changed_bound == "to" else first
        return [month for month in axis if first <= month <= last]


class MonthlySales(NamedTuple):
    """The deal count and the first and last invoice dates for one month."""

    n_rows: int
    first_day: str
    last_day: str


@dataclass(frozen=True)
class SalesCalendar:
    """Sales statistics by month, in ascending order, and the number of ``unsold`` deals."""

    months: dict[str, MonthlySales]
    unsold: int


def latest_year(axis: Sequence[str]) -> int | None:
    """Return the latest year with sales, or ``None`` if the axis is empty."""
    return _year(axis[-1]) if axis else None


def _year(month: str) -> int:
    return int(month[:-3])


def _last_full_quarter(axis: Sequence[str]) -> list[str]:
    quarters = defaultdict(list)
    for month in axis:
        quarters[_year(month) * 4 + (int(month[-2:]) - 1) // 3].append(month)
    cutoff = max(quarters) - _QUARTERS_SEARCHED + 1
    full_quarters = (
        months
        for index, months in quarters.items()
        if index >= cutoff and len(months) == 3
    )
    return max(full_quarters, default=[])


def resolve_presets(
    axis: Sequence[str], presets: Sequence[str] = PRESETS
) -> dict[str, list[str]]:
    """Map each preset period to its months."""
    return {preset: Period(preset).months(axis) for preset in presets}


def months_covered(periods: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the sorted union of the months in all periods."""
    return sorted(set().union(*periods.values()))


def explode_by_preset(df: DataFrame, periods: Mapping[str, Sequence[str]]) -> DataFrame:
    """Emit each row once per period containing its ``month``, with the period name in ``preset``."""
    presets = [
        F.when(F.col("month").isin(list(months)), name)
        for name, months in periods.items()
    ]
    return df.withColumn("preset", F.explode(F.array(*presets))).where(
        F.col("preset").isNotNull()
    )


def describe_periods(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the count, first month, last month and label of each row's ``months`` array."""
    return df.select(
        *keep_cols,
        F.size("months").alias("n_months"),
        F.array_min("months").alias("first_month"),
        F.array_max("months").alias("last_month"),
        format_period(F.col("months")).alias("label"),
    )


def sold_deals(deals: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Filter to invoiced deals, add ``month`` and rename ``region`` to ``raw_region``.

    The optional ``months`` filter also adds a date range that is pushed down to the Parquet scan.
    """
    invoice_date = F.col("invoice_date")
    predicate = invoice_date.isNotNull()
    if months is not None:
        predicate &= month_of(invoice_date).isin(list(months))
    if months:
        first, last = (
            F.to_date(F.lit(f"{month}-01")) for month in (min(months), max(months))
        )
        predicate &= invoice_date.between(first, F.last_day(last))
    sales = deals.where(predicate).withColumnRenamed("region", "raw_region")
    return sales.withColumn("month", month_of(invoice_date))


def count_deals_by_month(deals: DataFrame) -> DataFrame:
    """Count sold deals (``n_rows``) per ``month``, giving one row for each month on the axis."""
    sales = deals.where(F.col("invoice_date").isNotNull())
    counts = sales.groupBy(F.trunc("invoice_date", "month").alias("start")).count()
    return counts.select(
        month_of("start").alias("month"), F.col("count").alias("n_rows")
    )


def collect_months(df: DataFrame) -> list[str]:
    """Collect the distinct ``month`` values in ascending order."""
    return sorted(month for (month,) in df.select("month").distinct().collect())


def to_profile(deals: DataFrame, *keep_cols: str) -> DataFrame:
    """Project each deal to a profile row: region label, invoice date range and ``n_rows`` of 1."""
    profile_exprs = "invoice_date", "invoice_date AS last_date", "1L AS n_rows"
    return deals.selectExpr(*keep_cols, "region", *profile_exprs)


def aggregate_profile(profile: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate a profile by ``group_cols`` and invoice month, which is null for unsold deals."""
    return profile.groupBy(
        *group_cols, F.trunc("invoice_date", "month").alias("start")
    ).agg(
        F.min("invoice_date").alias("invoice_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n_rows").alias("n_rows"),
    )


def collect_calendar(profile: DataFrame) -> SalesCalendar:
    """Collect the monthly sales statistics and the number of unsold deals."""
    date_cols = (F.col(name).cast("string") for name in ("invoice_date", "last_date"))
    rows = (
        aggregate_profile(profile)
        .select(month_of("start"), "n_rows", *date_cols)
        .collect()
    )
    months = {month: MonthlySales(*stats) for month, *stats in rows}
    unsold_count = months.pop(None).n_rows if None in months else 0
    return SalesCalendar(dict(sorted(months.items())), unsold_count)


def describe_axis(deals: DataFrame) -> DataFrame:
    """Return each axis month with its position, year, latest-year flag and deal count."""
    year = year_of("month")
    # An unpartitioned window is safe here: there is only one row per calendar month.
    month_window = Window.orderBy("month")
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count_deals_by_month(deals).select(
        "month",
        F.row_number().over(month_window).alias("month_order"),
        year.alias("year"),
        (year == F.max(year).over(full_window)).alias("is_default_year"),
        "n_rows",
    )
