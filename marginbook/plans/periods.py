"""Reports on the available months and periods, and the statement for each period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.chart import KEY_LINES
from marginbook.functions.money import cast_amounts_to_double
from marginbook.ledger import Ledger
from marginbook.operators.lines import unpivot_lines
from marginbook.operators.periods import (
    Period,
    explode_by_preset,
    count_deals_by_month,
    describe_axis,
    describe_periods,
    resolve_presets,
)
from marginbook.operators.statement import REGION_KEY, sum_periods
from marginbook.sources.tables import read_tracker


def month_axis(spark: SparkSession, source: str) -> DataFrame:
    """Return the months with sales, from which all periods are derived."""
    return describe_axis(read_tracker(spark, source))


def year_axis(spark: SparkSession, source: str) -> DataFrame:
    """Return the years with sales, flagging the latest as the default for reports."""
    by_year = describe_axis(read_tracker(spark, source)).groupBy(
        "year", "is_default_year"
    )
    return by_year.agg(F.count("*").alias("n_months"), F.sum("n_rows").alias("n_rows"))


def period_presets(spark: SparkSession, source: str) -> DataFrame:
    """Return the months in each period preset."""
    ledger = Ledger.open(spark, source)
    preset_months = explode_by_preset(
        count_deals_by_month(ledger.deals), resolve_presets(ledger.axis)
    )
    return preset_months.select("preset", "month")


def period_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the month count, first and last month, and label of each period preset."""
    by_preset = period_presets(spark, source).groupBy("preset")
    return describe_periods(
        by_preset.agg(F.collect_list("month").alias("months")), "preset"
    )


def period_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Sum every statement line by period preset, view and region."""
    ledger = Ledger.open(spark, source)
    period_totals = sum_periods(ledger.statement(), resolve_presets(ledger.axis))
    amounts = unpivot_lines(
        period_totals, ["preset", *REGION_KEY, "n_months"], value="amount"
    )
    return cast_amounts_to_double(
        amounts, "preset", *REGION_KEY, "line", "amount", "n_months"
    )


def period_last_n(spark: SparkSession, source: str, months: int = 12) -> DataFrame:
    """Return the key lines for the last 3, 6 or 12 months with sales."""
    return _load_key_lines(spark, source, Period(f"last_{months}"))


def period_year(spark: SparkSession, source: str, year: int | None = None) -> DataFrame:
    """Return the monthly key lines for a year, defaulting to the latest."""
    return _load_key_lines(spark, source, Period("year", year=year))


def period_range(
    spark: SparkSession, source: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Return the key lines from month ``first`` through ``last``, defaulting to the full range."""
    return _load_key_lines(spark, source, Period("range", first=first, last=last))


def period_last_full_quarter(spark: SparkSession, source: str) -> DataFrame:
    """Return the key lines for the latest calendar quarter with sales in all three months."""
    return _load_key_lines(spark, source, Period("full_quarter"))


def _load_key_lines(spark: SparkSession, source: str, period: Period) -> DataFrame:
    ledger = Ledger.open(spark, source)
    return cast_amounts_to_double(
        ledger.statement(KEY_LINES, months=period.months(ledger.axis))
    )
