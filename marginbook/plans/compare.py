"""Region comparison reports."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.money import cast_amounts_to_double
from marginbook.jobs.refresh import get_or_publish_statement
from marginbook.ledger import Ledger
from marginbook.operators.compare import (
    BASE_LINES,
    INSIGHT_LINES,
    amount_gaps,
    find_best_and_worst_regions,
    comparison,
    format_comparison,
    share_gaps,
)
from marginbook.operators.periods import (
    COMPARISON_PRESETS,
    months_covered,
    resolve_presets,
)
from marginbook.operators.statement import REGION_KEY
from marginbook.sources.tables import read_catalog


def compare_regions(
    spark: SparkSession,
    source: str,
    period: str = "last_3",
    published: str | None = None,
) -> DataFrame:
    """Compare published headline lines by region for a period: amount, share and per-unit value."""
    publication = get_or_publish_statement(spark, source, published)
    statement = publication.statement()
    regions = publication.region_entries()
    comparison_df = comparison(
        statement, regions, publication.catalog, publication.months(period)
    )
    return cast_amounts_to_double(
        comparison_df,
        *REGION_KEY,
        "line",
        "region_order",
        "amount",
        "share",
        "per_unit"
    )


def compare_pct(spark: SparkSession, source: str, period: str = "last_12") -> DataFrame:
    """Return headline lines as shares of revenue to normalise for region size."""
    comparison_df, _ = _build_comparison(spark, source, period)
    return comparison_df.select(*REGION_KEY, "line", "share")


def compare_per_unit(
    spark: SparkSession, source: str, period: str = "last_12"
) -> DataFrame:
    """Return each region's headline lines averaged per unit sold."""
    comparison_df, _ = _build_comparison(spark, source, period)
    return comparison_df.select(*REGION_KEY, "line", "per_unit")


def quarter_comparison_report(spark: SparkSession, source: str) -> DataFrame:
    """Format the region comparison for the last complete quarter as printable text."""
    text_columns = ["period_label", "amount_text", "share_text", "per_unit_text"]
    comparison_df, months = _build_comparison(spark, source, "full_quarter")
    return format_comparison(comparison_df, months).select(
        *REGION_KEY, "line", *text_columns
    )


def compare_best_worst(spark: SparkSession, source: str) -> DataFrame:
    """Return the best and worst region per headline cost or income line, period and metric."""
    ledger = Ledger.open(spark, source)
    catalog = read_catalog(spark, source)
    periods = resolve_presets(ledger.axis, COMPARISON_PRESETS)
    lines = [*BASE_LINES, *catalog.headline().signed().names]
    statement = ledger.statement(lines, months=months_covered(periods))
    return find_best_and_worst_regions(
        statement, ledger.region_entries(), catalog, periods
    )


def compare_insights(spark: SparkSession, source: str) -> DataFrame:
    """Return the best and worst regions on four key margins, with the percentage-point gap."""
    return share_gaps(*_load_insight_inputs(spark, source))


def compare_relative_gap(spark: SparkSession, source: str) -> DataFrame:
    """Return the best and worst regions on four key amounts, with the percentage difference."""
    return cast_amounts_to_double(
        amount_gaps(*_load_insight_inputs(spark, source)).drop("n_regions")
    )


def _build_comparison(
    spark: SparkSession, source: str, period: str
) -> tuple[DataFrame, list[str]]:
    ledger = Ledger.open(spark, source)
    catalog = read_catalog(spark, source)
    months = ledger.months(period)
    statement = ledger.statement(
        [*BASE_LINES, *catalog.headline().names], months=months
    )
    return comparison(statement, ledger.region_entries(), catalog, months), months


def _load_insight_inputs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, dict[str, list[str]]]:
    ledger = Ledger.open(spark, source)
    periods = resolve_presets(ledger.axis, COMPARISON_PRESETS)
    statement = ledger.statement(
        [*BASE_LINES, *INSIGHT_LINES], months=months_covered(periods)
    )
    return statement, ledger.region_entries(), periods
