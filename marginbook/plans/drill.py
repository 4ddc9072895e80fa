"""Deal-level drill-down and sign anomaly reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marginbook.catalog import LineCatalog
from marginbook.chart import ACCOUNTING, SYNTHETIC
from marginbook.functions.money import cast_amounts_to_double
from marginbook.jobs.outbox import post_monthly_reports, post_period_reports
from marginbook.jobs.refresh import publish_facts
from marginbook.ledger import Ledger
from marginbook.operators.anomalies import (
    PERIOD_CELL_KEY,
    count_anomalies,
    find_anomalies,
    largest_monthly_anomalies,
)
from marginbook.operators.concentration import (
    MONTHLY_CELL_KEY,
    summarise_months,
    summarise_periods,
)
from marginbook.operators.drill import (
    ITEM_TEXT_COLUMNS,
    SCOPE_KEY,
    drill_homes,
    drill_lines,
    drill_months,
    format_items,
    expand_to_scopes,
    format_months_full,
)
from marginbook.operators.periods import (
    COMPARISON_PRESETS,
    months_covered,
    resolve_presets,
)
from marginbook.policy import TOTAL
from marginbook.sources.publication import Publication
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.tables import read_catalog

_ITEM = ("rank", "entity_id", "region")
_FIGURES = ("value", "revenue", "pct_of_line", "pct_of_own_revenue", "wrong_sign")
_FLAGGED = ("flagged", "flagged_sum", "omitted")


def drill_cell(
    spark: SparkSession,
    source: str,
    view: str = ACCOUNTING,
    line: str = "holding_admin",
    published: str | None = None,
) -> DataFrame:
    """Rank the published deals in each monthly cell of a line, with shares and anomaly flags."""
    facts = _get_or_create_publication(spark, source, published).facts([view])
    items = drill_months(facts, line, _get_expected_sign(spark, source, line))
    return cast_amounts_to_double(items, *SCOPE_KEY, "month", *_ITEM, *_FIGURES)


def drill_period(
    spark: SparkSession,
    source: str,
    view: str = SYNTHETIC,
    line: str = "direct_costs",
    period: str = "last_12",
    published: str | None = None,
) -> DataFrame:
    """Rank entities by their published total for a line and period, per region and overall."""
    publication = _get_or_create_publication(spark, source, published)
    facts = publication.facts([view], publication.months(period))
    entity_totals = drill_homes(facts, line, _get_expected_sign(spark, source, line))
    formatted_totals = entity_totals.withColumn("months", format_months_full())
    return cast_amounts_to_double(
        formatted_totals, *SCOPE_KEY, *_ITEM, "months", *_FIGURES
    )


def drill_list_formatted(
    spark: SparkSession,
    source: str,
    view: str = ACCOUNTING,
    lines: Sequence[str] = ("revenue", "direct_costs", "contribution_margin"),
    period: str = "last_3",
    published: str | None = None,
) -> DataFrame:
    """Format the given lines' drill-downs as report text, for every month and one period."""
    publication = _get_or_create_publication(spark, source, published)
    catalog = read_catalog(spark, source)
    periods = {period: publication.months(period)}
    items = format_items(
        drill_lines(publication.facts([view]), catalog.only(*lines), periods)
    )
    return items.select(
        "line", "period", *SCOPE_KEY, *_ITEM, *ITEM_TEXT_COLUMNS, "wrong_sign"
    )


def drill_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank each month's deals by absolute booked contribution margin, descending."""
    facts = Ledger.open(spark, source).facts(
        ["revenue", "contribution_margin"], [ACCOUNTING]
    )
    items = drill_months(facts, "contribution_margin", "net", TOTAL)
    return cast_amounts_to_double(items, "month", *_ITEM, "value")


def drill_shares(spark: SparkSession, source: str) -> DataFrame:
    """Return each deal's financing cost as a percentage of the monthly total and of its revenue."""
    facts = Ledger.open(spark, source).facts(
        ["revenue", "financing_costs"], [ACCOUNTING]
    )
    items = drill_months(facts, "financing_costs", "cost", TOTAL)
    return cast_amounts_to_double(
        items, "month", *_ITEM, "value", "pct_of_line", "pct_of_own_revenue"
    )


def drill_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the deal count, top-five share and sign anomalies per monthly cell."""
    catalog = read_catalog(spark, source).drillable()
    return _format_cell_output(
        summarise_months(Ledger.open(spark, source).facts(catalog.names), catalog)
    )


def period_drill_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the entity count, top-five share and sign anomalies per region comparison cell."""
    ledger = Ledger.open(spark, source)
    catalog = read_catalog(spark, source).drillable().headline()
    periods = resolve_presets(ledger.axis, COMPARISON_PRESETS)
    facts = ledger.facts(catalog.names, months=months_covered(periods))
    return _format_cell_output(summarise_periods(facts, catalog, periods))


def sign_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Return every deal and line with a positive cost or negative income."""
    anomalies = find_anomalies(*_load_anomaly_candidates(spark, source))
    cell_key = ["view", "region", "month", "line"]
    return cast_amounts_to_double(
        anomalies, *cell_key, "entity_id", "kind", "value", "revenue"
    )


def anomaly_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count and sum sign anomalies per monthly cell, omitting cells that have none."""
    anomalies = find_anomalies(*_load_anomaly_candidates(spark, source))
    return _format_cell_output(
        count_anomalies(expand_to_scopes(anomalies), MONTHLY_CELL_KEY)
    )


def anomaly_top(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 largest sign anomalies per monthly cell, with the number omitted."""
    top_anomalies = largest_monthly_anomalies(*_load_anomaly_candidates(spark, source))
    return cast_amounts_to_double(
        top_anomalies, *MONTHLY_CELL_KEY, *_ITEM, "value", *_FLAGGED
    )


def anomaly_digest(
    spark: SparkSession, source: str, outbox: str | None = None
) -> DataFrame:
    """Write and return an accounting outbox message for each monthly cell with sign anomalies."""
    facts, catalog = _load_anomaly_candidates(spark, source)
    messages = post_monthly_reports(
        facts, catalog, outbox or new_scratch_path(spark, "outbox")
    )
    return _format_cell_output(
        messages.select(*MONTHLY_CELL_KEY, "kind", *_FLAGGED, "listing", "report")
    )


def period_anomaly_top(
    spark: SparkSession, source: str, period: str = "last_3", outbox: str | None = None
) -> DataFrame:
    """Return each comparison cell's top 20 wrong-sign entities and write its outbox message."""
    ledger = Ledger.open(spark, source)
    catalog = read_catalog(spark, source).drillable().headline()
    months = ledger.months(period)
    facts = ledger.facts(catalog.signed().names, months=months)
    top_anomalies = post_period_reports(
        facts, catalog, months, outbox or new_scratch_path(spark, "outbox")
    )
    return cast_amounts_to_double(
        top_anomalies, *PERIOD_CELL_KEY, *_ITEM, "value", *_FLAGGED
    )


def _load_anomaly_candidates(
    spark: SparkSession, source: str
) -> tuple[DataFrame, LineCatalog]:
    catalog = read_catalog(spark, source)
    return Ledger.open(spark, source).suspect_facts(catalog), catalog


def _get_or_create_publication(
    spark: SparkSession, source: str, published: str | None
) -> Publication:
    """Open the publication at ``published``, or publish all source facts if no path is given."""
    if published:
        return Publication.open(spark, published)
    return publish_facts(Ledger.open(spark, source), new_scratch_path(spark, "facts"))


def _get_expected_sign(spark: SparkSession, source: str, line: str) -> str:
    (entry,) = read_catalog(spark, source).only(line)
    return entry.expected_sign


def _format_cell_output(cells: DataFrame) -> DataFrame:
    return cast_amounts_to_double(cells.withColumnRenamed("cell_region", "region"))
