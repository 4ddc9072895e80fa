"""Interactive queries against a publication: statements, comparisons and drill-downs.

Results are sorted and ready to display. To run many such queries in one batch, see
:mod:`marginbook.operators.requests`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.catalog import LineCatalog
from marginbook.chart import ACCOUNTING, VIEWS, validate_choices
from marginbook.errors import UnknownChoiceError
from marginbook.operators import compare, drill
from marginbook.operators.concentration import (
    SUMMARY_COLUMNS,
    summarise_months,
    summarise_periods,
)
from marginbook.operators.lines import FACT_KEY
from marginbook.operators.periods import Period
from marginbook.operators.statement import format_page, page, revenue_share
from marginbook.policy import TOTAL
from marginbook.sources.publication import Publication

_LAST_12 = Period("last_12")
_LAST_3 = Period("last_3")


def build_statement_table(
    published: Publication,
    view: str = ACCOUNTING,
    region: str = TOTAL,
    period: Period = _LAST_12,
) -> DataFrame:
    """Return a region's statement as formatted text, pivoted by month.

    Each cell shows the amount in thousands, followed by its share of revenue.
    """
    months = period.months(published.axis)
    region_df = _get_region_entry(published, region)
    cells_df = _filter_by_view(
        page(published.statement(), region_df, published.catalog, months), view
    )
    cell_text = F.rtrim(F.concat_ws("  ", "value_text", "share_text"))
    grouped_by_line = format_page(cells_df).groupBy("line_no", "line_label")
    return (
        grouped_by_line.pivot("month", months)
        .agg(F.first(cell_text))
        .orderBy("line_no")
    )


def build_comparison_table(
    published: Publication,
    view: str = ACCOUNTING,
    regions: Sequence[str] | None = None,
    period: Period = _LAST_3,
    metric: str = "amount",
) -> DataFrame:
    """Compare headline lines across regions and the total, flagging the best and worst regions.

    All regions are included by default.
    """
    validate_choices("metric", [metric], compare.METRICS)
    months = period.months(published.axis)
    regions_df = compare.filter_regions(published.region_entries(), regions)
    comparison_df = compare.comparison(
        published.statement(), regions_df, published.catalog, months
    )
    ranked_df = compare.with_standing(
        _filter_by_view(comparison_df, view), ["line"], metric, published.catalog
    )
    cell_text = F.col(f"{metric}_text")
    if metric == "amount":
        has_share = revenue_share("amount").isNotNull()
        cell_text = F.concat_ws("  ", cell_text, F.when(has_share, F.col("share_text")))
    return (
        compare.format_comparison(ranked_df, months)
        .orderBy(published.catalog.attribute("line_no"), "region_order")
        .select(
            "period_label",
            "line",
            "region",
            "is_total",
            cell_text.alias(metric),
            "standing",
        )
    )


def insights(
    published: Publication,
    view: str = ACCOUNTING,
    regions: Sequence[str] | None = None,
    period: Period = _LAST_3,
) -> DataFrame:
    """Return the best and worst region for each key margin, with figures and a text summary."""
    regions_df = compare.filter_regions(published.region_entries(), regions)
    periods = {period.mode: period.months(published.axis)}
    gaps_df = compare.share_gaps(
        _filter_by_view(published.statement(), view), regions_df, periods
    )
    formatted_df = compare.format_share_gaps(gaps_df, published.catalog)
    return formatted_df.orderBy(published.catalog.attribute("line_no")).drop(
        "preset", "view"
    )


def drill_down(
    published: Publication,
    line: str,
    when: str | Period,
    view: str = ACCOUNTING,
    region: str = TOTAL,
) -> DataFrame:
    """Break a figure down by deal (for a month) or by home (for a period), largest first.

    A home's ``months`` column lists each month once, with its row count if greater than one.
    """
    items_df = _rank_line_items(published, line, when, view, region).drop("line_total")
    if isinstance(when, Period):
        items_df = items_df.withColumn("months", drill.format_months_compact())
    return items_df.select("rank", *items_df.drop("rank").columns).orderBy("rank")


def drill_list(
    published: Publication,
    line: str,
    when: str | Period,
    view: str = ACCOUNTING,
    region: str = TOTAL,
) -> DataFrame:
    """Return the :func:`drill_down` items formatted as text for a printed report."""
    items_df = drill.format_items(_rank_line_items(published, line, when, view, region))
    report_df = items_df.select(
        "rank", "entity_id", "region", *drill.ITEM_TEXT_COLUMNS, "wrong_sign"
    )
    return report_df.orderBy("rank")


def drill_summary(
    published: Publication,
    line: str,
    when: str | Period,
    view: str = ACCOUNTING,
    region: str = TOTAL,
) -> DataFrame:
    """Summarise the :func:`drill_down` items: count, total, top-five share and wrong signs."""
    facts_df, catalog = _load_drill_inputs(published, line, when, view, region)
    if isinstance(when, Period):
        summary_df = summarise_periods(
            facts_df, catalog, {when.mode: when.months(published.axis)}
        )
    else:
        summary_df = summarise_months(facts_df, catalog)
    return summary_df.where(F.col("is_total") == (region == TOTAL)).select(
        *SUMMARY_COLUMNS
    )


def _rank_line_items(
    published: Publication, line: str, when: str | Period, view: str, region: str
) -> DataFrame:
    facts_df, (entry,) = _load_drill_inputs(published, line, when, view, region)
    rank_items = drill.drill_homes if isinstance(when, Period) else drill.drill_months
    return rank_items(facts_df, line, entry.expected_sign, region).drop(
        "view", *drill.SCOPE_KEY
    )


def _load_drill_inputs(
    published: Publication, line: str, when: str | Period, view: str, region: str
) -> tuple[DataFrame, LineCatalog]:
    catalog = published.catalog.drillable().shown_in(view).only(line)
    months = when.months(published.axis) if isinstance(when, Period) else [when]
    facts_df = published.facts([view], months).select(
        "view", *FACT_KEY, *sorted({line, "revenue"})
    )
    _get_region_entry(published, region)
    return (
        facts_df if region == TOTAL else facts_df.where(F.col("region") == region)
    ), catalog


def _get_region_entry(published: Publication, region: str) -> DataFrame:
    """Look up the entry for a region or the total.

    An unknown region raises :class:`UnknownChoiceError` rather than producing an empty report.
    """
    matches_region = (F.col("region") == region) & (
        F.col("is_total") == (region == TOTAL)
    )
    region_df = published.region_entries().where(matches_region)
    if region_df.isEmpty():
        raise UnknownChoiceError(
            f"unknown region {region!r}; see the region_catalog report"
        )
    return region_df


def _filter_by_view(df: DataFrame, view: str) -> DataFrame:
    validate_choices("view", [view], VIEWS)
    return df.where(F.col("view") == view)
