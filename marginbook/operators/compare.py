"""Compare regions over a period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.catalog import LineCatalog
from marginbook.chart import UNITS
from marginbook.functions.literals import array_literal
from marginbook.functions.money import or_zero, percent, ratio
from marginbook.functions.text import (
    fill_null_with_dash,
    format_percent,
    format_period,
    format_quotient,
)
from marginbook.operators.lines import unpivot_lines
from marginbook.operators.regions import region_sort_key
from marginbook.operators.statement import (
    REGION_KEY,
    expand_to_views,
    format_line_value,
    sum_months,
    sum_periods,
)

METRICS = ("amount", "share", "per_unit")
#: The lines used as denominators for the ratio metrics.
BASE_LINES = (UNITS, "revenue")
INSIGHT_LINES = (
    "gross_profit",
    "gross_profit_ex_vat",
    "direct_costs",
    "contribution_margin",
)


def filter_regions(
    region_entries: DataFrame, regions: Sequence[str] | None
) -> DataFrame:
    """Filter entries to the given regions. The total row is kept and still covers all regions."""
    if regions is None:
        return region_entries
    return region_entries.where(F.col("is_total") | F.col("region").isin(list(regions)))


def with_metrics(
    sums: DataFrame, id_cols: Sequence[str], lines: Sequence[str]
) -> DataFrame:
    """Unpivot period sums to one row per line with ``amount``, revenue ``share`` and ``per_unit``.

    Both ratios are ratios of sums. They are null for the home count line or a zero denominator.
    """
    is_monetary = F.col("line") != UNITS
    return unpivot_lines(sums, [*id_cols, *BASE_LINES], lines, "amount").withColumns(
        {
            "share": F.when(is_monetary, ratio(F.col("amount"), F.col("revenue"))),
            "per_unit": F.when(is_monetary, ratio(F.col("amount"), F.col(UNITS))),
        }
    )


def comparison(
    statement: DataFrame,
    region_entries: DataFrame,
    catalog: LineCatalog,
    months: Sequence[str],
) -> DataFrame:
    """Return headline metrics per region entry over a period; null for regions with no sales."""
    sums = sum_months(statement.where(F.col("month").isin(list(months))))
    region_sums = expand_to_views(region_entries).join(sums, list(REGION_KEY), "left")
    metrics = with_metrics(
        region_sums, ["view", *region_entries.columns], catalog.headline().names
    )
    return metrics.where(catalog.is_shown())


def format_comparison(metrics: DataFrame, months: Sequence[str]) -> DataFrame:
    """Add the period label and formatted metrics to the output of :func:`comparison`."""
    monetary_amount = F.when(F.col("line") != UNITS, F.col("amount"))
    return metrics.withColumns(
        {
            "period_label": format_period(array_literal(months)),
            "amount_text": format_line_value(F.col("amount")),
            "share_text": fill_null_with_dash(
                format_percent(monetary_amount, F.col("revenue"))
            ),
            "per_unit_text": fill_null_with_dash(
                format_quotient(monetary_amount, F.col(UNITS))
            ),
        }
    )


def find_extreme_regions(
    df: DataFrame, group_cols: Sequence[str], value_col: str, ties_to_last: bool
) -> DataFrame:
    """Return the regions with the highest and lowest signed value in each group.

    Outputs ``best_region``, ``best_<value_col>``, their ``worst_`` equivalents and ``n_regions``.
    On ties, the first region in report order is best and the last is worst; ``ties_to_last``
    reverses this. Total rows are excluded, as are groups with fewer than two non-null values.
    """
    score = F.col(value_col) if ties_to_last else -F.col(value_col)
    candidate = F.struct(
        score.alias("score"), region_sort_key().alias("entry"), value_col
    )
    best_agg, worst_agg = (F.max, F.min) if ties_to_last else (F.min, F.max)

    def extract_columns(prefix: str, extreme: Column) -> list[Column]:
        region = extreme["entry"]["region"]
        return [
            region.alias(f"{prefix}_region"),
            extreme[value_col].alias(f"{prefix}_{value_col}"),
        ]

    return (
        df.where(~F.col("is_total") & F.col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(
            *extract_columns("best", best_agg(candidate)),
            *extract_columns("worst", worst_agg(candidate)),
            F.count("*").cast("int").alias("n_regions"),
        )
        .where(F.col("n_regions") >= 2)
    )


def with_standing(
    df: DataFrame, group_cols: Sequence[str], value_col: str, catalog: LineCatalog
) -> DataFrame:
    """Add ``standing`` to mark the best and worst regions on cost and income lines, else null."""
    extremes = find_extreme_regions(
        df.where(catalog.signed().has_line()), group_cols, value_col, ties_to_last=True
    )
    standing = (
        F.when(F.col("is_total"), None)
        .when(F.col("region") == F.col("best_region"), "best")
        .when(F.col("region") == F.col("worst_region"), "worst")
    )
    return df.join(extremes, list(group_cols), "left").select(
        *df.columns, standing.alias("standing")
    )


def find_best_and_worst_regions(
    statement: DataFrame,
    region_entries: DataFrame,
    catalog: LineCatalog,
    periods: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the best and worst region for each headline cost and income, per period and metric."""
    metrics = _period_metrics(
        statement, region_entries, periods, catalog.headline().signed().names
    )
    metric_cols = [F.col(metric).cast("double").alias(metric) for metric in METRICS]
    unpivoted = metrics.unpivot(
        ["preset", *REGION_KEY, "n_rows", "line"], metric_cols, "metric", "value"
    )
    group_cols = ["preset", "view", "metric", "line"]
    return find_extreme_regions(
        unpivoted.where(catalog.is_shown()), group_cols, "value", ties_to_last=True
    )


def share_gaps(
    statement: DataFrame,
    region_entries: DataFrame,
    periods: Mapping[str, Sequence[str]],
    lines: Sequence[str] = INSIGHT_LINES,
) -> DataFrame:
    """Return the best and worst region by revenue share, and their gap in percentage points."""
    metrics = _period_metrics(statement, region_entries, periods, lines)
    return share_leaders(metrics, ["preset", "view", "line"])


def share_leaders(metrics: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Apply :func:`find_extreme_regions` to ``share`` and add the difference as ``gap_points``."""
    extremes = find_extreme_regions(metrics, group_cols, "share", ties_to_last=False)
    gap = (F.col("best_share") - F.col("worst_share")) * 100
    return extremes.select(
        *extremes.drop("n_regions").columns, gap.alias("gap_points"), "n_regions"
    )


def format_share_gaps(gaps: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Add the formatted shares, gap and ``headline`` to the output of :func:`share_leaders`.

    The headline uses "ahead of" for income lines and "more efficient than" for cost lines.
    """

    def format_one_decimal(value: Column, unit: str) -> Column:
        return F.concat(F.format_number(F.round(value, 1), 1), F.lit(unit))

    gap_points = F.col("gap_points")
    is_cost = catalog.expecting("cost").has_line()
    gap_text = F.concat(
        F.when(gap_points > 0, "+").otherwise(""), format_one_decimal(gap_points, "pp")
    )
    relation = F.when(is_cost, "more efficient than").otherwise("ahead of")
    headline = F.format_string(
        "%s is %s %s by %s", "best_region", relation, "worst_region", gap_text
    )
    return gaps.withColumns(
        {
            "best_text": format_one_decimal(F.col("best_share") * 100, "%"),
            "worst_text": format_one_decimal(F.col("worst_share") * 100, "%"),
            "gap_text": gap_text,
            "headline": headline,
        }
    )


def amount_gaps(
    statement: DataFrame,
    region_entries: DataFrame,
    periods: Mapping[str, Sequence[str]],
    lines: Sequence[str] = INSIGHT_LINES,
) -> DataFrame:
    """Return the best and worst region by amount, and their gap as a percentage of the worst."""
    metrics = _period_metrics(statement, region_entries, periods, lines)
    extremes = find_extreme_regions(
        metrics, ["preset", "view", "line"], "amount", ties_to_last=False
    )
    gap_pct = percent(
        F.col("best_amount") - F.col("worst_amount"), F.abs("worst_amount")
    )
    return extremes.withColumn("gap_pct", or_zero(gap_pct))


def _period_metrics(
    statement: DataFrame,
    region_entries: DataFrame,
    periods: Mapping[str, Sequence[str]],
    lines: Sequence[str],
) -> DataFrame:
    sums = sum_periods(statement, periods).join(region_entries, ["region", "is_total"])
    return with_metrics(sums, ["preset", *REGION_KEY, "n_rows"], lines)
