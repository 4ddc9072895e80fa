"""Process a table of report requests in one batch.

Many requests share the same parameters, so comparisons and drill-downs are computed once per
distinct parameter set (*selection*) and then joined back to the requests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.catalog import LineCatalog
from marginbook.chart import ACCOUNTING, VIEWS
from marginbook.functions.literals import array_literal
from marginbook.functions.money import or_zero
from marginbook.functions.months import year_of
from marginbook.operators.compare import (
    INSIGHT_LINES,
    METRICS,
    share_leaders,
    with_metrics,
    with_standing,
)
from marginbook.operators.concentration import (
    MONTHLY_CELL_KEY,
    SUMMARY_COLUMNS,
    summarise_cells,
)
from marginbook.operators.drill import SCOPE_KEY
from marginbook.operators.joins import LookupTable
from marginbook.operators.lines import unpivot_lines
from marginbook.operators.periods import resolve_presets
from marginbook.operators.regions import ReportingRegions
from marginbook.operators.statement import (
    MONTH_KEY,
    REGION_KEY,
    expand_to_views,
    revenue_share,
    sum_months,
)
from marginbook.policy import TOTAL
from marginbook.sources.scratch import materialize

STATEMENT = "statement"
COMPARISON = "comparison"
CELL_DRILL = "cell_drill"
DRILLS = (CELL_DRILL, "period_drill")


def resolve_requests(requests: DataFrame, axis: Sequence[str]) -> DataFrame:
    """Apply defaults and add ``view``, ``is_total`` and the array of requested ``months``."""
    region = F.coalesce("region", F.lit(TOTAL))
    months = F.when(
        F.col("kind") == CELL_DRILL, F.array_compact(F.array("drill_month"))
    )
    return requests.withColumns(
        {
            "view": F.coalesce("view_name", F.lit(ACCOUNTING)),
            "region": region,
            "is_total": region == TOTAL,
            "months": months.otherwise(_period_months(axis)),
        }
    )


def split_rejects(
    requests: DataFrame, catalog: LineCatalog
) -> tuple[DataFrame, DataFrame]:
    """Split resolved requests into valid rows and rejected rows with a ``reason``."""
    can_drill = F.coalesce(
        catalog.drillable().has_line() & catalog.is_shown(), F.lit(False)
    )
    reason = F.when(~F.col("view").isin(*VIEWS), "unknown_view").when(
        F.col("kind").isin(*DRILLS) & ~can_drill, "undrillable_line"
    )
    rejects = requests.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return requests.where(reason.isNull()), rejects


def answer_statements(
    requests: DataFrame, statement: DataFrame, catalog: LineCatalog
) -> DataFrame:
    """Return one row per request, month and visible line, with null values for missing cells."""
    request_months = requests.select(
        "request_id", *REGION_KEY, F.explode("months").alias("month")
    )
    joined = LookupTable(statement).join_to(request_months, MONTH_KEY, "left")
    return (
        unpivot_lines(joined, ["request_id", "view", "month", "revenue"], catalog.names)
        .where(catalog.is_shown())
        .select(
            "request_id",
            "month",
            "line",
            "value",
            revenue_share().alias("revenue_share"),
        )
    )


def answer_comparisons(
    requests: DataFrame,
    statement: DataFrame,
    regions: ReportingRegions,
    catalog: LineCatalog,
) -> DataFrame:
    """Return the value and standing per request, selected region (plus total) and headline line."""
    metric = F.when(F.col("metric").isin(*METRICS), F.col("metric")).otherwise("amount")
    request_keys, sums = _sum_selected_regions(
        requests, statement, regions, metric.alias("metric")
    )
    keep_cols = ["selection", "metric", "n_rows", *REGION_KEY]
    value = F.coalesce(
        *(F.when(F.col("metric") == name, F.col(name)) for name in METRICS)
    )
    metric_values = (
        with_metrics(sums, keep_cols, catalog.headline().names)
        .where(catalog.is_shown())
        .withColumn("value", value)
    )
    standings = with_standing(metric_values, ["selection", "line"], "value", catalog)
    results = standings.select(
        "selection", "region", "is_total", "line", "value", "standing"
    )
    return LookupTable(results).join_to(request_keys, ["selection"]).drop("selection")


def answer_insights(
    requests: DataFrame, statement: DataFrame, regions: ReportingRegions
) -> DataFrame:
    """Return the best and worst regions per key margin for requests with two or more regions."""
    request_keys, sums = _sum_selected_regions(requests, statement, regions)
    metrics = with_metrics(sums, ["selection", "n_rows", *REGION_KEY], INSIGHT_LINES)
    results = share_leaders(metrics, ["selection", "line"])
    return LookupTable(results).join_to(request_keys, ["selection"]).drop("selection")


def answer_drills(
    requests: DataFrame, facts: DataFrame, catalog: LineCatalog
) -> DataFrame:
    """Return the summary of each requested cell, with zeros for cells that have no items."""
    request_keys, selections = _deduplicate_selections(
        requests,
        "kind",
        "view",
        "line",
        F.col("region").alias("cell_region"),
        "is_total",
        "months",
    )
    month = F.explode("months").alias("month")
    lookup = LookupTable(
        selections.select("selection", "kind", "view", "line", *SCOPE_KEY, month)
    )
    summaries = summarise_cells(
        facts,
        catalog,
        cell=["selection", "line"],
        assign=lambda df: lookup.join_to(df, MONTHLY_CELL_KEY),
        keeps_rows_apart=F.col("kind") == CELL_DRILL,
    )
    results = LookupTable(summaries).join_to(request_keys, ["selection"], "left")
    return results.select(
        "request_id", *(or_zero(name).alias(name) for name in SUMMARY_COLUMNS)
    )


def filter_requested_lines(requests: DataFrame, catalog: LineCatalog) -> LineCatalog:
    """Filter the catalog to the requested lines to avoid computing unused ones."""
    requested_lines = requests.where(catalog.has_line()).select("line").distinct()
    return catalog.only(*(row.line for row in requested_lines.collect()))


def _period_months(axis: Sequence[str]) -> Column:
    """Build the column equivalent of :meth:`Period.months`. Unknown modes use the default period."""
    all_months = array_literal(axis)
    presets = {
        name: array_literal(months) for name, months in resolve_presets(axis).items()
    }
    first = F.coalesce("from_month", F.array_min(all_months))
    last = F.coalesce("to_month", F.array_max(all_months))
    end_changed = F.col("changed_bound") == "to"
    start = F.when(end_changed, F.least(first, last)).otherwise(first)
    end = F.when(end_changed, last).otherwise(F.greatest(first, last))

    mode = F.col("period_mode")
    year = F.col("period_year")
    months = F.when(
        mode == "range", F.filter(all_months, lambda month: month.between(start, end))
    )
    months_in_year = F.filter(all_months, lambda month: year_of(month) == year)
    months = months.when((mode == "year") & year.isNotNull(), months_in_year)
    for name, preset in presets.items():
        months = months.when(mode == name, preset)
    return months.when(F.col("kind") == STATEMENT, presets["last_12"]).otherwise(
        presets["last_3"]
    )


def _deduplicate_selections(
    requests: DataFrame, *param_cols: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Return each ``request_id`` with its parameter hash, and the distinct parameters by hash."""
    params = requests.select("request_id", F.struct(*param_cols).alias("choices"))
    keyed = params.withColumn("selection", F.unhex(F.sha2(F.to_json("choices"), 256)))
    selections = materialize(keyed.select("selection", "choices.*").distinct())
    return keyed.select("request_id", "selection"), selections


def _sum_selected_regions(
    requests: DataFrame,
    statement: DataFrame,
    regions: ReportingRegions,
    *param_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each request's ``selection`` key, and the period totals per selection and region."""
    request_keys, selections = _deduplicate_selections(
        requests,
        "view",
        *param_cols,
        F.array_min("months").alias("first_month"),
        F.array_max("months").alias("last_month"),
        F.sort_array(F.array_distinct(F.array_compact("regions"))).alias("regions"),
    )
    expanded = _expand_selected_regions(selections, regions)

    bounds = ["first_month", "last_month"]
    region_periods = expanded.select(*bounds, *REGION_KEY).distinct()
    in_period = F.col("month").between(F.col("first_month"), F.col("last_month"))
    monthly = region_periods.join(statement, list(REGION_KEY)).where(in_period)
    return request_keys, LookupTable(sum_months(monthly, bounds)).join_to(
        expanded, [*bounds, *REGION_KEY], "left"
    )


def _expand_selected_regions(
    selections: DataFrame, regions: ReportingRegions
) -> DataFrame:
    """Expand each selection to one row per region plus a total. Null ``regions`` selects all."""
    explicit = selections.withColumn("region", F.explode("regions")).drop("regions")
    unfiltered = LookupTable(
        selections.where(F.col("regions").isNull()).drop("regions")
    )
    total = selections.drop("regions").withColumn("region", F.lit(TOTAL))
    return (
        regions.lookup.join_to(explicit, ["region"])
        .unionByName(unfiltered.join_to(expand_to_views(regions.table), ["view"]))
        .withColumn("is_total", F.lit(False))
        .unionByName(
            total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
        )
    )
