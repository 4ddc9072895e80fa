"""Summarise statement cells in bulk: item count, total, concentration and wrong-sign items.

A *partial aggregate* holds the counts and sums for a subset of items, plus its top five items
(``leaders``) in drill-down order. Partial aggregates are mergeable, because sums are additive and
the overall top five are always among the subsets' top five. Facts are therefore pre-aggregated on
every line by region and month. Only the partial aggregates are shuffled, and they are merged to
produce totals and periods.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from marginbook.catalog import CatalogLine, LineCatalog
from marginbook.concurrency import run_concurrently
from marginbook.functions.literals import array_literal
from marginbook.functions.money import (
    DEAL_VALUE_TYPE,
    or_zero,
    percent,
    split_sum_to_amount_sql,
    sum_fixed_point_sql,
)
from marginbook.operators.drill import (
    SCOPE_KEY,
    has_wrong_sign,
    expand_to_scopes,
    is_flagged,
    line_items,
    net_by_home,
    split_single_and_repeated_homes,
)
from marginbook.operators.joins import LookupTable
from marginbook.operators.lines import FACT_KEY
from marginbook.operators.periods import explode_by_preset
from marginbook.operators.ranking import smallest_values
from marginbook.policy import TOTAL
from marginbook.sources.scratch import materialize

TOP_ITEMS = 5
MONTHLY_CELL_KEY = ("view", *SCOPE_KEY, "month", "line")
SUMMARY_COLUMNS = ("items", "total", "top_five_pct", "flagged", "flagged_sum")

_ADDITIVE_COLUMNS = ("items", "total", "flagged", "flagged_sum")
_REGION_MONTH_KEY = ("view", "region", "month")


def summarise_months(facts: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Summarise every non-empty monthly cell for the catalog's lines.

    The top five items are selected by absolute value but summed with their signs, so
    ``top_five_pct`` can be negative or above 100.
    """
    return _summarise(
        expand_to_scopes(_aggregate_by_region(facts, catalog)), MONTHLY_CELL_KEY
    )


def summarise_periods(
    facts: DataFrame, catalog: LineCatalog, periods: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Summarise the cells of each named period (``preset``), netting values by home."""
    cell_key = ["preset", "view", *SCOPE_KEY, "line"]
    return summarise_cells(
        facts, catalog, cell_key, lambda df: explode_by_preset(df, periods)
    )


def summarise_cells(
    facts: DataFrame,
    catalog: LineCatalog,
    cell: Sequence[str],
    assign: Callable[[DataFrame], DataFrame],
    keeps_rows_apart: Column | None = None,
) -> DataFrame:
    """Summarise cells that each roll up one or more monthly cells.

    ``assign`` takes rows with the :data:`MONTHLY_CELL_KEY` columns and returns each row once per
    cell it belongs to, with the ``cell`` key columns. Values are netted by home, except in cells
    where ``keeps_rows_apart`` is true.
    """

    def build_partials(stored_facts: DataFrame) -> DataFrame:
        return assign(
            _with_totals(
                materialize(_aggregate_by_region_pruned(stored_facts, catalog))
            )
        )

    single_facts, repeated_facts = split_single_and_repeated_homes(facts)
    items_by_month = line_items(repeated_facts, catalog).groupBy(
        "view", "line", *FACT_KEY
    )
    items_to_net = assign(
        expand_to_scopes(items_by_month.agg(F.sum("value").alias("value")))
    )
    if keeps_rows_apart is None:
        partials = build_partials(single_facts)
    else:
        partials, unnetted_partials = run_concurrently(
            facts.sparkSession,
            lambda: build_partials(single_facts),
            lambda: build_partials(repeated_facts),
        )
        partials = partials.unionByName(unnetted_partials.where(keeps_rows_apart))
        items_to_net = items_to_net.where(~keeps_rows_apart)
    netted_partials = _init_partial_aggregates(net_by_home(items_to_net, cell), catalog)
    return _summarise(
        partials.unionByName(netted_partials, allowMissingColumns=True), cell
    )


def _aggregate_by_region(facts: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Compute a partial aggregate for each view, region, month and line.

    Lines are only unpivoted after aggregation, so each fact is processed as a single row.
    """
    if not catalog.names:
        return _init_partial_aggregates(line_items(facts, catalog), catalog)

    def aggregate_line(entry: CatalogLine) -> Column:
        value = F.col(entry.line)
        flagged = has_wrong_sign(entry.expected_sign, entry.line)
        # Avoid count_if: each call adds a column, which would make the facts too wide for codegen.
        return F.struct(
            F.lit(entry.line).alias("line"),
            F.count(F.when(value != 0, 1)).alias("items"),
            F.sum(value).alias("total"),
            F.count(F.when(flagged, 1)).alias("flagged"),
            F.sum(F.when(flagged, value)).alias("flagged_sum"),
            smallest_values(F.when(value != 0, _place(entry.line)), TOP_ITEMS).alias(
                "leaders"
            ),
        )

    aggregated = facts.groupBy(*_REGION_MONTH_KEY).agg(
        F.array(*map(aggregate_line, catalog)).alias("tallies")
    )
    partials = aggregated.select(*_REGION_MONTH_KEY, F.inline_outer("tallies"))
    return partials.where((F.col("items") > 0) & catalog.is_shown())


def _aggregate_by_region_pruned(facts: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Compute :func:`_aggregate_by_region` in two passes, for stored facts that are cheap to scan.

    Inserting into the top-N heap is slow. The first pass computes the sums and a threshold
    (``bar``) met by at least five items, if there are that many. The second pass inserts only the
    items that meet the threshold.
    """
    if not catalog.names:
        return _aggregate_by_region(facts, catalog)
    cell_key = [*_REGION_MONTH_KEY, "position"]
    sums = materialize(_sums_and_thresholds(facts, catalog))
    top_items = smallest_values(_place("value"), TOP_ITEMS).alias("leaders")
    partials = sums.join(
        _filter_top_candidates(facts, sums, catalog).groupBy(*cell_key).agg(top_items),
        cell_key,
    )

    def to_amount(split_sum: str) -> Column:
        return F.expr(
            f"CAST({split_sum_to_amount_sql(split_sum)} * 100 AS decimal(28,2))"
        )

    def get_flagged_total(positive: Column, total: Column) -> Column:
        is_cost, is_income = (
            catalog.expecting(sign).has_line() for sign in ("cost", "income")
        )
        return F.when(is_cost, positive).when(is_income, total - positive).otherwise(0)

    line_partials = partials.withColumn(
        "line", array_literal(catalog.names)[F.col("position")]
    )
    return line_partials.where(catalog.is_shown()).select(
        *_REGION_MONTH_KEY,
        "line",
        "items",
        to_amount("cents").alias("total"),
        get_flagged_total(F.col("positives"), F.col("items")).alias("flagged"),
        get_flagged_total(to_amount("positive_cents"), to_amount("cents")).alias(
            "flagged_sum"
        ),
        "leaders",
    )


def _sums_and_thresholds(facts: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Compute each cell's counts, sums in cents and threshold (``bar``), by line ``position``.

    Homes are hashed into five buckets (``lane``). The threshold is the smallest of the buckets'
    maximum weights.
    """
    bucketed = _with_tiebreaker(facts).withColumn(
        "lane", F.pmod(F.hash("entity_id"), TOP_ITEMS)
    )
    max_weights = (
        F.expr(f"max(IF(lane = {bucket}, weight, 0))") for bucket in range(TOP_ITEMS)
    )
    return (
        _items_by_position(bucketed, catalog, "lane")
        .withColumn("cents", F.expr("bigint(value * 100)"))
        .withColumn("weight", F.expr("abs(cents) - nudge"))
        .groupBy(*_REGION_MONTH_KEY, "position")
        .agg(
            F.count("*").alias("items"),
            F.count_if(F.col("cents") > 0).alias("positives"),
            F.expr(sum_fixed_point_sql("cents")).alias("cents"),
            F.expr(sum_fixed_point_sql("greatest(cents, 0)")).alias("positive_cents"),
            F.least(*max_weights).alias("bar"),
        )
    )


def _filter_top_candidates(
    facts: DataFrame, thresholds: DataFrame, catalog: LineCatalog
) -> DataFrame:
    """Keep items that meet their cell's threshold: about a dozen, regardless of cell size."""
    threshold_exprs = (
        f"max(IF(position = {n}, bar, NULL))" for n in range(len(catalog.names))
    )
    pivoted = thresholds.groupBy(*_REGION_MONTH_KEY).agg(
        F.expr(f"array({', '.join(threshold_exprs)}) AS bars")
    )
    # Prefilter on an amount just below the threshold, so most items skip the conversion to cents.
    lower_bounds_sql = f"transform(bars, bar -> CAST(floor(bar * 0.999999) * 0.01 AS {DEAL_VALUE_TYPE}))"
    joined = LookupTable(
        pivoted.withColumn("floors", F.expr(lower_bounds_sql))
    ).join_to(_with_tiebreaker(facts), _REGION_MONTH_KEY)
    return _items_by_position(joined, catalog, "entity_id", "bars", "floors").where(
        "greatest(value, -value) >= floors[position] "
        "AND abs(bigint(value * 100)) - nudge >= bars[position]"
    )


def _items_by_position(
    facts: DataFrame, catalog: LineCatalog, *extra_cols: str
) -> DataFrame:
    values = F.posexplode(F.array(*catalog.names)).alias("position", "value")
    return facts.select(*_REGION_MONTH_KEY, "nudge", *extra_cols, values).where(
        F.col("value") != 0
    )


def _with_tiebreaker(facts: DataFrame) -> DataFrame:
    """Add a tiebreaker (``nudge``) that increases with the home id, or is zero for non-integer ids.

    An item's *weight* is its absolute value in cents minus the tiebreaker, which distinguishes the
    many homes that pay the same flat fee. The tiebreaker is bounded by a quarter of a cent, so an
    item never has a greater weight than one ranked above it.
    """
    if not isinstance(facts.schema["entity_id"].dataType, IntegralType):
        return facts.withColumn("nudge", F.lit(0.0))
    tiebreaker_sql = (
        "coalesce(signum(entity_id) * log1p(abs(double(entity_id))) / 200, 0.25)"
    )
    return facts.withColumn("nudge", F.expr(tiebreaker_sql))


def _with_totals(partials: DataFrame) -> DataFrame:
    """Return one partial aggregate per monthly cell.

    Regional aggregates are already complete, so only the totals need merging.
    """
    totals = _merge_partial_aggregates(
        expand_to_scopes(partials, TOTAL), MONTHLY_CELL_KEY
    )
    return (
        expand_to_scopes(partials)
        .where("NOT is_total")
        .select(*totals.columns)
        .union(totals)
    )


def _init_partial_aggregates(items: DataFrame, catalog: LineCatalog) -> DataFrame:
    value = F.col("value")
    flagged = is_flagged(catalog)
    return items.withColumns(
        {
            "items": F.lit(1),
            "total": value,
            "flagged": flagged.cast("int"),
            "flagged_sum": F.when(flagged, value),
            "leaders": F.array(_place("value")),
        }
    )


def _place(value_col: str) -> Column:
    """Build an item struct whose ascending sort order matches :func:`~.drill.largest_first`."""
    # Unlike abs, least compares decimals of the same scale, which avoids BigDecimal arithmetic.
    return F.expr(
        f"struct(least({value_col}, -{value_col}) AS smallness, entity_id IS NULL AS lacks_id, entity_id, "
        f"region, {value_col} AS value)"
    )


def _merge_partial_aggregates(
    partials: DataFrame, cell_key: Sequence[str]
) -> DataFrame:
    """Merge any number of partial aggregates into one per cell, using bounded memory.

    Arrays compare by their first element, and only the five partials with the highest-ranked first
    items can contribute to the overall top five.
    """
    candidates = F.flatten(smallest_values(F.col("leaders"), TOP_ITEMS))
    top_items = F.slice(F.sort_array(candidates), 1, TOP_ITEMS).alias("leaders")
    return partials.groupBy(*cell_key).agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS), top_items
    )


def _summarise(partials: DataFrame, cell_key: Sequence[str]) -> DataFrame:
    top_items_sum = sum(
        or_zero(F.get("leaders", index)["value"]) for index in range(TOP_ITEMS)
    )
    return _merge_partial_aggregates(partials, cell_key).select(
        *cell_key,
        "items",
        "total",
        or_zero(percent(top_items_sum, F.col("total"))).alias("top_five_pct"),
        "flagged",
        or_zero("flagged_sum").alias("flagged_sum"),
    )
