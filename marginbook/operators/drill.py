"""Drill down from a statement figure to its underlying deals.

A *cell* is one line of one view, for one region or all regions (``cell_region``, ``is_total``),
in a month or over a period. Its *items* are the facts with a non-zero value on that line. Over a
period, each home's rows are netted into one item, and rows with a null id form a single item.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.catalog import LineCatalog
from marginbook.chart import validate_choices, get_line_columns
from marginbook.concurrency import run_concurrently
from marginbook.functions.money import CELL_VALUE_TYPE, or_zero, percent
from marginbook.functions.text import (
    fill_null_with_dash,
    format_signed_percent,
    format_integer,
)
from marginbook.operators.joins import LookupTable
from marginbook.operators.lines import FACT_KEY, unpivot_lines
from marginbook.operators.periods import explode_by_preset
from marginbook.operators.ranking import with_row_numbers
from marginbook.operators.regions import with_total_rows
from marginbook.policy import TOTAL
from marginbook.sources.scratch import materialize

SCOPE_KEY = ("cell_region", "is_total")
#: Maps each expected sign to the sign that violates it. Net lines and counts have no entry.
WRONG_SIGNS = {"cost": 1, "income": -1}
ITEM_TEXT_COLUMNS = (
    "value_text",
    "revenue_text",
    "revenue_share_text",
    "line_share_text",
)


def largest_first() -> list[Column]:
    """Return the item sort order: descending absolute value, with deterministic tie-breakers."""
    return [
        F.abs("value").desc(),
        F.asc_nulls_last("entity_id"),
        F.asc("region"),
        F.asc("value"),
    ]


def has_wrong_sign(expected_sign: str, value_column: str = "value") -> Column:
    """Check whether ``value_column`` holds a positive cost or a negative income."""
    if expected_sign not in WRONG_SIGNS:
        return F.lit(False)
    return (
        F.col(value_column) > 0
        if WRONG_SIGNS[expected_sign] > 0
        else F.col(value_column) < 0
    )


def is_flagged(catalog: LineCatalog) -> Column:
    """Apply :func:`has_wrong_sign` using the catalog's expected sign for each row's line."""
    is_positive_cost, is_negative_income = (
        has_wrong_sign(sign) & catalog.expecting(sign).has_line()
        for sign in ("cost", "income")
    )
    return is_positive_cost | is_negative_income


def line_items(
    facts: DataFrame, catalog: LineCatalog, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per fact and non-zero catalog line shown in the fact's view."""
    items = unpivot_lines(facts, ["view", *FACT_KEY, *keep], catalog.names)
    return items.where((F.col("value") != 0) & catalog.is_shown())


def expand_to_scopes(df: DataFrame, region: str | None = None) -> DataFrame:
    """Expand each row into its region and total scopes, optionally filtering to ``region``."""
    scoped = with_total_rows(df, into="cell_region")
    if region is None:
        return scoped
    if region == TOTAL:
        return scoped.where("is_total")
    return scoped.where(~F.col("is_total") & (F.col("region") == region))


def drill_months(
    facts: DataFrame, line: str, expected_sign: str, region: str | None = None
) -> DataFrame:
    """Rank the deals in each monthly cell of a line, without aggregating by home."""
    items = expand_to_scopes(_select_line_items(facts, line), region)
    return _rank_items(
        items, ["view", *SCOPE_KEY, "month"], has_wrong_sign(expected_sign)
    )


def drill_homes(
    facts: DataFrame, line: str, expected_sign: str, region: str | None = None
) -> DataFrame:
    """Rank the homes contributing to a line across all months in ``facts``.

    ``months`` lists each ``month`` in which the home has rows, ascending, with its row count
    (``n_rows``). The array is bounded by the number of months, even for a heavily skewed id.
    """
    cell_key = ["view", *SCOPE_KEY]
    homes = _aggregate_homes_with_months(
        expand_to_scopes(_select_line_items(facts, line), region), cell_key
    )
    return _rank_items(homes, cell_key, has_wrong_sign(expected_sign))


def drill_lines(
    facts: DataFrame, catalog: LineCatalog, periods: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rank the items of all catalog lines for every month and named ``period``."""
    cell_key = ["view", "line", "period", *SCOPE_KEY]
    items = expand_to_scopes(line_items(facts, catalog, keep=["revenue"]))
    period_items = explode_by_preset(items, periods).withColumnRenamed(
        "preset", "period"
    )
    homes = net_by_home(period_items, cell_key, F.sum("revenue").alias("revenue"))
    deals = items.withColumnRenamed("month", "period")
    # Rank separately: a union first would widen all deals to the slower decimals of the home sums.
    rank_tasks = (
        partial(_rank_items, df, cell_key, is_flagged(catalog)) for df in (deals, homes)
    )
    return DataFrame.unionByName(*run_concurrently(facts.sparkSession, *rank_tasks))


def format_months_compact() -> Column:
    """A home's ``months`` as text that names each once, like ``2024-02, 2024-03 ×2``."""

    def format_month(entry: Column) -> Column:
        return F.concat_ws(" ×", entry.month, F.when(entry.n_rows > 1, entry.n_rows))

    return F.array_join(F.transform("months", format_month), ", ")


def format_months_full() -> Column:
    """The same with a month for every row, ``2024-02,2024-03,2024-03``, so without any bound."""

    def format_month(entry: Column) -> Column:
        return F.repeat(F.concat(entry.month, F.lit(",")), entry.n_rows.cast("int"))

    return F.rtrim(F.array_join(F.transform("months", format_month), ""), F.lit(","))


def format_items(items: DataFrame) -> DataFrame:
    """Add :data:`ITEM_TEXT_COLUMNS` to ranked items: integer amounts and one-decimal shares."""
    value, revenue = F.col("value"), F.col("revenue")
    line_share = format_signed_percent(value, F.col("line_total"))
    text_exprs = (
        format_integer(value),
        fill_null_with_dash(format_integer(F.nullif(revenue, F.lit(0)))),
        fill_null_with_dash(format_signed_percent(value, revenue, plus="+")),
        F.coalesce(line_share, F.lit("0.0%")),
    )
    for name, expr in zip(ITEM_TEXT_COLUMNS, text_exprs, strict=True):
        # Each single-row explode starts a new codegen method; one method would be too large to JIT.
        items = items.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
    return items


def net_by_home(items: DataFrame, cell: Sequence[str], *measures: Column) -> DataFrame:
    """Aggregate each home's items within a cell, using the region of its earliest month.

    Homes that net to zero are dropped.
    """
    return (
        items.groupBy(*cell, "entity_id")
        .agg(
            F.min(F.struct("month", "region"))["region"].alias("region"),
            F.sum("value").cast(CELL_VALUE_TYPE).alias("value"),
            *measures,
        )
        .where(F.col("value") != 0)
    )


def split_single_and_repeated_homes(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split facts into single-row homes and rows with a repeated or null id.

    A single-row home yields the same item in every cell that includes it. Only the remaining rows,
    usually a few percent, need to be re-aggregated for each region and period.
    """
    materialized = materialize(facts)
    rows_per_home = materialized.groupBy("view", "entity_id").count()
    repeated_ids = (
        rows_per_home.where(F.col("count") > 1).select("entity_id").distinct()
    )
    repeated_lookup = LookupTable(repeated_ids.withColumn("repeated", F.lit(True)))
    flagged = repeated_lookup.join_to(materialized, ["entity_id"], "left")
    if not repeated_lookup.is_small:
        flagged = materialize(flagged)
    is_single = F.col("repeated").isNull() & F.col("entity_id").isNotNull()
    return flagged.where(is_single).drop("repeated"), flagged.where(~is_single).drop(
        "repeated"
    )


def _select_line_items(facts: DataFrame, line: str) -> DataFrame:
    validate_choices("line", [line], get_line_columns(facts.columns))
    value = F.col(line).alias("value")
    return facts.where(F.col(line) != 0).select("view", *FACT_KEY, value, "revenue")


def _aggregate_homes_with_months(items: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Net items by home, pre-aggregating by month to avoid collecting all rows of a skewed id."""
    monthly = items.groupBy(*cell, "entity_id", "month").agg(
        F.min("region").alias("region"),
        F.sum("value").alias("value"),
        F.sum("revenue").alias("revenue"),
        F.count("*").alias("n_rows"),
    )
    months = F.sort_array(F.collect_list(F.struct("month", "n_rows"))).alias("months")
    return net_by_home(monthly, cell, months, F.sum("revenue").alias("revenue"))


def _rank_items(items: DataFrame, cell: Sequence[str], is_wrong: Column) -> DataFrame:
    value = F.col("value")
    # Two primitive sort keys resolve most comparisons without changing the order within a cell.
    keyed = items.withColumns(
        {"_cell": F.xxhash64(*cell), "_size": F.abs(value.cast("double"))}
    )
    sort_order = [F.desc("_size"), *largest_first(), "revenue"]
    return with_row_numbers(
        keyed, ["_cell", *cell], sort_order, line_total=value
    ).select(
        *items.columns,
        "rank",
        "line_total",
        or_zero(percent(value, F.col("line_total"))).alias("pct_of_line"),
        percent(value, F.col("revenue")).alias("pct_of_own_revenue"),
        is_wrong.alias("wrong_sign"),
    )
