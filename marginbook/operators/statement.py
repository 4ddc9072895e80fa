"""Build the statement by region and month, and the report pages derived from it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.catalog import LineCatalog
from marginbook.chart import ACCOUNTING, LINES, UNITS, VIEWS, get_line_columns
from marginbook.functions.literals import array_literal
from marginbook.functions.money import CELL_VALUE_TYPE, or_zero, ratio
from marginbook.functions.text import (
    fill_null_with_dash,
    format_percent,
    format_thousands,
    format_integer,
)
from marginbook.operators.lines import (
    aggregate_block_sums,
    finalize_lines,
    sum_blocks,
    unpivot_lines,
)
from marginbook.operators.periods import explode_by_preset
from marginbook.operators.regions import with_total_rows

REGION_KEY = ("view", "region", "is_total")
MONTH_KEY = (*REGION_KEY, "month")
CELL_KEY = (*MONTH_KEY, "line")

_LINES_WITHOUT_SHARE = (UNITS, "revenue_ex_fee", "fee", "revenue")


def build_statement(
    prepared: DataFrame, lines: Sequence[str] = LINES, views: Sequence[str] = VIEWS
) -> DataFrame:
    """Sum prepared deals by view, region and month, with a total of all regions per month."""
    return finalize_statement(
        sum_blocks(prepared, ["region", "month"], lines, views), lines, views
    )


def finalize_statement(
    block_sums: DataFrame,
    lines: Sequence[str] = LINES,
    views: Sequence[str] = VIEWS,
    factor: str | None = None,
) -> DataFrame:
    """Build the statement from block sums by region and month, optionally scaled by ``factor``."""
    key_cols = ["region", "is_total", "month"]
    return finalize_lines(
        aggregate_block_sums(with_total_rows(block_sums), key_cols, factor=factor),
        key_cols,
        lines,
        views,
    )


def statement_cells(statement: DataFrame) -> DataFrame:
    """Unpivot the statement to one row (a *cell*) per view, region, month and line."""
    return unpivot_lines(statement, MONTH_KEY)


def nest_statement(statement: DataFrame) -> DataFrame:
    """Return one row per view and region, with a ``months`` map from month to line values."""
    entry = F.expr(
        f"struct(month, struct({', '.join(get_line_columns(statement.columns))}) AS lines)"
    )
    months = F.map_from_entries(F.sort_array(F.collect_list(entry)))
    return statement.groupBy(*REGION_KEY).agg(months.alias("months"))


def unnest_statement(nested: DataFrame) -> DataFrame:
    """Flatten a nested statement, reversing :func:`nest_statement`."""
    exploded = nested.selectExpr(*REGION_KEY, "explode(months) AS (month, lines)")
    return exploded.select(*MONTH_KEY, "lines.*")


def control_totals() -> dict[str, Column]:
    """Return aggregates for reconciling a nested statement: cell count and total booked margin."""
    margin_sql = (
        "aggregate(map_values(months), CAST(0 AS decimal(28,2)), "
        "(so_far, lines) -> CAST(so_far + lines.contribution_margin AS decimal(28,2)))"
    )
    booked_margin = F.expr(
        f"IF(is_total AND view = '{ACCOUNTING}', {margin_sql}, NULL)"
    )
    return {
        "statement_cells": or_zero(F.sum(F.size("months"))) * len(LINES),
        "contribution_margin": or_zero(F.sum(booked_margin)),
    }


def sum_months(statement: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the monthly values for each view and region, with the month count in ``n_months``.

    Cells are already rounded, so each total matches the sum of the reported monthly values.
    """
    sum_exprs = (
        F.expr(
            f"CAST(sum({line}) AS {'bigint' if line == UNITS else CELL_VALUE_TYPE}) AS {line}"
        )
        for line in get_line_columns(statement.columns)
    )
    n_months = F.count("*").cast("int").alias("n_months")
    return statement.groupBy(*group_cols, *REGION_KEY).agg(n_months, *sum_exprs)


def sum_periods(
    statement: DataFrame, periods: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Apply :func:`sum_months` to each named period, identified by the ``preset`` column."""
    return sum_months(explode_by_preset(statement, periods), ["preset"])


def expand_to_views(
    region_entries: DataFrame, views: Sequence[str] = VIEWS
) -> DataFrame:
    """Repeat each region entry per ``view``, so reports can include regions with no sales."""
    return region_entries.withColumn("view", F.explode(F.lit(list(views))))


def page(
    statement: DataFrame,
    region_entries: DataFrame,
    catalog: LineCatalog,
    months: Sequence[str],
) -> DataFrame:
    """Build a report page with one row per view, region entry, month and visible line.

    Values are null for months in which a region had no sales. Each row has its ``value``, the
    month's ``revenue``, its ``revenue_share`` and a ``drillable`` flag.
    """
    spine = expand_to_views(region_entries).withColumn(
        "month", F.explode(array_literal(months))
    )
    joined = spine.join(
        statement.where(F.col("month").isin(list(months))), list(MONTH_KEY), "left"
    )
    return (
        unpivot_lines(joined, [*MONTH_KEY, "revenue"], catalog.names)
        .where(catalog.is_shown())
        .select(
            *CELL_KEY,
            catalog.attribute("line_no"),
            catalog.attribute("line_label"),
            "value",
            "revenue",
            revenue_share().alias("revenue_share"),
            is_drillable(catalog).alias("drillable"),
        )
    )


def is_drillable(catalog: LineCatalog) -> Column:
    """Return whether a cell has a non-zero ``value`` and its line supports drill-down to deals."""
    return (or_zero("value") != 0) & catalog.drillable().has_line()


def revenue_share(value_col: str = "value") -> Column:
    """Divide ``value_col`` by ``revenue``, returning null for the unit count and revenue lines."""
    has_share = ~F.col("line").isin(*_LINES_WITHOUT_SHARE)
    return F.when(has_share, ratio(F.col(value_col), F.col("revenue")))


def format_line_value(value: Column) -> Column:
    """Format a line value: units as an integer, amounts in thousands and null as a dash."""
    text = F.when(F.col("line") == UNITS, format_integer(value)).otherwise(
        format_thousands(value)
    )
    return fill_null_with_dash(text)


def format_page(cells: DataFrame) -> DataFrame:
    """Add ``value_text`` and ``share_text`` to a :func:`page`."""
    share_text = format_percent(F.col("value"), F.col("revenue"))
    return cells.withColumns(
        {
            "value_text": format_line_value(F.col("value")),
            "share_text": F.when(F.col("revenue_share").isNull(), "").otherwise(
                share_text
            ),
        }
    )


def pivot_by_month(
    statement: DataFrame,
    region_entries: DataFrame,
    catalog: LineCatalog,
    month_by_col: Mapping[str, str],
) -> DataFrame:
    """Pivot to line rows and month columns. ``month_by_col`` maps each column name to its month."""
    filtered = statement.where(F.col("month").isin(list(month_by_col.values())))
    joined = expand_to_views(region_entries).join(filtered, list(REGION_KEY), "left")
    pivot_exprs = (
        F.max(F.when(F.col("month") == month, F.col("value"))).alias(name)
        for name, month in month_by_col.items()
    )
    return (
        unpivot_lines(joined, MONTH_KEY, catalog.names)
        .where(catalog.is_shown())
        .groupBy(*REGION_KEY, "line")
        .agg(catalog.attribute("line_no"), *pivot_exprs)
    )


def pending_amounts(statement: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Sum each pending line per view and region, and count the months with a non-zero amount."""
    return (
        unpivot_lines(statement, REGION_KEY, catalog.pending().names)
        .where(catalog.is_shown())
        .groupBy(*REGION_KEY, "line")
        .agg(
            catalog.attribute("line_label"),
            F.sum("value").alias("amount"),
            F.count_if(F.col("value") != 0).cast("int").alias("months_affected"),
        )
    )
