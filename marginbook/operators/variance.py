"""Variances between the synthetic (estimate-first) and accounting (booked) views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.chart import ACCOUNTING, COST_CATEGORIES, SYNTHETIC, VIEWS
from marginbook.functions.money import ratio
from marginbook.functions.months import year_of
from marginbook.operators.lines import FACT_KEY, deal_lines
from marginbook.operators.ranking import top_n_per_group
from marginbook.operators.statement import statement_cells


def cell_variances(statement: DataFrame) -> DataFrame:
    """Return the cells that differ between views, with the variance as an amount and a ratio."""
    pivot_exprs = (
        F.max(F.when(F.col("view") == view, F.col("value"))).alias(f"{view}_value")
        for view in VIEWS
    )
    return (
        statement_cells(statement)
        .groupBy("region", "is_total", "month", "line")
        .agg(*pivot_exprs)
        .withColumn("difference", F.col("synthetic_value") - F.col("accounting_value"))
        .where(F.col("difference") != 0)
        .withColumn(
            "relative_difference", ratio(F.col("difference"), F.abs("accounting_value"))
        )
    )


def largest_margin_gaps(prepared: DataFrame, limit: int = 20) -> DataFrame:
    """Return the deals with the largest margin variance between views, per region and year.

    ``driver`` is the cost category with the largest variance. Both views are computed on the same
    row because entity IDs are not unique and cannot serve as a join key.
    """
    lines = [*COST_CATEGORIES, "contribution_margin"]
    booked = deal_lines(prepared, prepared.columns, lines, [ACCOUNTING])
    booked = booked.selectExpr(
        *prepared.columns, *(f"{line} AS booked_{line}" for line in lines)
    )
    passthrough_cols = [*FACT_KEY, *(f"booked_{line}" for line in lines)]
    both_views = deal_lines(booked, passthrough_cols, lines, [SYNTHETIC])

    gaps = {line: F.col(line) - F.col(f"booked_{line}") for line in lines}
    abs_gaps = F.array(*(F.abs(gaps[line]) for line in COST_CATEGORIES))
    driver_index = F.array_position(abs_gaps, F.array_max(abs_gaps)).cast("int")
    deals = both_views.select(
        *FACT_KEY,
        year_of("month").alias("year"),
        F.col("booked_contribution_margin").alias("accounting_margin"),
        gaps["contribution_margin"].alias("gap"),
        F.element_at(F.lit(list(COST_CATEGORIES)), driver_index).alias("driver"),
    )
    tiebreakers = [
        F.asc_nulls_last("entity_id"),
        "month",
        "gap",
        "accounting_margin",
        "driver",
    ]
    ranked = top_n_per_group(
        deals, ["region", "year"], [F.abs("gap").desc(), *tiebreakers], limit
    )
    # Zero gaps rank last, so filter them after ranking to avoid computing every margin twice.
    return ranked.where(F.col("gap") != 0)
