"""Reconciliation checks between published figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.catalog import LineCatalog
from marginbook.chart import UNITS, VIEWS, get_line_columns
from marginbook.functions.money import or_zero
from marginbook.operators.lines import unpivot_lines
from marginbook.operators.regions import with_total_rows
from marginbook.operators.statement import CELL_KEY, MONTH_KEY, statement_cells


def check_hierarchy(statement: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Compare each subtotal cell with the sum of the detail lines under it in its view.

    The catalog hierarchy and the chart formulas are defined separately. When they are consistent,
    any ``difference`` is due to rounding.
    """
    hierarchy_rows = [
        (view, line, ancestor, is_detail)
        for view in VIEWS
        for ancestor, details in catalog.details_by_ancestor(view).items()
        for line, is_detail in [
            (ancestor, False),
            *((detail, True) for detail in details),
        ]
    ]
    # Small enough to broadcast: at most one row per view and pair of catalog lines.
    hierarchy = statement.sparkSession.createDataFrame(
        hierarchy_rows, "view string, line string, ancestor string, is_detail boolean"
    )
    return (
        statement_cells(statement)
        .join(F.broadcast(hierarchy), ["view", "line"])
        .groupBy(*MONTH_KEY, F.col("ancestor").alias("line"))
        .agg(
            F.count_if("is_detail").cast("int").alias("detail_lines"),
            F.sum(F.when(F.col("is_detail"), F.col("value"))).alias("detail_sum"),
            F.max(F.when(~F.col("is_detail"), F.col("value"))).alias("value"),
        )
        .withColumn("difference", F.col("value") - F.col("detail_sum"))
    )


def reconcile_facts(statement: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the statement cells that differ from the sum of their fact rows.

    The statement is rounded after aggregation and the facts before, so up to half a cent per fact
    row is expected. A larger difference, or a cell missing from either side, is an error.
    """
    aggs = [
        F.expr(f"sum({line}) AS {line}") for line in get_line_columns(facts.columns)
    ]
    by_region = facts.groupBy("view", "region", "month").agg(*aggs)
    totals = (
        with_total_rows(by_region)
        .groupBy(*MONTH_KEY)
        .agg(F.sum(UNITS).alias("fact_rows"), *aggs)
    )
    fact_cells = unpivot_lines(totals, [*MONTH_KEY, "fact_rows"], value="facts_sum")
    return diff_cells(statement_cells(statement), "value", fact_cells, "facts_sum")


def find_restatements(old_statement: DataFrame, new_statement: DataFrame) -> DataFrame:
    """Return the cells added, removed or changed between two statements."""
    old_cells = unpivot_lines(old_statement, MONTH_KEY, value="old_value")
    new_cells = unpivot_lines(new_statement, MONTH_KEY, value="new_value")
    status = (
        F.when(F.col("old_value").isNull(), "added")
        .when(F.col("new_value").isNull(), "removed")
        .otherwise("changed")
    )
    return diff_cells(new_cells, "new_value", old_cells, "old_value").withColumn(
        "status", status
    )


def diff_cells(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return the cells that differ or are missing from one side, with their ``difference``."""
    return (
        left.join(right, list(CELL_KEY), "full")
        .where(~F.col(left_col).eqNullSafe(F.col(right_col)))
        .withColumn("difference", or_zero(left_col) - or_zero(right_col))
    )
