"""Analyst-defined custom lines: signed sums of statement lines and other custom lines."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.chart import LINES, UNITS, get_line_columns
from marginbook.functions.literals import literal_dataframe
from marginbook.operators.joins import LookupTable
from marginbook.operators.statement import MONTH_KEY, statement_cells
from marginbook.sources.scratch import materialize

_FORMULA_SCHEMA = "custom_line string, line string, factor decimal(38), depth int"


def resolve_formulas(terms: DataFrame) -> DataFrame:
    """Iteratively flatten definitions given as ``custom_line``, ``term_line`` and ``factor``.

    Returns each ``custom_line`` with the ``factor`` of every statement ``line`` it references and
    the ``depth`` of its definition. A custom line that depends on a cycle or an undefined name gets
    a single row with null ``factor`` and ``depth``. Statement lines take precedence over custom
    lines of the same name.
    """
    resolved = literal_dataframe(terms.sparkSession, [], _FORMULA_SCHEMA)
    for depth in count(1):
        level = _resolve_next_level(terms, resolved).withColumn("depth", F.lit(depth))
        resolved = materialize(resolved.unionByName(level))
        if resolved.where(F.col("depth") == depth).isEmpty():
            break
    unresolved = (
        terms.join(resolved, "custom_line", "anti").select("custom_line").distinct()
    )
    return resolved.unionByName(
        unresolved.withColumn("line", F.lit(UNITS)), allowMissingColumns=True
    )


def get_required_lines(formulas: DataFrame) -> list[str]:
    """Return the statement lines required by :func:`apply_formulas`."""
    return get_line_columns(
        [UNITS, *(row.line for row in formulas.select("line").distinct().collect())]
    )


def apply_formulas(statement: DataFrame, formulas: DataFrame) -> DataFrame:
    """Compute each custom line's ``value`` per view, region and month; null if not ``resolved``."""
    return (
        LookupTable(formulas)
        .join_to(statement_cells(statement), ["line"])
        .groupBy(
            *MONTH_KEY,
            "custom_line",
            F.col("depth").isNotNull().alias("resolved"),
            "depth"
        )
        .agg(F.sum(F.col("value") * F.col("factor")).alias("value"))
    )


def _resolve_next_level(terms: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return formulas for the pending custom lines whose dependencies are all resolved."""
    is_statement_line = F.col("term_line").isin(*LINES)
    resolved_terms = resolved.selectExpr(
        "custom_line AS term_line", "line", "factor AS times"
    )
    pending = terms.join(resolved, "custom_line", "anti")
    blocked = pending.where(~is_statement_line).join(
        resolved_terms, "term_line", "anti"
    )
    ready = pending.join(blocked, "custom_line", "anti")

    direct = ready.where(is_statement_line).selectExpr(
        "custom_line", "term_line AS line", "factor"
    )
    nested = ready.where(~is_statement_line).join(resolved_terms, "term_line")
    flattened = direct.union(nested.selectExpr("custom_line", "line", "factor * times"))
    return flattened.groupBy("custom_line", "line").agg(F.sum("factor").alias("factor"))
