"""Helpers for embedding short lists and small tables as literals in a query plan."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def array_literal(values: Iterable[object], element_type: str = "string") -> Column:
    """Build an array literal, sending all values in one JVM call.

    ``lit`` would make several calls per value.
    """
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an integer ``IN`` predicate, faster than ``isin`` for thousands of values.

    The predicate is pushed down to the file scan.
    """
    in_list = ", ".join(f"{value:d}L" for value in values)
    return F.expr(f"{column} IN ({in_list})") if in_list else F.lit(False)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a DataFrame from literals. Unlike ``createDataFrame``, it needs no Python workers."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(array_literal(rows, f"struct<{schema}>"))
    )
