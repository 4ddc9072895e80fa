"""Detect schema drift between delivered files and the tracker, which loading silently tolerates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.literals import array_literal
from marginbook.operators.joins import LookupTable
from marginbook.sources.exports import VALUE_KINDS, infer_field_kinds
from marginbook.sources.schemas import TRACKER
from marginbook.sources.scratch import materialize


def profile_field_types(raw_lines: DataFrame) -> DataFrame:
    """Count lines per file and field by value kind: absent, number, text or other.

    Covers the tracker's columns and any extra keys in the file. ``status`` is the first match
    among ``unknown`` (not a tracker column), ``absent`` (never populated), ``mixed`` (multiple
    value kinds) and ``ok``. Malformed lines are excluded.

    Lines are scanned once and pre-aggregated before the shuffle, so skewed file sizes are safe.
    """
    count_columns = [f"{kind}_lines" for kind in VALUE_KINDS]
    # Append a null sentinel entry to each line to count the total lines per file.
    entries = F.inline_outer(F.array_append("fields", F.lit(None)))
    field_counts = materialize(
        infer_field_kinds(raw_lines)
        .select("file_name", entries)
        .groupBy("file_name", "field")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}_lines")
                for kind in VALUE_KINDS
            ),
        )
    )
    file_totals = LookupTable(
        field_counts.where(F.col("field").isNull()).select("file_name", "n_lines")
    )
    expected = file_totals.table.select(
        "file_name", F.explode(array_literal(TRACKER.names)).alias("field")
    )
    observed = field_counts.where(F.col("field").isNotNull()).drop("n_lines")
    fields = observed.join(expected, ["file_name", "field"], "full").fillna(
        0, count_columns
    )

    n_kinds = sum((F.col(name) > 0).cast("int") for name in count_columns)
    status = (
        F.when(~F.col("field").isin(TRACKER.names), "unknown")
        .when(n_kinds == 0, "absent")
        .when(n_kinds > 1, "mixed")
        .otherwise("ok")
    )
    absent_lines = (F.col("n_lines") - sum(map(F.col, count_columns))).alias(
        "absent_lines"
    )
    with_totals = file_totals.join_to(fields, ["file_name"])
    return with_totals.select(
        "file_name", "field", absent_lines, *count_columns, status.alias("status")
    )
