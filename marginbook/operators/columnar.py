"""Columnar fact chunks for drill-down clients: parallel arrays and a line-by-deal matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.chart import LINES, validate_choices
from marginbook.operators.lines import FACT_KEY

CHUNK_ROWS = 2000
CHUNK_COLUMN = "_chunk"


def assign_chunk_ids(
    df: DataFrame, sort_cols: Sequence[str], chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add a :data:`CHUNK_COLUMN` id, with at most ``chunk_rows`` rows per chunk.

    Rows are numbered within each partition in ``sort_cols`` order, so no shuffle is needed.
    """
    chunk_id = F.expr(f"monotonically_increasing_id() DIV {chunk_rows}")
    return df.sortWithinPartitions(*sort_cols).withColumn(CHUNK_COLUMN, chunk_id)


def pack_facts(
    facts: DataFrame, chunk_rows: int = CHUNK_ROWS, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Pack facts by view and month into chunks of at most ``chunk_rows`` deals.

    A chunk has ``lines`` (all lines, in statement order), the parallel arrays ``entity_ids``,
    ``regions`` and ``months``, and ``values`` with one such array per line. Lines missing from the
    facts are filled with zeros.

    Existing chunk ids from :func:`assign_chunk_ids` are preserved. If those facts are already
    partitioned by ``partition_cols``, they are packed without a shuffle.
    """
    if CHUNK_COLUMN not in facts.columns:
        # Never shuffle on chunk ids: they are non-deterministic and can change on task retry.
        facts = facts.withColumn("_origin", F.spark_partition_id()).repartition(
            "_origin", "month"
        )
        facts, partition_cols = assign_chunk_ids(
            facts, ["view", "month"], chunk_rows
        ), ["_origin"]
    group_cols = ["view", "month", CHUNK_COLUMN, *partition_cols]
    value_exprs = (
        f"double({line if line in facts.columns else 0}) AS {line}" for line in LINES
    )
    deal_sql = (
        f"struct(string(entity_id) AS entity_id, region, {', '.join(value_exprs)})"
    )
    # Use explode to keep the casts in codegen. Inside the aggregate they would be interpreted.
    deals = facts.selectExpr(*group_cols, f"explode(array({deal_sql})) AS deal")
    chunks = deals.groupBy(*group_cols).agg(F.collect_list("deal").alias("deals"))
    return chunks.select(
        "view",
        "month",
        F.lit(list(LINES)).alias("lines"),
        F.col("deals.entity_id").alias("entity_ids"),
        F.col("deals.region").alias("regions"),
        F.array_repeat("month", F.size("deals")).alias("months"),
        F.array(*(f"deals.{line}" for line in LINES)).alias("values"),
    )


def unpack_facts(chunks: DataFrame, lines: Sequence[str] = LINES) -> DataFrame:
    """Explode chunks into one row per fact, with string ids and the selected lines as doubles."""
    validate_choices("line", lines, LINES)
    arrays = chunks.selectExpr(
        "view",
        "entity_ids AS entity_id",
        "regions AS region",
        "months AS month",
        *(
            f"element_at(values, int(array_position(lines, '{line}'))) AS {line}"
            for line in lines
        ),
    )
    return arrays.select("view", F.inline(F.arrays_zip(*FACT_KEY, *lines)))
