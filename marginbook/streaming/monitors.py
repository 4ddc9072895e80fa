"""Monitor incoming data: daily change feed activity and line-level export file quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.jobs.ingest import add_lines
from marginbook.operators.changes import is_delete
from marginbook.sources.releases import publish_table
from marginbook.streaming.landing import Feed, as_row_stream
from marginbook.streaming.runner import deduplicate_stream, apply_batches, start


def keep_activity(
    changes: Feed, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily ``activity`` counts: changes, deletes, homes, and late and backdated changes.

    Streaming does not support distinct counts, so each change is exploded into two rows, keyed by
    change ID and by entity ID. The rows are then deduplicated per day and counted.
    """
    day = F.to_date("changed_at")
    flags = {
        "is_delete": is_delete(),
        "is_late": F.expr("received_at > changed_at + INTERVAL 1 HOUR"),
        "touches_past_month": ~is_delete()
        & (F.col("invoice_date") < F.trunc(day, "month")),
    }
    is_change = F.col("is_change")
    exploded_df = as_row_stream(changes).withColumn(
        "is_change", F.explode(F.lit([True, False]))
    )
    keyed_df = exploded_df.select(
        day.alias("day"),
        is_change,
        F.when(is_change, F.col("change_id")).otherwise(F.col("entity_id")).alias("id"),
        *((is_change & flag).alias(name) for name, flag in flags.items()),
    )
    counts_df = (
        deduplicate_stream(keyed_df)
        .groupBy("day")
        .agg(
            F.count_if(is_change).alias("changes"),
            F.count_if("is_delete").alias("deletes"),
            F.count_if(~is_change).alias("entities"),
            F.count_if("is_late").alias("late_changes"),
            F.count_if("touches_past_month").alias("past_month_changes"),
        )
    )

    # The table has one row per calendar day, so a full overwrite is cheap and idempotent.
    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        publish_table(batch_df, folder, "activity")

    writer = counts_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return start(counts_df.sparkSession, writer, folder, every)


def keep_exports(lines: Feed, folder: str, every: str | None = None) -> StreamingQuery:
    """Load export lines as they arrive into the tables of :mod:`marginbook.jobs.ingest`."""
    return apply_batches(lines, folder, add_lines, every)
