"""Shared streaming helpers for triggers, state stores and exactly-once micro-batch processing."""

from collections.abc import Callable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marginbook.session import unless_set
from marginbook.sources.releases import Release
from marginbook.sources.scratch import short_lived_steps
from marginbook.streaming.landing import Feed, LandingZone

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in ``folder``.

    State is never evicted and would outgrow the heap, so RocksDB is used unless the session already
    configures a state store. The query copies the session config when it starts.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    with unless_set(spark, _STATE_STORE, _ROCKSDB):
        return writer.start()


def apply_batches(
    feed: Feed,
    folder: str,
    merge_batch: Callable[[Release, DataFrame], Release],
    every: str | None,
) -> StreamingQuery:
    """Merge each micro-batch of a feed into the tables in ``folder`` exactly once.

    The batch ID is committed atomically with the tables, so a batch that Spark replays after a
    restart is detected and skipped.
    """
    stream = feed.files() if isinstance(feed, LandingZone) else feed
    release = Release.latest(stream.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal release
        if batch_id > release.notes.get("batch_id", -1):
            draft = replace(release, spark=batch_df.sparkSession)
            df = feed.load(batch_df) if isinstance(feed, LandingZone) else batch_df
            with short_lived_steps():
                release = merge_batch(draft, df).with_notes(batch_id=batch_id).publish()

    return start(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        folder,
        every,
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, no matter how late they arrive.

    Streaming deduplication has no map-side combine and would shuffle all copies of a row to one
    task, so each task first deduplicates within each of its Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()
