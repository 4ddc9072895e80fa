"""Monitor the change feed for booked costs with the wrong sign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marginbook.functions.money import DEAL_VALUE_TYPE
from marginbook.jobs import episodes
from marginbook.operators.bookings import find_wrong_sign_bookings
from marginbook.sources.releases import Release
from marginbook.streaming.landing import Feed, as_row_stream
from marginbook.streaming.runner import deduplicate_stream, apply_batches, start

_ALERT_SCHEMA = (
    "change_id bigint, line string, entity_id bigint, changed_at timestamp_ntz, region string, "
    f"value {DEAL_VALUE_TYPE}"
)


def keep_alerts(changes: Feed, folder: str, every: str | None = None) -> StreamingQuery:
    """Append one alert per wrong-sign booking, deduplicating redelivered changes.

    Only alerts are kept in state, so state size grows with the alert count, not the feed size.
    """
    alerts_df = deduplicate_stream(find_wrong_sign_bookings(as_row_stream(changes)))
    writer = alerts_df.writeStream.format("parquet").option("path", f"{folder}/alerts")
    return start(alerts_df.sparkSession, writer, folder, every)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts committed by :func:`keep_alerts`."""
    return spark.read.schema(_ALERT_SCHEMA).parquet(f"{folder}/alerts")


def keep_episodes(
    changes: Feed, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of episodes: the intervals during which a deal had a wrong-sign booking.

    Late changes are applied in event-time order and may split or extend a home's earlier episodes.
    """
    return apply_batches(changes, folder, episodes.add_changes, every)


def read_episodes(release: Release) -> DataFrame:
    """Read the episodes published by :func:`keep_episodes`."""
    return episodes.get_current_episodes(release)
