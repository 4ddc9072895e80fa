"""Tests that each streaming job matches its reference SQL after out-of-order input and a crash."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marginbook.errors import MissingColumnsError
from marginbook.functions.money import cast_amounts_to_double
from marginbook.jobs.ingest import read_ingested_lines
from marginbook.ledger import Ledger
from marginbook.operators.statement import statement_cells
from marginbook.plans.statement_sql import REFRESH_STATEMENT
from marginbook.sources.releases import Release
from marginbook.sources.schemas import CHANGES, EXPORT_LINES, TRACKER
from marginbook.streaming import alerts, monitors, results_sql, statement
from marginbook.streaming.landing import LandingZone, read_landing_stream
from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql

SCHEMAS = {
    "deal_tracker": TRACKER,
    "tracker_changes": CHANGES,
    "tracker_export": EXPORT_LINES,
}


@pytest.fixture
def replay(spark, awkward, folder):
    """Return a function that writes a table as two landing files, running the job after each.

    With ``crash``, the first run fails after publishing but before Spark commits the batch to the
    checkpoint, which is when a retry could double-count the batch.
    """
    original_publish = Release.publish

    def publish_and_crash(release):
        original_publish(release)
        raise RuntimeError("made-up crash")

    def replay_table(table_name, job, crash=True):
        source_table = pq.read_table(Path(awkward, f"{table_name}.parquet"))
        landing_dir = Path(folder, "landing")
        shuffled_indices = random.Random(2).sample(
            range(len(source_table)), len(source_table)
        )
        landing_dir.mkdir()

        def ingest_batch(batch_index):
            pq.write_table(
                source_table.take(shuffled_indices[batch_index::2]),
                landing_dir / f"{batch_index}.parquet",
            )
            job(
                LandingZone(spark, str(landing_dir), SCHEMAS[table_name]), folder
            ).awaitTermination()

        if crash:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(Release, "publish", publish_and_crash)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    ingest_batch(0)
        else:
            ingest_batch(0)
        ingest_batch(1)
        return Release.latest(spark, folder)

    return replay_table


def test_statement_stream_matches_sql(replay, awkward):
    statement_df = replay("deal_tracker", statement.keep_statement).read("statement")
    assert_matches_sql(
        cast_amounts_to_double(statement_cells(statement_df)),
        REFRESH_STATEMENT,
        awkward,
    )


def test_current_margin_stream_matches_sql(replay, awkward):
    totals_df = statement.current_margin(
        replay("tracker_changes", statement.keep_current_margin)
    )
    assert_matches_sql(
        cast_amounts_to_double(totals_df), results_sql.CURRENT_MARGIN, awkward
    )


def test_alerts_stream_matches_sql(replay, spark, awkward, folder):
    original_conf = spark.conf.getAll
    replay("tracker_changes", alerts.keep_alerts, crash=False)
    assert spark.conf.getAll == original_conf
    assert "RocksDB" in Path(folder, "checkpoint/offsets/0").read_text("utf-8")
    # Delete the last commit file to simulate a crash between writing and committing the batch.
    for commit_file in Path(folder, "checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    stream_df = read_landing_stream(spark, f"{folder}/landing", CHANGES)
    alerts.keep_alerts(stream_df, folder).awaitTermination()
    alerts_df = alerts.read_alerts(spark, folder)
    assert_matches_sql(
        cast_amounts_to_double(alerts_df), results_sql.SIGN_ALERTS, awkward
    )


@pytest.mark.usefixtures("as_if_large")
def test_episodes_stream_matches_sql(replay, awkward):
    episodes_df = alerts.read_episodes(replay("tracker_changes", alerts.keep_episodes))
    assert_matches_sql(episodes_df, results_sql.ANOMALY_EPISODES, awkward)


def test_activity_stream_matches_sql(replay, awkward):
    activity_df = replay("tracker_changes", monitors.keep_activity).read("activity")
    assert_matches_sql(activity_df, results_sql.CHANGE_ACTIVITY, awkward)


def test_exports_stream_matches_sql(replay, awkward):
    release = replay("tracker_export", monitors.keep_exports)
    assert_matches_sql(
        cast_amounts_to_double(release.read("files")),
        results_sql.EXPORT_QUALITY,
        awkward,
    )
    record_ids_df = read_ingested_lines(release).select("record_id")
    assert_matches_sql(record_ids_df, "SELECT record_id FROM tracker_export", awkward)


def test_stream_reports_required_columns_missing_from_all_files(spark, small, folder):
    assert read_landing_stream(spark, folder, CHANGES).isStreaming
    changes_table = pq.read_table(Path(small, "tracker_changes.parquet"))
    missing_columns = [
        "op",
        "alarms_est",
        "holding_admin_acc",
        "holding_cleaning_est",
        "listed_date",
    ]
    pq.write_table(
        changes_table.drop_columns(missing_columns), Path(folder, "a.parquet")
    )
    with pytest.raises(
        MissingColumnsError, match="columns alarms_est, holding_admin_acc, op$"
    ):
        read_landing_stream(spark, folder, CHANGES)
    pq.write_table(changes_table, Path(folder, "b.parquet"))
    assert read_landing_stream(spark, folder, CHANGES).isStreaming


def test_stream_with_schema_evolution_matches_batch_statement(spark, small, folder):
    tracker_table = pq.read_table(Path(small, "deal_tracker.parquet"))
    landing_dir = Path(folder, "deal_tracker.parquet")
    landing_dir.mkdir()
    pq.write_table(
        tracker_table[:100].drop_columns(["holding_admin_est"]),
        landing_dir / "a.parquet",
    )
    pq.write_table(tracker_table[100:200], landing_dir / "b.parquet")
    statement.keep_statement(
        read_landing_stream(spark, str(landing_dir), TRACKER), folder
    ).awaitTermination()
    expected_df = Ledger.open(spark, folder).statement(["holding_admin"])
    actual_df = Release.latest(spark, folder).read("statement")
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df, *expected_df.columns
    )
