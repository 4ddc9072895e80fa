"""Run repeated refreshes under a retention policy, and build a log of all releases.

See :mod:`marginbook.sources.retention` for what cleanup removes and why it is safe.
"""

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.chart import VIEWS
from marginbook.functions.literals import literal_dataframe
from marginbook.jobs.refresh import (
    open_snapshot,
    refresh,
    snapshot_folder,
    write_snapshot,
)
from marginbook.jobs.series import plan_series, split_series, tracker_as_of
from marginbook.operators.changes import count_changes_by_received_month
from marginbook.operators.statement import control_totals
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.session import unless_set
from marginbook.sources import retention
from marginbook.sources.publication import Publication, publication_folder
from marginbook.sources.releases import Release
from marginbook.sources.retention import CleanupResult
from marginbook.sources.scratch import short_lived_steps
from marginbook.sources.tables import read_catalog, read_changes, read_tracker
from marginbook.sources.warehouse import Warehouse

_LOG_SCHEMA = (
    "release int, as_of string, kept boolean, snapshot_rows long, statement_cells long, "
    "fact_rows long, contribution_margin decimal(38,2)"
)
#: A default-sized partition holds a million wide rows, so the last few tasks leave most cores idle.
_SMALL_PARTITION_CONF = ("spark.sql.files.maxPartitionBytes", "32m")


def clean_up(spark: SparkSession, output: str, keep: int = 2) -> CleanupResult:
    """Retain only the latest ``keep`` publications in a refresh output folder, and their snapshots.

    Newer snapshots are also retained, because a refresh may be using one or may resume from it.
    """
    result = retention.clean_up(spark, publication_folder(output), keep)
    retained = retention.list_retained_releases(spark, publication_folder(output))
    referenced_snapshots = [
        release.notes["snapshot"] for release in retained if "snapshot" in release.notes
    ]
    return result + retention.retire_before(
        spark, snapshot_folder(output), min(referenced_snapshots, default=0)
    )


def publish_month_ends(
    spark: SparkSession,
    source: str,
    output: str,
    keep: int = 2,
    policy: Policy = DEFAULT_POLICY,
    warehouse: Warehouse | None = None,
) -> None:
    """Publish the initial tracker, then its state as of each month end in the change feed.

    Each release is complete, resolves its own regions and is followed by a cleanup. A rerun resumes
    after the last published month, which is treated as closed. Releases from the same run share
    data files for their common rows (see :mod:`marginbook.jobs.series`).
    """
    tracker = read_tracker(spark, source, warehouse)
    changes = read_changes(spark, source)
    catalog = read_catalog(spark, source)
    latest = Release.latest(spark, publication_folder(output))
    last_month = latest.notes.get("as_of") or ""
    pending = {
        month: n_changes
        for month, n_changes in count_changes_by_received_month(changes).items()
        if month > last_month
    }
    clean_up(spark, output, keep)
    for months in plan_series(
        tracker, changes, pending if latest.number else {None: 0, **pending}
    ):
        with short_lived_steps(), unless_set(spark, *_SMALL_PARTITION_CONF):
            shared, remaining_rows, edits = split_series(
                tracker, changes, months, policy
            )
            for as_of in months:
                with short_lived_steps():
                    state = tracker_as_of(remaining_rows, edits, as_of)
                    write_snapshot(state, source, output, policy, warehouse, shared)
                    refresh(spark, output, catalog, policy, as_of=as_of)
                clean_up(spark, output, keep)


def build_release_log(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per publication with its retention status, row counts and booked margin.

    Metrics for a retained release are recomputed from its files. A retired release uses the values
    recorded at publish time. A metric is null if the release did not include that output.
    """
    folder = publication_folder(output)
    retained = retention.list_retained_releases(spark, folder)
    retired_numbers = range(1, retained[0].number if retained else 1)
    retired_records = (
        _build_log_record(Release.recorded(spark, folder, number), kept=False)
        for number in retired_numbers
    )
    retained_dfs = (_recompute_log_record(release, output) for release in retained)
    return reduce(
        DataFrame.union,
        retained_dfs,
        literal_dataframe(spark, retired_records, _LOG_SCHEMA),
    )


def _build_log_record(release: Release, kept: bool) -> dict[str, Any]:
    n_sales = sum(sales.n_rows for sales in Publication(release).sales.values())
    return {
        "release": release.number,
        "as_of": release.notes.get("as_of"),
        "kept": kept,
        "snapshot_rows": release.notes.get("snapshot_rows"),
        "fact_rows": len(VIEWS) * n_sales if "facts" in release.tables else None,
        **release.notes.get("control_totals", {}),
    }


def _recompute_log_record(release: Release, output: str) -> DataFrame:
    spark, metrics = release.spark, {}
    if "snapshot" in release.notes:
        deals = open_snapshot(spark, output, release.notes["snapshot"]).read("deals")
        metrics["snapshot_rows"] = deals.agg(F.count("*"))
    if "facts" in release.tables:
        metrics["fact_rows"] = release.read("facts").agg(F.count("*"))
    if "statement" in release.tables:
        statement = release.read("statement")
        metrics |= {
            name: statement.agg(total) for name, total in control_totals().items()
        }
    record = literal_dataframe(
        spark, [_build_log_record(release, kept=True)], _LOG_SCHEMA
    )
    return record.withColumns(
        {name: metric.scalar() for name, metric in metrics.items()}
    )
