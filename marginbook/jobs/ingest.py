"""Ingest delivered JSON Lines files.

Three tables are updated together: ``deals`` (accepted lines in the tracker schema), ``quarantine``
(rejected lines with their raw text and reason) and ``files`` (data quality counts by file name).
Complete files are also recorded in ``origins`` by path and size.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import or_zero
from marginbook.operators.joins import LookupTable
from marginbook.sources.exports import OK, parse_export_lines, summarize_files
from marginbook.sources.releases import Release
from marginbook.sources.scratch import materialize, short_lived_steps

log = logging.getLogger(__name__)

_MAX_CHANGED_FILES_LOGGED = 20


def ingest_files(lines: DataFrame, folder: str) -> Release:
    """Ingest the lines of complete files, skipping files that were already ingested.

    Files are identified by ``file_path``, or by name if that column is absent. An already ingested
    file whose size has changed is logged as a warning and is not reloaded.
    """
    release = Release.latest(lines.sparkSession, folder)
    if "file_path" not in lines.columns:
        lines = lines.withColumn("file_path", F.col("file_name"))
    file_size = F.sum(or_zero(F.octet_length("payload")) + 1).alias("n_bytes")
    with short_lived_steps():
        incoming_files = materialize(lines.groupBy("file_path").agg(file_size))
        if "origins" in release.tables:
            ingested_files = release.read("origins")
            _warn_on_changed_files(incoming_files, ingested_files)
            incoming_files = incoming_files.join(ingested_files, "file_path", "anti")
            if incoming_files.isEmpty():
                return release
            lines = LookupTable(incoming_files).join_to(lines, ["file_path"], "semi")
        draft = release.compacted("origins").with_more_rows("origins", incoming_files)
        return add_lines(draft, lines).publish()


def add_lines(draft: Release, lines: DataFrame) -> Release:
    """Parse lines once, appending valid ones to ``deals`` and the rest to ``quarantine``."""
    parsed = materialize(parse_export_lines(lines))
    accepted = parsed.where(F.col("status") == OK).drop("status", "payload")
    rejected = parsed.where(F.col("status") != OK).select(
        "record_id", "file_name", "payload", F.col("status").alias("reason")
    )
    file_stats = summarize_files(parsed)
    if "files" in draft.tables:
        sum_exprs = (
            F.sum(name).cast(dtype).alias(name) for name, dtype in file_stats.dtypes[1:]
        )
        file_stats = (
            file_stats.unionByName(draft.read("files"))
            .groupBy("file_name")
            .agg(*sum_exprs)
        )
    return draft.with_each(
        lambda draft: draft.compacted("deals").with_more_rows("deals", accepted),
        lambda draft: draft.compacted("quarantine").with_more_rows(
            "quarantine", rejected
        ),
        lambda draft: draft.with_table("files", file_stats),
    )


def read_ingested_lines(release: Release) -> DataFrame:
    """Return all ingested lines with their ``status``. Tracker fields are null if quarantined."""
    accepted = release.read("deals").withColumn("status", F.lit(OK))
    rejected = release.read("quarantine").withColumnRenamed("reason", "status")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _warn_on_changed_files(
    incoming_files: DataFrame, ingested_files: DataFrame
) -> None:
    changed = incoming_files.join(ingested_files, "file_path", "semi").join(
        ingested_files, incoming_files.columns, "anti"
    )
    if paths := [row.file_path for row in changed.take(_MAX_CHANGED_FILES_LOGGED)]:
        log.warning(
            "%d files have changed since they were loaded: %s", changed.count(), paths
        )
