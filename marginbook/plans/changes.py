"""Reports on data received after the tracker snapshot: export files and the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.chart import KEY_LINES
from marginbook.functions.money import cast_amounts_to_double
from marginbook.jobs.housekeeping import publish_month_ends, build_release_log
from marginbook.jobs.incremental import refresh_incrementally
from marginbook.jobs.ingest import ingest_files, read_ingested_lines
from marginbook.jobs.refresh import backfill_facts, publish_facts
from marginbook.jobs.tracker import store_history, store_merged
from marginbook.ledger import Ledger
from marginbook.operators.changes import merge_changes
from marginbook.operators.drift import profile_field_types
from marginbook.operators.periods import latest_year
from marginbook.operators.restatement import (
    find_label_changes,
    pending_restatements,
    restated_homes,
    point_in_time_totals,
)
from marginbook.operators.statement import CELL_KEY, statement_cells
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.tables import read_changes, read_table, read_tracker


def ingest_export_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest export records into a typed table or quarantine, and return each record's status."""
    raw_lines = read_table(spark, source, "tracker_export")
    ingested = read_ingested_lines(
        ingest_files(raw_lines, output or new_scratch_path(spark, "ingest"))
    )
    deal_cols = ["entity_id", "region", "invoice_date", "sale_price", "buy_price"]
    return ingested.select("record_id", "file_name", "status", *deal_cols)


def export_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report schema drift per export file: missing columns, unknown fields and mixed types."""
    return profile_field_types(read_table(spark, source, "tracker_export"))


def merge_tracker_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the tracker merged with the feed, and return each row with its applied change ID."""
    output = output or new_scratch_path(spark, "merge")
    merged = store_merged(*_read_tracker_and_changes(spark, source), output)
    amount_cols = map(_nan_as_null, ["sale_price", "buy_price", "financing_costs_acc"])
    return merged.select(
        "entity_id", "region", "invoice_date", "deal_type", *amount_cols, "change_id"
    )


def deal_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return every version of each changed deal with its validity period (SCD Type 2)."""
    history = store_history(
        read_changes(spark, source), output or new_scratch_path(spark, "history")
    )
    version_cols = ["version", "valid_from", "valid_to", "is_deleted", "is_current"]
    deal_cols = ["region", "invoice_date", _nan_as_null("sale_price")]
    return history.select("change_id", "entity_id", *version_cols, *deal_cols)


def incremental_statement_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed in batches by arrival month, and return the stored statement."""
    output = output or new_scratch_path(spark, "incremental")
    release = refresh_incrementally(*_read_tracker_and_changes(spark, source), output)
    return cast_amounts_to_double(statement_cells(release.read("statement")))


def consolidated_statement(spark: SparkSession, source: str) -> DataFrame:
    """Compute the key lines from the tracker and ingested deals, with all changes applied."""
    tracker, changes = _read_tracker_and_changes(spark, source)
    raw_lines = read_table(spark, source, "tracker_export")
    ingested = ingest_files(raw_lines, new_scratch_path(spark, "ingest")).read("deals")
    deals = merge_changes(
        tracker.unionByName(ingested.select(tracker.columns)), changes
    )
    return cast_amounts_to_double(Ledger.from_tracker(deals).statement(KEY_LINES))


def statement_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return the key totals as of each month end in the change feed."""
    totals = point_in_time_totals(*_read_tracker_and_changes(spark, source))
    return cast_amounts_to_double(
        totals, "as_of", *(name for name in totals.columns if name != "as_of")
    )


def restatement_report(spark: SparkSession, source: str) -> DataFrame:
    """List the published cells that the next refresh will add, remove or change."""
    cells = pending_restatements(*_read_tracker_and_changes(spark, source))
    return cast_amounts_to_double(
        cells, *CELL_KEY, "status", "old_value", "new_value", "difference"
    )


def restatement_drill(spark: SparkSession, source: str) -> DataFrame:
    """Break down pending restatements by home, with the impact and cause of each."""
    return cast_amounts_to_double(
        restated_homes(*_read_tracker_and_changes(spark, source))
    )


def region_relabel_audit(spark: SparkSession, source: str) -> DataFrame:
    """List region labels that gain or lose sales through the feed, or move into or out of Other."""
    return find_label_changes(*_read_tracker_and_changes(spark, source))


def backfill_open_year(spark: SparkSession, source: str) -> DataFrame:
    """Backfill the open year's facts from corrected deals, and summarise all stored facts."""
    tracker, changes = _read_tracker_and_changes(spark, source)
    original = Ledger.from_tracker(tracker)
    output = new_scratch_path(spark, "facts")
    publish_facts(original, output)

    start_month = f"{latest_year(original.axis):04d}-01" if original.axis else None
    corrected = Ledger.from_tracker(merge_changes(tracker, changes))
    grouped_facts = (
        backfill_facts(output, corrected, start_month)
        .facts()
        .groupBy("view", "region", "month")
    )
    summary = grouped_facts.agg(
        (F.col("month") >= (start_month or "")).alias("rewritten"),
        F.count("*").alias("fact_rows"),
        F.sum("revenue").alias("revenue"),
        F.sum("contribution_margin").alias("contribution_margin"),
    )
    return cast_amounts_to_double(summary)


def publication_retention(
    spark: SparkSession, source: str, output: str | None = None, keep: int = 2
) -> DataFrame:
    """Publish a release per feed month, retain the latest ``keep``, and return the full log."""
    output = output or new_scratch_path(spark, "releases")
    publish_month_ends(spark, source, output, keep)
    return cast_amounts_to_double(build_release_log(spark, output))


def _read_tracker_and_changes(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    return read_tracker(spark, source), read_changes(spark, source)


def _nan_as_null(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column)).alias(column)
