"""Full refresh job: snapshot the tracker, then publish the statement and facts atomically.

::

    <output>/snapshot/       the tracker with its derived columns
    <output>/publication/    statement and region catalog (JSON), facts (Parquet partitioned by view
                             and month); line catalog, month axis and run metadata in the manifest

Every release is complete, but reuses unchanged files from the previous release. When the tracker is
a directory of Parquet files, the refresh is incremental: it rewrites only the months affected by
added, modified or removed files (see :mod:`marginbook.jobs.reuse`). A series of month-end releases
shares the rows that are unaffected by its changes (see :mod:`marginbook.jobs.series`).
"""

import logging
from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marginbook.catalog import LineCatalog
from marginbook.chart import ACCOUNTING, UNITS
from marginbook.concurrency import run_concurrently
from marginbook.errors import MissingInputError, PartialPublicationError
from marginbook.functions.literals import isin_integers
from marginbook.jobs.reuse import (
    INPUTS,
    Revision,
    diff_files,
    plan_revision,
    compute_config_digest,
)
from marginbook.jobs.series import CommonRows
from marginbook.ledger import Ledger
from marginbook.operators.columnar import (
    CHUNK_COLUMN,
    CHUNK_ROWS,
    assign_chunk_ids,
    pack_facts,
)
from marginbook.operators.extract import extract_deals, run_rules
from marginbook.operators.lines import (
    FACT_KEY,
    deal_lines,
    require_line_columns,
    sum_blocks,
)
from marginbook.operators.periods import SalesCalendar
from marginbook.operators.regions import with_region_order, with_total_entry
from marginbook.operators.statement import (
    finalize_statement,
    control_totals,
    nest_statement,
)
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.session import unless_set
from marginbook.sources import files
from marginbook.sources.evolution import FILE_STAMP
from marginbook.sources.layout import TASK, repartition_by_month, repartition_if_small
from marginbook.sources.publication import Publication, publication_folder
from marginbook.sources.releases import Release, Table
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.tables import read_catalog, read_tracker
from marginbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FACT_PARTITIONS = ("view", "month")
#: JSON Lines repeats the column names on every row, which even the fastest gzip level compresses
#: well. Gzip files are not splittable, so the number of records per file is capped.
_JSON_LINES = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 100_000,
}
#: Most amount columns have high cardinality, so large dictionaries for them only slow down writes.
_SMALL_DICTIONARIES = {"parquet.dictionary.page.size": 2**16}
_STATEMENT_TABLES = ("statement", "regions")
#: Snapshot metadata keys that describe how deals were extracted from a source file.
_READING = ("source", "mapping", "policy")
_COMMON_SUMS = "common_sums"


@dataclass(frozen=True)
class _SnapshotSplit:
    """A snapshot's shared (``common``) deals, their ``folder``, and its unshared ``own`` deals."""

    folder: str
    common: DataFrame
    own: DataFrame


def full_refresh(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse: Warehouse | None = None,
    reuse: bool = True,
) -> Publication:
    """Snapshot the tracker and publish, resuming from an interrupted run's snapshot if possible.

    Resuming requires the source files, column mapping and policy to be unchanged. This cannot be
    verified for a source without files, such as a database, so it is always re-read. The tracker is
    read from ``warehouse`` if given, otherwise from ``source``. If ``reuse`` is false, everything
    is re-read and rewritten.
    """
    tracker = read_tracker(spark, source, warehouse, stamped=reuse)
    snapshot = _get_latest_snapshot(spark, output)
    metadata = _build_snapshot_metadata(tracker, source, output, policy, warehouse)
    if reuse and metadata["files"] and snapshot.notes == metadata:
        log.info("resuming from snapshot %d", snapshot.number)
    else:
        write_snapshot(tracker, source, output, policy, warehouse)
    return refresh(spark, output, read_catalog(spark, source), policy)


def write_snapshot(
    tracker: DataFrame,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    warehouse: Warehouse | None = None,
    common_rows: CommonRows | None = None,
) -> Release:
    """Write the tracker with its derived columns, so every refresh step reads the same rows.

    Raises an error if the tracker is missing a column required by the refresh. If its rows have
    file stamps and files have only been added since the last snapshot, only the new files are
    copied. ``common_rows`` are additional tracker rows, written unless the last snapshot has them.
    """
    deals = extract_deals(tracker, policy)
    require_line_columns(deals)
    metadata = _build_snapshot_metadata(tracker, source, output, policy, warehouse)
    draft = _get_latest_snapshot(tracker.sparkSession, output)
    if common_rows:
        draft = _with_common_deals(draft, common_rows, policy).with_more_rows(
            "deals", deals
        )
    elif (added_stamps := _find_appended_files(draft, deals, metadata)) is None:
        draft = _with_only_deals(draft, deals)
    elif added_stamps:
        draft = draft.compacted("deals")
        draft = draft.with_more_rows(
            "deals", deals.where(isin_integers(FILE_STAMP, added_stamps))
        )
    snapshot = draft.with_notes(**metadata).publish()
    log.info("wrote snapshot %d of %s", snapshot.number, metadata["source"])
    return snapshot


def snapshot_folder(output: str) -> str:
    """Return the snapshot directory under a refresh's output directory."""
    return f"{output}/snapshot"


def open_snapshot(
    spark: SparkSession, output: str, number: int | None = None
) -> Release:
    """Open snapshot ``number``, by default the latest committed one. Its table is ``deals``."""
    if number is not None:
        return Release.numbered(spark, snapshot_folder(output), number)
    snapshot = _get_latest_snapshot(spark, output)
    if not snapshot.number:
        raise MissingInputError(
            f"there is no snapshot in {output}; run the extract first"
        )
    return snapshot


def refresh(
    spark: SparkSession,
    output: str,
    catalog: LineCatalog,
    policy: Policy = DEFAULT_POLICY,
    with_facts: bool = True,
    as_of: str | None = None,
) -> Publication:
    """Atomically replace the publication with one built from the latest snapshot.

    ``as_of`` is recorded as metadata: the last month of the change feed applied to the snapshot.
    """
    snapshot = open_snapshot(spark, output)
    ledger = Ledger(snapshot.read("deals"), policy)
    source = snapshot.notes["source"]
    read_config = [snapshot.notes[key] for key in _READING]
    split = _split_snapshot(snapshot, policy)
    draft = _write_outputs(
        ledger, catalog, source, output, with_facts, read_config, split
    )
    lineage = {
        "snapshot": snapshot.number,
        "snapshot_rows": draft.notes["run"]["raw_rows"],
    }
    return _publish(draft.with_notes(as_of=as_of, **lineage))


def publish_statement(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    with_facts: bool = False,
) -> Publication:
    """Replace the publication directly from the source tables, which must not change mid-run."""
    ledger = Ledger.from_tracker(read_tracker(spark, source, stamped=True), policy)
    return _publish(
        _write_outputs(ledger, read_catalog(spark, source), source, output, with_facts)
    )


def get_or_publish_statement(
    spark: SparkSession, source: str, published: str | None
) -> Publication:
    """Open the publication at ``published`` if given, else publish a statement from ``source``."""
    if published:
        return Publication.open(spark, published)
    return publish_statement(spark, source, new_scratch_path(spark, "statement"))


def refresh_facts(
    spark: SparkSession,
    source: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    file_format: str = "parquet",
) -> Publication:
    """Incrementally refresh a facts-only publication from the source, keeping unchanged months."""
    ledger = Ledger.from_tracker(read_tracker(spark, source, stamped=True), policy)
    revision = plan_revision(
        _get_replaceable_release(spark, output, ["facts"]), ledger, file_format
    )
    return _publish(_with_month_metadata(_write_facts(revision, file_format), revision))


def publish_facts(
    ledger: Ledger, output: str, file_format: str = "parquet"
) -> Publication:
    """Replace the publication with only the ledger's facts, for every view, line and month."""
    current_release = _get_replaceable_release(
        ledger.deals.sparkSession, output, ["facts"]
    )
    revision = Revision(current_release.emptied(), ledger.profiled())
    return _publish(_with_month_metadata(_write_facts(revision, file_format), revision))


def backfill_facts(
    output: str, corrected_ledger: Ledger, since: str | None
) -> Publication:
    """Republish from month ``since`` onward, leaving the fact files of closed months untouched.

    Regions are computed over all months of the corrected deals, but closed months keep their
    existing regions. The month axis is updated in the same release to match the facts, as are the
    statement, region catalog and run metadata if the publication has them.
    """
    published = Publication.open(corrected_ledger.deals.sparkSession, output)
    if "facts" not in published.release.tables:
        raise MissingInputError(
            f"no facts are published in {output}; run a full refresh first"
        )
    corrected_ledger, first_open_month = corrected_ledger.profiled(), since or ""
    closed_months = {
        month: sales
        for month, sales in published.sales.items()
        if month < first_open_month
    }
    open_months = {
        month: sales
        for month, sales in corrected_ledger.calendar.months.items()
        if month >= first_open_month
    }
    calendar = SalesCalendar(
        closed_months | open_months, corrected_ledger.calendar.unsold
    )
    # The result is no longer reproducible from source files, so the next refresh must not reuse it.
    draft = published.release.with_notes(recipe=None)
    revision = Revision(
        draft,
        corrected_ledger,
        sorted({*published.axis, *open_months} - set(closed_months)),
    )

    def rebuild_statement(_: Release) -> Release:
        draft = _write_statement(revision)
        regional_rows = (
            Publication(draft)
            .statement()
            .where(f"view = '{ACCOUNTING}' AND NOT is_total")
        )
        entries = with_total_entry(
            regional_rows.groupBy("region").agg(F.sum(UNITS).alias("n_rows"))
        )
        run_metadata = _build_run_metadata(
            calendar, published.run["source"], corrected_ledger.policy
        )
        return draft.with_table(
            "regions", with_region_order(entries), "json"
        ).with_notes(run=run_metadata)

    steps = [lambda draft: _write_facts(revision, draft.tables["facts"].format)]
    if "statement" in published.release.tables:
        steps.append(rebuild_statement)
    return _publish(_with_month_metadata(draft.with_each(*steps), revision, calendar))


def export_chunks(ledger: Ledger, folder: str, chunk_rows: int = CHUNK_ROWS) -> Release:
    """Overwrite the drill-down clients' ``chunks`` table as JSON partitioned by view and month."""
    spark = ledger.deals.sparkSession
    ledger = ledger.profiled()
    deals = assign_chunk_ids(ledger.prepared(), ["month"], chunk_rows)
    chunks = pack_facts(
        _facts_by_month(ledger, deals, CHUNK_COLUMN, TASK), chunk_rows, [TASK]
    )
    # Sort-based aggregation holds one chunk in memory at a time and leaves rows sorted for writing.
    with unless_set(spark, "spark.sql.execution.useObjectHashAggregateExec", "false"):
        draft = Release.latest(spark, folder).with_parts(
            "chunks", chunks, partition_by=_FACT_PARTITIONS, file_format="json"
        )
    return draft.publish()


def _get_latest_snapshot(spark: SparkSession, output: str) -> Release:
    return Release.latest(spark, snapshot_folder(output))


def _build_snapshot_metadata(
    tracker: DataFrame,
    source: str,
    output: str,
    policy: Policy,
    warehouse: Warehouse | None,
) -> dict[str, Any]:
    """Build the metadata for a new snapshot: its dependencies and the latest publication number."""
    published = Release.latest(tracker.sparkSession, publication_folder(output))
    return {
        "source": warehouse.name if warehouse else source,
        "files": files.fingerprint(tracker),
        "schema": tracker.schema.simpleString(),
        "mapping": dict(warehouse.columns) if warehouse else {},
        "policy": repr(policy),
        "after_publication": published.number,
    }


def _find_appended_files(
    previous_snapshot: Release, deals: DataFrame, notes: dict[str, Any]
) -> set[int] | None:
    """Return the stamps of files added since a snapshot, or ``None`` if it needs a full rewrite."""
    if any(
        previous_snapshot.notes.get(key) != notes[key] for key in (*_READING, "schema")
    ):
        return None
    previous_deals = previous_snapshot.read("deals")
    if FILE_STAMP not in previous_deals.columns or FILE_STAMP not in deals.columns:
        return None
    added_stamps, removed_stamps = diff_files(previous_deals, deals)
    return None if removed_stamps else added_stamps


def _with_only_deals(previous_snapshot: Release, deals: DataFrame) -> Release:
    repartitioned = repartition_if_small(deals, "invoice_date")
    return previous_snapshot.emptied().with_table(
        "deals", repartitioned, options=_SMALL_DICTIONARIES
    )


def _with_common_deals(
    previous_snapshot: Release, common_rows: CommonRows, policy: Policy
) -> Release:
    """Return a draft of only the common rows, reusing the previous snapshot's files if possible."""
    if previous_snapshot.notes.get("common_rows") == common_rows.name:
        draft = previous_snapshot.emptied().with_entry(
            "deals", _get_common_rows(previous_snapshot.tables["deals"])
        )
    else:
        draft = _with_only_deals(
            previous_snapshot, extract_deals(common_rows.rows, policy)
        )
    return draft.with_notes(common_rows=common_rows.name)


def _get_common_rows(table: Table) -> Table:
    """Restrict a table in a series to its first folder, which holds the common rows."""
    folder = next(iter(table.folders))
    return replace(table, folders={folder: table.folders[folder]})


def _split_snapshot(snapshot: Release, policy: Policy) -> _SnapshotSplit | None:
    """Split out the snapshot's common rows, if any, provided their regions follow this policy."""
    if "common_rows" not in snapshot.notes or snapshot.notes["policy"] != repr(policy):
        return None
    common_folder, *other_folders = snapshot.tables["deals"].folders
    return _SnapshotSplit(
        common_folder,
        snapshot.read("deals", [common_folder]),
        snapshot.read("deals", other_folders),
    )


def _get_replaceable_release(
    spark: SparkSession, output: str, tables: Sequence[str]
) -> Release:
    """Return the latest release, raising if publishing only ``tables`` would drop other tables."""
    current_release = Release.latest(spark, publication_folder(output))
    if dropped_tables := sorted(
        set(current_release.tables) - {*tables, INPUTS, _COMMON_SUMS}
    ):
        raise PartialPublicationError(
            f"this job would remove the {' and '.join(dropped_tables)} from {output}; "
            "run a full refresh there, or choose another folder"
        )
    return current_release


def _publish(draft: Release) -> Publication:
    release = draft.publish()
    log.info("published %s as release %d", ", ".join(release.tables), release.number)
    return Publication(release)


def _write_outputs(
    ledger: Ledger,
    catalog: LineCatalog,
    source: str,
    output: str,
    with_facts: bool,
    read_config: Sequence[object] = (),
    split: _SnapshotSplit | None = None,
) -> Release:
    """Write the nested statement, the metadata needed to render it, and optionally the facts."""
    tables = [*_STATEMENT_TABLES, "facts"] if with_facts else _STATEMENT_TABLES
    current_release = _get_replaceable_release(
        ledger.deals.sparkSession, output, tables
    )
    revision = plan_revision(current_release, ledger, tables, read_config)
    if split:
        revision = _reuse_common_outputs(
            revision, current_release, split.folder, tables
        )
    ledger = revision.ledger
    steps = [
        lambda _: (
            _write_split_statement(revision, split)
            if split
            else _write_statement(revision)
        ),
        lambda draft: draft.with_table(
            "regions", ledger.regions.numbered_entries(), "json"
        ),
    ]
    if with_facts:
        steps.append(
            lambda _: (
                _write_split_facts(revision, split) if split else _write_facts(revision)
            )
        )
    draft = _with_month_metadata(revision.draft.with_each(*steps), revision)
    run_metadata = _build_run_metadata(ledger.calendar, source, ledger.policy)
    return draft.with_notes(lines=catalog.to_records(), run=run_metadata)


def _reuse_common_outputs(
    revision: Revision, current_release: Release, *recipe: object
) -> Revision:
    """Reuse the common sums and facts of ``current_release`` if its config digest matches."""
    digest = compute_config_digest(revision.ledger, *recipe)
    draft = revision.draft.with_notes(recipe=digest)
    if current_release.notes.get("recipe") == digest:
        for name in sorted(current_release.tables.keys() & {_COMMON_SUMS, "facts"}):
            draft = draft.with_entry(
                name, _get_common_rows(current_release.tables[name])
            )
    return replace(revision, draft=draft)


def _subset_ledger(ledger: Ledger, deals: DataFrame) -> Ledger:
    """Copy a profiled ledger with a subset of its deals, keeping the full calendar and regions."""
    subset = copy(ledger)
    subset.deals = deals
    return subset


def _with_month_metadata(
    draft: Release, revision: Revision, calendar: SalesCalendar | None = None
) -> Release:
    """Record the monthly sales (from the ledger by default) and which months were rewritten."""
    monthly_sales = (calendar or revision.ledger.calendar).months
    rewritten_months = (
        list(monthly_sales) if revision.months is None else revision.months
    )
    months = {month: list(stats) for month, stats in monthly_sales.items()}
    return draft.with_notes(months=months, rewritten_months=rewritten_months)


def _build_run_metadata(
    calendar: SalesCalendar, source: str, policy: Policy
) -> dict[str, str | int | None]:
    monthly_sales = calendar.months.values()
    included_count = sum(sales.n_rows for sales in monthly_sales)
    return {
        "run_time": datetime.now(UTC).isoformat(timespec="seconds"),
        "source": source,
        "raw_rows": included_count + calendar.unsold,
        "included_rows": included_count,
        "excluded_rows": calendar.unsold,
        "first_invoice_date": min(
            (sales.first_day for sales in monthly_sales), default=None
        ),
        "last_invoice_date": max(
            (sales.last_day for sales in monthly_sales), default=None
        ),
        **run_rules(policy),
    }


def _write_statement(revision: Revision) -> Release:
    """Write the statement, recomputing stale months and carrying over the rest unchanged."""
    draft = revision.draft
    statement = revision.ledger.statement(months=revision.months)
    if revision.months is not None:
        unchanged_rows = (
            Publication(draft).statement().where(~F.col("month").isin(revision.months))
        )
        statement = unchanged_rows.unionByName(statement)
    return _with_statement(draft, statement)


def _write_split_statement(revision: Revision, split: _SnapshotSplit) -> Release:
    """Write the full statement from exact partial sums of the common and release-specific deals."""

    def aggregate_deals(deals: DataFrame) -> DataFrame:
        return sum_blocks(
            _subset_ledger(revision.ledger, deals).prepared(), ["region", "month"]
        )

    draft = revision.draft
    if _COMMON_SUMS not in draft.tables:
        draft = draft.with_table(_COMMON_SUMS, aggregate_deals(split.common))
    partial_sums = draft.read(_COMMON_SUMS).unionByName(aggregate_deals(split.own))
    return _with_statement(draft, finalize_statement(partial_sums))


def _with_statement(draft: Release, statement: DataFrame) -> Release:
    observation = Observation()
    metrics = (total.alias(name) for name, total in control_totals().items())
    nested = nest_statement(statement).observe(observation, *metrics)
    draft = draft.with_table("statement", nested, "json")
    exact_totals = {
        **observation.get,
        "contribution_margin": str(observation.get["contribution_margin"]),
    }
    return draft.with_notes(control_totals=exact_totals)


def _write_facts(revision: Revision, file_format: str = "parquet") -> Release:
    """Write the facts for stale months, partitioned by view and month and clustered by region."""
    if revision.months == []:
        return revision.draft
    return revision.draft.with_parts(
        "facts",
        _facts_by_month(revision.ledger, revision.ledger.prepared(revision.months)),
        revision.replaces,
        partition_by=_FACT_PARTITIONS,
        file_format=file_format,
        cluster_by=["region"],
        options=_JSON_LINES if file_format == "json" else None,
    )


def _write_split_facts(revision: Revision, split: _SnapshotSplit) -> Release:
    """Write facts for the release-specific deals, and for the common deals if not in the draft."""
    draft = revision.draft

    def write_subset_facts(deals: DataFrame) -> Table:
        subset_revision = Revision(
            draft.emptied(), _subset_ledger(revision.ledger, deals)
        )
        return _write_facts(subset_revision).tables["facts"]

    common_facts, own_facts = run_concurrently(
        draft.spark,
        lambda: draft.tables.get("facts") or write_subset_facts(split.common),
        lambda: write_subset_facts(split.own),
    )
    return draft.with_entry(
        "facts", replace(own_facts, folders=common_facts.folders | own_facts.folders)
    )


def _facts_by_month(ledger: Ledger, deals: DataFrame, *keep: str) -> DataFrame:
    row_counts = {
        month: sales.n_rows for month, sales in ledger.calendar.months.items()
    }
    # Shuffle before expanding into views, which doubles the row count.
    return deal_lines(repartition_by_month(deals, row_counts), [*FACT_KEY, *keep])
