"""Incrementally maintain a stored statement by applying deltas instead of recomputing it.

Each batch updates all of these tables in a single release::

    statement, region_sums      by month: reported values and their underlying exact sums
    label_counts, label_sums    by label: counts that determine its region, and sums to reassign
    originals, adopted          by home: original tracker rows and the changes that replaced them

The first two are overwritten for the affected months. The others are append-only and are read
only for the labels and homes in the batch (see :mod:`marginbook.sources.keyed`).
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.chart import ACCOUNTING, UNITS
from marginbook.errors import IncompatibleStateError
from marginbook.operators.changes import (
    is_delete,
    latest_changes,
    find_superseding_changes,
    received_before,
    count_changes_by_received_month,
)
from marginbook.operators.extract import extract_deals, select_statement_inputs
from marginbook.operators.joins import LookupTable
from marginbook.operators.lines import aggregate_block_sums, sum_blocks
from marginbook.operators.periods import collect_months, sold_deals
from marginbook.operators.regions import (
    count_labels,
    label_or_default,
    resolve_reporting_region,
)
from marginbook.operators.restatement import LABEL_KEY
from marginbook.operators.statement import finalize_statement
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.keyed import KeyedTable
from marginbook.sources.releases import Release
from marginbook.sources.scratch import materialize, short_lived_steps

log = logging.getLogger(__name__)

_COUNTS = ("n_rows", "labelled")


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("label").agg(*(F.sum(name).alias(name) for name in _COUNTS))


def _merge_sums(sums: DataFrame) -> DataFrame:
    return signed(aggregate_block_sums(sums, ["label", "month"], factor="sign"))


_LABEL_COUNTS = KeyedTable("label_counts", "label", _merge_counts, rows_per_group=256)
_LABEL_SUMS = KeyedTable("label_sums", "label", _merge_sums)
_ORIGINALS = KeyedTable("originals", "entity_id")
_APPLIED_CHANGES = KeyedTable("adopted", "entity_id", latest_changes)


def refresh_incrementally(
    tracker: DataFrame, changes: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY
) -> Release:
    """Publish the initial statement if none exists, then apply the change feed month by month.

    ``tracker`` is the table as of the start of the feed; only the first run reads it. Changes are
    batched by month received. An already applied month is skipped unless it has new changes.
    """
    release = Release.latest(tracker.sparkSession, folder)
    if not release.number:
        with short_lived_steps():
            initial_draft = release.with_each(
                lambda draft: apply_row_deltas(draft, signed(tracker), policy),
                lambda draft: _store_originals(draft, tracker),
            )
        release = initial_draft.with_notes(applied={}).publish()

    for month, n_changes in count_changes_by_received_month(changes).items():
        if release.notes["applied"].get(month) == n_changes:
            continue
        batch = changes.where(
            ~received_before(month) & received_before(month, months_later=1)
        )
        with short_lived_steps():
            draft = apply_row_deltas(*upsert_changes(release, batch), policy)
        release = draft.with_notes(
            applied={**release.notes["applied"], month: n_changes}
        ).publish()
        log.info("applied the %d changes of %s", n_changes, month)
    return release


def upsert_changes(draft: Release, changes: DataFrame) -> tuple[Release, DataFrame]:
    """Upsert the latest change per home, and return the updated draft and the tracker row deltas.

    Delta rows have ``sign`` 1 if added to the tracker and -1 if removed. Deletes are stored as
    tombstones so that a late-arriving edit cannot restore a deleted home.
    """
    entity_ids = LookupTable(changes.select("entity_id").distinct())
    existing = (
        _APPLIED_CHANGES.fetch(draft, entity_ids)
        if _APPLIED_CHANGES.name in draft.tables
        else changes.limit(0)
    )
    draft = _APPLIED_CHANGES.append(
        draft, find_superseding_changes(changes, existing), entity_ids.n_rows
    )
    upserted = draft.last_written(_APPLIED_CHANGES.name)

    superseded = existing.join(
        upserted.selectExpr("replaces AS change_id"), "change_id", "semi"
    )
    deltas = [
        signed(upserted.where(~is_delete())),
        signed(superseded.where(~is_delete()), -1),
    ]
    if _ORIGINALS.name in draft.tables:
        first_edit_ids = LookupTable(
            upserted.where(F.col("replaces").isNull()).select("entity_id")
        )
        deltas.append(signed(_ORIGINALS.fetch(draft, first_edit_ids), -1))
    return draft, _union(deltas)


def get_current_deals(release: Release) -> DataFrame:
    """Return the latest row for each home in the applied changes, excluding deleted homes."""
    return _APPLIED_CHANGES.read(release).where(~is_delete()).drop("replaces")


def apply_row_deltas(
    draft: Release, signed_rows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> Release:
    """Add tracker rows to the stored statement (``sign`` 1) or retract them (``sign`` -1).

    Only the months of these rows are overwritten, plus those of any label that has become or
    ceased to be its own region. Stored label sums are read only for these reassigned labels.
    """
    if "statement" in draft.tables and draft.notes.get("policy") != repr(policy):
        raise IncompatibleStateError(
            f"the statement in {draft.folder} was begun under other rules; choose a new folder"
        )
    sold = sold_deals(extract_deals(signed_rows, policy))
    sums = materialize(sum_blocks(sold, [*LABEL_KEY, "sign"]))
    sales = sums.where(F.col("view") == ACCOUNTING).withColumn(
        "sales", F.expr(f"{UNITS} * sign")
    )
    counts = LookupTable(count_labels(sales, policy, "sales"))
    sums = sums.withColumn("label", label_or_default("raw_region", policy)).drop(
        "raw_region"
    )

    def update_statement(draft: Release) -> Release:
        return _apply_region_deltas(
            draft,
            _compute_region_deltas(
                draft, sums, _assign_label_regions(draft, counts, policy)
            ),
        )

    return draft.with_notes(policy=repr(policy)).with_each(
        update_statement,
        lambda draft: _LABEL_COUNTS.append(draft, counts.table, counts.n_rows),
        lambda draft: _LABEL_SUMS.append(draft, sums, sums.count()),
    )


def signed(df: DataFrame, sign: int = 1) -> DataFrame:
    """Add a ``sign`` column: 1 adds the rows to a stored aggregate, -1 retracts them."""
    return df.withColumn("sign", F.lit(sign))


def _store_originals(draft: Release, tracker: DataFrame) -> Release:
    """Store the sales that an edit could replace, so that batches avoid scanning the tracker."""
    editable = select_statement_inputs(tracker).where(
        "invoice_date IS NOT NULL AND entity_id IS NOT NULL"
    )
    return _ORIGINALS.append(draft, editable, tracker.count())


def _assign_label_regions(
    previous: Release, counts: LookupTable, policy: Policy
) -> LookupTable:
    """Map each label in a batch to its ``region`` and, if reassigned, its old one (``leaves``)."""
    all_counts = counts.table.withColumn("is_stored", F.lit(False))
    if _LABEL_COUNTS.name in previous.tables:
        stored = _LABEL_COUNTS.fetch(previous, counts.select("label"))
        all_counts = all_counts.unionByName(stored.withColumn("is_stored", F.lit(True)))
    old_n_rows, old_labelled = (
        F.sum(F.when(F.col("is_stored"), F.col(name))) for name in _COUNTS
    )
    old_region = resolve_reporting_region(old_labelled, policy)
    new_region = resolve_reporting_region(F.sum("labelled"), policy)
    reassigned_from = F.when((old_n_rows > 0) & (old_region != new_region), old_region)
    return LookupTable(
        all_counts.groupBy("label").agg(
            new_region.alias("region"), reassigned_from.alias("leaves")
        )
    )


def _compute_region_deltas(
    previous: Release, sums: DataFrame, labels: LookupTable
) -> DataFrame:
    """Return signed region deltas from the batch sums and the stored sums of reassigned labels."""
    deltas = [labels.join_to(sums, ["label"])]
    reassigned = labels.table.where(F.col("leaves").isNotNull())
    if _LABEL_SUMS.name in previous.tables and not reassigned.isEmpty():
        history = _LABEL_SUMS.fetch(previous, LookupTable(reassigned))
        deltas += [
            history,
            history.withColumns({"region": F.col("leaves"), "sign": -F.col("sign")}),
        ]
    return _union(deltas)


def _apply_region_deltas(draft: Release, deltas: DataFrame) -> Release:
    """Merge signed deltas into the region sums and overwrite the affected month partitions."""
    months = collect_months(deltas)
    if "region_sums" in draft.tables:
        stored = draft.read("region_sums").where(F.col("month").isin(months))
        deltas = _union([deltas, signed(stored)])

    def overwrite_partitions(draft: Release, table_name: str, df: DataFrame) -> Release:
        by_month = df.where(F.col(UNITS) > 0).hint("rebalance", "month")
        return draft.with_parts(table_name, by_month, months.__contains__)

    sums = aggregate_block_sums(deltas, ["region", "month"], factor="sign")
    return draft.with_notes(rewritten_months=months).with_each(
        lambda draft: overwrite_partitions(draft, "region_sums", sums),
        lambda draft: overwrite_partitions(
            draft, "statement", finalize_statement(deltas, factor="sign")
        ),
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
