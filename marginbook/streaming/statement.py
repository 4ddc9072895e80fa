"""Incrementally update statement figures from a stream of deals or changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginbook.chart import KEY_LINES, UNITS
from marginbook.jobs.incremental import upsert_changes, apply_row_deltas, signed
from marginbook.operators.extract import extract_deals
from marginbook.operators.lines import aggregate_block_sums, finalize_lines, sum_blocks
from marginbook.operators.periods import sold_deals
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.releases import Release
from marginbook.streaming.landing import Feed
from marginbook.streaming.runner import apply_batches


def keep_statement(
    tracker: Feed,
    folder: str,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain a ``statement`` table over all tracker rows received so far.

    When a label reaches the threshold, its earlier deals are reclassified from Other to that label.
    """

    def merge_batch(draft: Release, batch_df: DataFrame) -> Release:
        return apply_row_deltas(draft, signed(batch_df), policy)

    return apply_batches(tracker, folder, merge_batch, every)


def keep_current_margin(
    changes: Feed,
    folder: str,
    every: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain the latest version of each changed deal, and monthly totals over those versions.

    An update or delete retracts the previous version. Read the results with
    :func:`current_margin` and :func:`marginbook.jobs.incremental.get_current_deals`.
    """

    def merge_batch(draft: Release, batch_df: DataFrame) -> Release:
        draft, deltas_df = upsert_changes(draft, batch_df)
        sold_df = sold_deals(extract_deals(deltas_df, policy))
        sums_df = sum_blocks(sold_df, ["month", "sign"], KEY_LINES)
        if "totals" in draft.tables:
            sums_df = sums_df.unionByName(signed(draft.read("totals")))
        totals_df = aggregate_block_sums(sums_df, ["month"], factor="sign").where(
            F.col(UNITS) > 0
        )
        return draft.with_table("totals", totals_df)

    return apply_batches(changes, folder, merge_batch, every)


def current_margin(release: Release) -> DataFrame:
    """Return the totals from :func:`keep_current_margin` by view and month, rounded to cents."""
    return finalize_lines(release.read("totals"), ["month"], KEY_LINES)
