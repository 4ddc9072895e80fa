"""Incrementally maintain wrong-sign booking episodes from changes that may arrive out of order.

Two tables are keyed by home (see :mod:`marginbook.sources.keyed`): ``edits``, a narrow projection
of every edit, and ``episodes``. An outdated episode is never overwritten. It is retracted by
appending the same row with the opposite ``sign``.

A batch reprocesses each affected home only from its earliest new edit, or from the start of the
episode that this edit may belong to. This keeps the cost low even for heavily skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.jobs.incremental import signed
from marginbook.operators.bookings import find_flagged_episodes, flag_edits
from marginbook.operators.changes import EDIT_ORDER
from marginbook.operators.joins import LookupTable
from marginbook.sources.keyed import KeyedTable
from marginbook.sources.releases import Release
from marginbook.sources.scratch import materialize


def _net_episodes(episodes: DataFrame) -> DataFrame:
    grouped = episodes.groupBy(*episodes.drop("sign").columns)
    return grouped.agg(F.sum("sign").cast("int").alias("sign")).where("sign != 0")


_EDITS = KeyedTable("edits", "entity_id", lambda edits: edits.distinct())
_EPISODES = KeyedTable("episodes", "entity_id", _net_episodes)


def add_changes(draft: Release, changes: DataFrame) -> Release:
    """Append a batch of changes and the resulting episode deltas to the draft release."""
    edits = materialize(flag_edits(changes))
    n_edits = edits.count()
    return draft.with_each(
        lambda draft: _EDITS.append(draft, edits, n_edits),
        lambda draft: _EPISODES.append(
            draft, _compute_episode_deltas(draft, edits), n_edits
        ),
    )


def get_current_episodes(release: Release) -> DataFrame:
    """Return the episodes that have not been retracted."""
    return _EPISODES.read(release).drop("sign")


def _compute_episode_deltas(previous: Release, edits: DataFrame) -> DataFrame:
    """Return the episodes that new edits add (``sign`` 1) or retract (``sign`` -1)."""
    if _EDITS.name not in previous.tables:
        return signed(find_flagged_episodes(edits))

    replay_starts = _get_earliest_edits(edits)
    may_change = F.col("closed_at").isNull() | (
        F.col("closed_at") >= F.col("since.changed_at")
    )
    affected = materialize(
        _net_episodes(
            _EPISODES.fetch(previous, replay_starts).where(may_change).drop("since")
        )
    )
    opening_edits = affected.select("entity_id", "opened_at", "opening_change_id")
    replay_starts = _get_earliest_edits(
        edits.select("entity_id", *EDIT_ORDER).union(opening_edits)
    )

    replay_edits = _EDITS.fetch(previous, replay_starts).where(
        F.struct(*EDIT_ORDER) >= F.col("since")
    )
    recomputed = find_flagged_episodes(
        edits.unionByName(replay_edits.drop("since")).distinct()
    )
    return _net_episodes(signed(recomputed).unionByName(signed(affected, -1)))


def _get_earliest_edits(edits: DataFrame) -> LookupTable:
    return LookupTable(
        edits.groupBy("entity_id").agg(F.min(F.struct(*EDIT_ORDER)).alias("since"))
    )
