"""Tests for the state that incremental jobs persist and the partitions they rewrite."""

import random

import pyarrow.parquet as pq
import pytest

from marginbook import Policy
from marginbook.errors import IncompatibleStateError
from marginbook.jobs import episodes, incremental
from marginbook.sources import keyed
from marginbook.sources.releases import Release
from marginbook.sources.schemas import CHANGES
from marginbook.streaming.results_sql import ANOMALY_EPISODES
from tests.building import (
    make_arrow_table,
    make_change,
    make_changes_df,
    deal,
    make_deletion,
    collect_sorted_rows,
    make_tracker_df,
)
from tests.comparing import assert_matches_sql

TWO_ROW_REGION_POLICY = Policy(min_rows_per_region=2)


def collect_revenues(release):
    regional_df = release.read("statement").where(
        "view = 'accounting' AND NOT is_total"
    )
    return collect_sorted_rows(regional_df, "month", "region", "revenue")


def test_refresh_rewrites_only_affected_months_and_is_idempotent(spark, folder):
    tracker_df = make_tracker_df(
        spark,
        [
            deal(1, "NORTH", "2024-01-10", sale_price=1),
            deal(2, "NORTH", "2024-01-20", sale_price=2),
            deal(3, "SOUTH", "2024-02-10", sale_price=4),
            deal(4, "NORTH", "2024-03-10", sale_price=8),
        ],
    )
    change_feed = [make_change(1, 5, deal(4, "SOUTH", "2024-04-10", sale_price=16))]

    def run_refresh():
        changes_df = make_changes_df(spark, change_feed)
        return incremental.refresh_incrementally(
            tracker_df, changes_df, folder, TWO_ROW_REGION_POLICY
        )

    release = run_refresh()
    assert collect_revenues(release) == [
        ("2024-01", "NORTH", 3),
        ("2024-02", "SOUTH", 4),
        ("2024-04", "SOUTH", 16),
    ]
    assert release.notes["rewritten_months"] == ["2024-02", "2024-03", "2024-04"]
    for table in ("statement", "region_sums"):
        (initial_folder,) = Release.numbered(spark, folder, 1).tables[table].folders
        assert release.tables[table].folders[initial_folder] == ["2024-01"]
    assert run_refresh() == release

    change_feed += [make_deletion(2, 1, 4, delay=6), make_deletion(3, 7, 3)]
    assert collect_revenues(run_refresh()) == [
        ("2024-01", "NORTH", 3),
        ("2024-04", "Other", 16),
    ]


def test_compaction_preserves_tombstones(spark, folder):
    batches = [
        [make_change(1, 1, deal(1, "A")), make_change(2, 1, deal(2, "A"))],
        [make_deletion(3, 5, 1), make_change(4, 5, deal(2, "B"))],
        [make_change(5, 3, deal(1, "late")), make_change(6, 9, deal(2, "C"))],
    ]
    draft = Release.latest(spark, folder)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(keyed, "_RUNS_PER_MERGE", 2)
        for batch in batches:
            draft, deltas_df = incremental.upsert_changes(
                draft, make_changes_df(spark, batch)
            )
    assert len(draft.tables["adopted"].folders) == 2
    assert collect_sorted_rows(deltas_df, "region", "sign") == [("B", -1), ("C", 1)]
    assert collect_sorted_rows(
        incremental.get_current_deals(draft), "entity_id", "region"
    ) == [(2, "C")]


def test_null_region_deals_are_regrouped_into_other_with_default_region(spark, folder):
    def insert_row(draft, row, policy=TWO_ROW_REGION_POLICY):
        return incremental.apply_row_deltas(
            draft, incremental.signed(make_tracker_df(spark, [row])), policy
        )

    draft = insert_row(Release.latest(spark, folder), deal(1, None, sale_price=1))
    assert collect_revenues(draft) == [("2024-01", "EDO MEX", 1)]
    draft = insert_row(draft, deal(2, "EDO MEX", "2024-02-01", sale_price=2))
    assert collect_revenues(draft) == [("2024-01", "Other", 1), ("2024-02", "Other", 2)]
    with pytest.raises(IncompatibleStateError, match="other rules"):
        insert_row(draft, deal(), Policy())


def test_late_changes_split_and_extend_episodes_across_compactions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed, "_RUNS_PER_MERGE", 2)
    rng = random.Random(4)
    row_images = (deal(i % 12, alarms_acc=rng.choice([-1, -1, 1])) for i in range(120))
    change_feed = [
        make_change(change_id, rng.randrange(6), image)
        for change_id, image in enumerate(row_images)
    ]
    pq.write_table(
        make_arrow_table(change_feed, CHANGES), f"{folder}/tracker_changes.parquet"
    )
    unordered_changes = rng.sample(change_feed + change_feed[:20], 140)
    draft = Release.latest(spark, folder)
    for batch_index in range(4):
        draft = episodes.add_changes(
            draft, make_changes_df(spark, unordered_changes[batch_index::4])
        )
    assert len(draft.tables["edits"].folders) < 4
    assert_matches_sql(episodes.get_current_episodes(draft), ANOMALY_EPISODES, folder)
