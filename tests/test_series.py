"""Tests for month-end release series that share unchanged rows. All test data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from marginbook import Ledger, Policy, Publication
from marginbook.jobs import housekeeping, refresh
from marginbook.jobs.series import plan_series, split_series, tracker_as_of
from marginbook.operators.changes import merge_changes, received_before
from marginbook.sources.schemas import CHANGES, TRACKER
from tests.building import (
    make_arrow_table,
    make_change,
    make_changes_df,
    deal,
    make_deletion,
    collect_sorted_rows,
    make_tracker_df,
)
from tests.measuring import counting_rows

POLICY = Policy(min_rows_per_region=2, default_region="HOME")
DEALS = [
    *(
        deal(100 + index, sale_price=0.004, remodel_kit_est="1.5")
        for index in range(41)
    ),
    *[deal(1, sale_price=0.004)] * 2,
    *(
        deal(entity_id, "SHRINKS", f"2023-0{entity_id}-01", sale_price=entity_id)
        for entity_id in (2, 3)
    ),
    deal(4, "GROWS", "2022-01-01", sale_price=4),
    *(deal(entity_id, None, sale_price=entity_id) for entity_id in (5, 6)),
    deal(7, sold=None),
    deal(8, "GROWS", None),
    deal(None, sale_price=9),
]
FEED = [
    *[make_change(1, 0, deal(1, sale_price=0.002))] * 2,
    make_change(2, 1, deal(None, sale_price=10)),
    make_deletion(3, 25, 2),
    make_change(4, 26, deal(8, "GROWS", "2025-05-05", sale_price=8)),
    make_change(5, 2, deal(2, "SHRINKS", sale_price=99), delay=55),
    make_change(6, 56, deal(9, "HOME", sale_price=9)),
    make_change(7, 57, deal(None, sale_price=11)),
]


def write_source(source_dir, tracker_table, changes):
    pq.write_table(tracker_table, f"{source_dir}/deal_tracker.parquet")
    pq.write_table(
        make_arrow_table(changes, CHANGES), f"{source_dir}/tracker_changes.parquet"
    )


def test_unchanged_rows_are_written_once_and_unreferenced_data_is_deleted(
    spark, folder
):
    n_deals, output_dir = 5000, f"{folder}/out"
    tracker_table = make_arrow_table(
        (deal(entity_id, sale_price=1) for entity_id in range(n_deals)), TRACKER
    )
    write_source(
        folder,
        tracker_table,
        [make_change(1, 0, deal(1, sale_price=11)), make_deletion(2, 30, 2)],
    )
    with counting_rows(spark) as row_counts:
        housekeeping.publish_month_ends(spark, folder, output_dir, keep=1)
    # Each deal is written once to the snapshot and once per view to the facts table.
    assert 3 * n_deals <= row_counts["written"] < 3.1 * n_deals

    assert collect_sorted_rows(housekeeping.build_release_log(spark, output_dir)) == [
        (1, None, False, 5000, 192, 10000, 5000),
        (2, "2026-08", False, 5000, 192, 10000, 5010),
        (3, "2026-09", True, 4999, 192, 9998, 5009),
    ]
    for release in (
        refresh.open_snapshot(spark, output_dir),
        Publication.open(spark, output_dir).release,
    ):
        stored_dirs = {
            f"data/{path.name}" for path in Path(release.folder, "data").iterdir()
        }
        assert stored_dirs == {
            path for table in release.tables.values() for path in table.folders
        }

    refreshed = refresh.full_refresh(spark, folder, output_dir)
    assert collect_sorted_rows(refreshed.facts().groupBy().sum("revenue")) == [
        (2 * n_deals,)
    ]


def test_each_release_in_series_matches_full_rebuild(spark, folder):
    output_dir = f"{folder}/out"
    tracker_df = make_tracker_df(spark, DEALS)
    changes_df = make_changes_df(spark, FEED)
    write_source(folder, make_arrow_table(DEALS, TRACKER), FEED)
    housekeeping.publish_month_ends(spark, folder, output_dir, keep=4, policy=POLICY)

    regions, facts_files = [], []
    for release_number, as_of in enumerate(
        ["2026-07", "2026-08", "2026-09", "2026-10"], start=1
    ):
        received_df = changes_df.where(received_before(as_of, months_later=1))
        rebuilt_ledger = Ledger.from_tracker(
            merge_changes(tracker_df, received_df).drop("change_id"), POLICY
        )
        snapshot_df = refresh.open_snapshot(spark, output_dir, release_number).read(
            "deals"
        )
        publication = Publication.open(spark, output_dir, release_number)
        for actual_df, expected_df in [
            (snapshot_df, rebuilt_ledger.deals),
            (publication.statement(), rebuilt_ledger.statement()),
            (publication.facts(), rebuilt_ledger.facts()),
        ]:
            assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
                expected_df.dtypes,
                collect_sorted_rows(expected_df),
            )
        regions.append(
            [
                name
                for (name,) in collect_sorted_rows(
                    publication.region_entries(), "region"
                )
            ]
        )
        facts_files.append(set(publication.facts().inputFiles()))

    assert regions == [
        ["HOME", "NORTH", "Other", "SHRINKS", "Total"],
        ["HOME", "NORTH", "Other", "SHRINKS", "Total"],
        ["GROWS", "HOME", "NORTH", "Other", "Total"],
        ["GROWS", "NORTH", "Other", "Total"],
    ]
    assert set.intersection(*facts_files)


def test_series_handles_all_or_no_rows_shared(spark, folder):
    tracker_table = make_arrow_table(
        (deal(entity_id, sale_price=1) for entity_id in range(4)), TRACKER
    )
    write_source(folder, tracker_table, [make_deletion(1, 0, 99)])
    for threshold in (1, 5):
        output_dir = f"{folder}/{threshold}"
        policy = Policy(min_rows_per_region=threshold)
        housekeeping.publish_month_ends(spark, folder, output_dir, policy=policy)
        assert collect_sorted_rows(
            housekeeping.build_release_log(spark, output_dir)
        ) == [
            (1, None, True, 4, 192, 8, 4),
            (2, "2026-08", True, 4, 192, 8, 4),
        ]


def test_series_can_start_mid_feed_for_large_tracker(spark, as_if_large):
    tracker_df = make_tracker_df(spark, DEALS)
    changes_df = make_changes_df(spark, FEED)
    months = ["2026-09", "2026-10"]
    shared, remaining_df, series_changes_df = split_series(
        tracker_df, changes_df, months, POLICY
    )
    for as_of in months:
        snapshot_df = shared.rows.unionByName(
            tracker_as_of(remaining_df, series_changes_df, as_of)
        )
        assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(
            tracker_as_of(tracker_df, changes_df, as_of)
        )


def test_high_change_volume_or_column_type_change_starts_new_series(spark):
    tracker_df = make_tracker_df(spark, [deal()] * 40)
    changes_df = make_changes_df(spark, FEED)
    change_counts = {None: 0, "2026-08": 6, "2026-09": 4, "2026-10": 1, "2026-11": 10}
    _, august, september, october, november = change_counts
    assert plan_series(tracker_df, changes_df, change_counts) == [
        [None, august, september],
        [october, november],
    ]
    # Changes in a series' first month belong to its initial state, so they do not count toward the limit.
    int_key_df = tracker_df.withColumn("entity_id", tracker_df.entity_id.cast("int"))
    assert plan_series(int_key_df, changes_df, change_counts) == [
        [None],
        [august, september, october],
        [november],
    ]
    assert plan_series(tracker_df, changes_df, {}) == []
