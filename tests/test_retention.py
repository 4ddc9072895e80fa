"""Test that release cleanup does not affect readers, writers or data written by other runs."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest

from marginbook import Publication
from marginbook.cli import main
from marginbook.errors import (
    ConcurrentWriteError,
    MissingInputError,
    RetiredReleaseError,
)
from marginbook.jobs import housekeeping, refresh
from marginbook.sources import files, ownership, retention
from marginbook.sources.releases import Release, publish_table
from marginbook.sources.schemas import CHANGES, TRACKER
from tests.building import (
    make_arrow_table,
    make_change,
    deal,
    make_deletion,
    collect_sorted_rows,
)


def get_stored_release_numbers(folder):
    """Return the release number of each data directory, in ascending order."""
    return sorted(int(path.name[:8]) for path in Path(folder, "data").iterdir())


def publish_numbers(spark, folder, *row_counts):
    return [
        publish_table(spark.range(0, n_rows, 1, 1), folder, "numbers")
        for n_rows in row_counts
    ]


def test_cleanup_keeps_latest_releases_readable(spark, folder):
    published_dfs = []
    for n_rows in range(1, 11):
        published_dfs += publish_numbers(spark, folder, n_rows)
        retention.clean_up(spark, folder, keep=3)
    assert get_stored_release_numbers(folder) == [8, 9, 10]
    assert [df.count() for df in published_dfs[-3:]] == [8, 9, 10]

    assert "numbers" in Release.recorded(spark, folder, 7).tables
    with pytest.raises(RetiredReleaseError, match="release 7 .* has been retired"):
        Release.numbered(spark, folder, 7)
    with pytest.raises(MissingInputError, match="there is no release 11"):
        Release.numbered(spark, folder, 11)
    with pytest.raises(ValueError, match="newest release has to be kept"):
        retention.clean_up(spark, folder, keep=0)
    assert retention.clean_up(spark, folder, keep=5) == retention.CleanupResult([], [])


def test_cleanup_keeps_in_progress_writes_and_deletes_abandoned_writes(spark, folder):
    publish_numbers(spark, folder, 1)
    base_release = Release.latest(spark, folder)
    base_release.with_table("abandoned", spark.range(2))
    pending_release = base_release.with_more_rows("numbers", spark.range(3))
    assert retention.clean_up(spark, folder, keep=1).freed == []

    published = pending_release.publish()
    (deleted_path,) = retention.clean_up(spark, folder, keep=1).freed
    assert "-abandoned-" in Path(deleted_path).name
    assert (get_stored_release_numbers(folder), published.read("numbers").count()) == (
        [1, 2],
        4,
    )


def test_cleanup_deletes_replaced_partitions_and_stale_reads_fail(spark, folder):
    df = spark.range(0, 6, 1, 1).selectExpr(
        "id", "string(id % 2) AS view", "id % 3 AS month"
    )
    layout = {"partition_by": ["view", "month"]}
    first = Release.latest(spark, folder).with_parts("facts", df, **layout).publish()
    second = first.with_parts(
        "facts", df.where("id = 1"), lambda month: month == 1, **layout
    )
    second = second.publish()
    assert len(retention.clean_up(spark, folder, keep=1).freed) == 2

    remaining_partitions = {
        path.name for path in Path(folder).glob("data/00000001-*/*/month=*")
    }
    assert remaining_partitions == {"month=0", "month=2"}
    assert collect_sorted_rows(second.read("facts"), "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    with pytest.raises(RetiredReleaseError):
        first.read("facts")


def test_interrupted_cleanup_completes_on_next_run(spark, folder):
    def raise_interrupted(name):
        raise InterruptedError

    publish_numbers(spark, folder, 1, 2, 3)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ownership, "remove_own", raise_interrupted)
        retention.clean_up(spark, folder, keep=1)
    assert [
        release.number for release in retention.list_retained_releases(spark, folder)
    ] == [3]
    assert len(retention.clean_up(spark, folder, keep=1).freed) == 2
    assert get_stored_release_numbers(folder) == [3]


def test_cleanup_reports_but_never_deletes_data_from_other_processes(
    spark, folder, capsys
):
    publish_numbers(spark, folder, 1, 2)
    unowned_dir = Path(folder, "data", "00000001-numbers-elsewhere")
    shutil.copytree(min(Path(folder, "data").iterdir()), unowned_dir)
    result = retention.clean_up(spark, folder, keep=1)
    assert (len(result.freed), result.left) == (1, [str(unowned_dir)])

    assert main(["clean-up", folder, "--keep", "1"]) == 0
    assert str(unowned_dir) in capsys.readouterr().out
    assert list(unowned_dir.glob("*.parquet"))


def test_exactly_one_concurrent_writer_commits(spark, folder, monkeypatch):
    n_writers, original_claim = 6, files._claim
    barrier = Barrier(n_writers, timeout=60)

    def claim_after_barrier(*args):
        barrier.wait()
        return original_claim(*args)

    def try_publish(base_release, writer_id):
        try:
            return base_release.with_notes(writer=writer_id).publish()
        except ConcurrentWriteError:
            return None

    monkeypatch.setattr(files, "_claim", claim_after_barrier)
    with ThreadPoolExecutor(n_writers) as pool:
        for _ in range(25):
            base_releases = [Release.latest(spark, folder)] * n_writers
            committed = list(
                filter(None, pool.map(try_publish, base_releases, range(n_writers)))
            )
            assert committed == [Release.latest(spark, folder)]
    assert len(list(Path(folder, "releases").iterdir())) == 25


def test_month_end_publishing_resumes_and_keeps_retired_releases_in_log(spark, folder):
    output_dir = f"{folder}/out"
    deals = [deal(1, sale_price=1), deal(2, sale_price=20), deal(3, sold=None)]
    change_events = [
        make_change(1, 0, deal(1, sold="2024-02-01", sale_price=300.005)),
        make_deletion(2, 0, 2, 30),
    ]
    pq.write_table(make_arrow_table(deals, TRACKER), f"{folder}/deal_tracker.parquet")
    for received_events in (change_events[:1], change_events):
        pq.write_table(
            make_arrow_table(received_events, CHANGES),
            f"{folder}/tracker_changes.parquet",
        )
        housekeeping.publish_month_ends(spark, folder, output_dir, keep=2)

    release_log = collect_sorted_rows(housekeeping.build_release_log(spark, output_dir))
    assert [(*fields, str(margin)) for *fields, margin in release_log] == [
        (1, None, False, 3, 192, 4, "21.00"),
        (2, "2026-08", True, 3, 384, 4, "320.01"),
        (3, "2026-09", True, 2, 192, 2, "300.01"),
    ]
    assert get_stored_release_numbers(f"{output_dir}/snapshot") == [2, 3]
    assert set(get_stored_release_numbers(f"{output_dir}/publication")) == {2, 3}
    assert Publication.open(spark, output_dir, 2).axis == ["2024-01", "2024-02"]
    for open_release in (Publication.open, refresh.open_snapshot):
        with pytest.raises(RetiredReleaseError):
            open_release(spark, output_dir, 1)
