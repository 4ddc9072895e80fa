"""Tests for releases, refreshes and other batch jobs, including crash recovery and idempotency."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marginbook import Ledger, Policy, Publication
from marginbook.chart import LINES
from marginbook.errors import (
    ConcurrentWriteError,
    MissingColumnsError,
    MissingInputError,
    PartialPublicationError,
)
from marginbook.functions.money import cast_amounts_to_double
from marginbook.jobs import outbox, refresh, tracker
from marginbook.operators.columnar import pack_facts, unpack_facts
from marginbook.plans import drill, requests, statement
from marginbook.sources import releases
from marginbook.sources.releases import Release, publish_table
from marginbook.sources.retention import find_unused_folders
from marginbook.sources.schemas import TRACKER
from tests.building import (
    make_arrow_table,
    make_change,
    make_changes_df,
    deal,
    make_deletion,
    make_ledger,
    collect_sorted_rows,
    make_tracker_df,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def get_input_files(df):
    return {row[0] for row in df.select(F.input_file_name()).collect()}


def write_tracker(folder, deals, without=()):
    pq.write_table(
        make_arrow_table(deals, TRACKER).drop(without), f"{folder}/deal_tracker.parquet"
    )


def test_release_is_not_visible_until_published(spark, folder):
    first_release = (
        Release.latest(spark, folder).with_table("numbers", spark.range(1)).publish()
    )
    draft = first_release.with_table("numbers", spark.range(2)).with_table(
        "more", spark.range(3)
    )
    assert Release.latest(spark, folder) == first_release

    draft.publish()
    assert Release.latest(spark, folder).read("numbers").count() == 2
    assert first_release.read("numbers").count() == 1


def test_parallel_steps_merge_results_and_propagate_failures(spark, folder):
    base_release = (
        Release.latest(spark, folder)
        .with_table("old", spark.range(1))
        .with_notes(a=1, b=1)
    )
    draft = base_release.with_each(
        lambda draft: draft.with_table("old", spark.range(2)).with_notes(a=2),
        lambda draft: draft.with_table("new", spark.range(3)),
    )
    assert {name: draft.read(name).count() for name in draft.tables} == {
        "old": 2,
        "new": 3,
    }
    assert draft.notes == {"a": 2, "b": 1}
    with pytest.raises(SimulatedCrash):
        base_release.with_each(lambda draft: draft, stop)


def test_rejects_second_concurrent_writer(spark, folder):
    base_release = Release.latest(spark, folder)
    base_release.with_notes(writer="first").publish()
    with pytest.raises(ConcurrentWriteError):
        base_release.with_notes(writer="second").publish()
    assert Release.latest(spark, folder).notes == {"writer": "first"}


def test_only_superseded_folders_are_listed_for_cleanup(spark, folder):
    oldest_df, *_ = [publish_table(spark.range(1), folder, "numbers") for _ in range(3)]
    (unused_folder,) = find_unused_folders(spark, folder, keep=2)
    assert all(unused_folder in path for path in oldest_df.inputFiles())


def test_compaction_skips_previously_compacted_folders(spark, folder, monkeypatch):
    monkeypatch.setattr(releases, "_COMPACT_AFTER_APPENDS", 2)
    draft = Release.latest(spark, folder)
    for number in range(7):
        draft = draft.with_more_rows("numbers", spark.range(number, number + 1))
        draft = draft.compacted("numbers")
    assert list(draft.tables["numbers"].merges.values()) == [2, 1]
    assert len(draft.tables["numbers"].folders) == 3
    assert collect_sorted_rows(draft.publish().read("numbers")) == [
        (number,) for number in range(7)
    ]


def test_append_merges_new_columns_into_schema(spark, folder):
    draft = Release.latest(spark, folder).with_more_rows("rows", spark.range(1))
    draft = draft.with_more_rows(
        "rows", spark.range(1, 2).withColumn("late", F.lit("new"))
    )
    assert collect_sorted_rows(draft.read("rows")) == [(0, None), (1, "new")]


def test_missing_inputs_raise_actionable_errors(spark, catalog, folder):
    with pytest.raises(MissingInputError, match="run the extract first"):
        refresh.refresh(spark, folder, catalog)
    with pytest.raises(MissingInputError, match="run a refresh first"):
        Publication.open(spark, folder)
    with pytest.raises(MissingInputError, match="deal_tracker"):
        Ledger.open(spark, folder)


def test_failed_refresh_publishes_nothing_and_resumes_from_snapshot(
    spark, small, folder
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Release, "with_parts", stop)
        refresh.full_refresh(spark, small, folder)
    with pytest.raises(MissingInputError):
        Publication.open(spark, folder)

    publication = refresh.full_refresh(spark, small, folder)
    assert refresh.open_snapshot(spark, folder).number == 1
    assert publication.run["source"] == small
    assert publication.facts().count() == 2 * publication.run["included_rows"]
    partition_files = get_input_files(
        publication.facts(["synthetic"], [publication.axis[-1]])
    )
    assert all(
        f"view=synthetic/month={publication.axis[-1]}" in path
        for path in partition_files
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "refresh", stop)
        refresh.full_refresh(spark, small, folder)
    assert refresh.open_snapshot(spark, folder).number == 2
    assert Publication.open(spark, folder).release == publication.release


def test_refresh_rereads_source_after_schema_fix_or_new_rows(spark, folder):
    output_dir = f"{folder}/out"
    write_tracker(folder, [deal(1)], without=["alarms_acc"])
    with pytest.raises(MissingColumnsError, match="alarms_acc"):
        refresh.full_refresh(spark, folder, output_dir)

    write_tracker(folder, [deal(1)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "refresh", stop)
        refresh.full_refresh(spark, folder, output_dir)
    assert refresh.open_snapshot(spark, output_dir).number == 1

    write_tracker(folder, [deal(1), deal(2)])
    run = refresh.full_refresh(spark, folder, output_dir).run
    assert (run["included_rows"], run["cohort_basis"], run["unit"]) == (
        2,
        "invoice_date",
        "ones",
    )


def test_partial_publication_cannot_replace_full_publication(spark, small, folder):
    write_tracker(folder, [deal()])
    publication = refresh.publish_statement(spark, folder, folder, with_facts=True)
    with pytest.raises(PartialPublicationError, match="regions and statement"):
        refresh.publish_facts(Ledger.open(spark, small), folder)
    with pytest.raises(PartialPublicationError, match="facts"):
        refresh.publish_statement(spark, small, folder)
    assert Publication.open(spark, folder).release == publication.release
    page_df = statement.statement_page(spark, small, published=folder)
    assert collect_sorted_rows(page_df.select("month").distinct()) == [("2024-01",)]


def test_drill_down_prunes_partitions_and_flags_wrong_signs_per_line(spark, folder):
    deals = [
        deal(1, sale_price=5, buy_price=9),
        deal(2, sale_price=-3),
        deal(3, sale_price=8),
    ]
    publication = refresh.publish_facts(make_ledger(spark, deals), folder)
    assert publication.facts().columns[4:] == list(LINES)
    for pruned_file in Path(folder).glob(
        "publication/data/*/view=synthetic/*/*.parquet"
    ):
        pruned_file.write_text(
            "made-up damage, which a read of the other view would trip over"
        )

    for line, flagged_ids in [("revenue", [(2,)]), ("contribution_margin", [])]:
        items_df = drill.drill_cell(spark, folder, line=line, published=folder).where(
            "is_total"
        )
        assert items_df.count() == 3
        assert (
            collect_sorted_rows(items_df.where("wrong_sign"), "entity_id")
            == flagged_ids
        )


def test_backfill_keeps_statement_and_catalogs_consistent_with_facts(spark, folder):
    original_deals = [
        deal(1, "NORTH", "2023-12-05", sale_price=1),
        deal(2, "GONE", sale_price=2),
    ]
    write_tracker(folder, original_deals)
    refresh.publish_statement(
        spark, folder, folder, Policy(min_rows_per_region=1), with_facts=True
    )

    late_deals = [deal(3, "NEW", "2024-03-09", sale_price=4)] * 2
    corrected_deals = [
        deal(1, "NORTH", "2023-11-01", sale_price=100),
        *late_deals,
        deal(4, sold=None),
    ]
    publication = refresh.backfill_facts(
        folder, make_ledger(spark, corrected_deals), "2024-01"
    )
    assert publication.axis == ["2023-12", "2024-03"]
    cells_df = publication.statement().where("view = 'accounting' AND NOT is_total")
    fact_totals_df = (
        publication.facts(["accounting"]).groupBy("month", "region").sum("revenue")
    )
    expected = [("2023-12", "NORTH", 1), ("2024-03", "NEW", 8)]
    assert (
        collect_sorted_rows(cells_df, "month", "region", "revenue")
        == collect_sorted_rows(fact_totals_df)
        == expected
    )
    entries = collect_sorted_rows(
        publication.region_entries(), "region_order", "region", "n_rows"
    )
    assert entries == [(1, "NEW", 2), (2, "NORTH", 1), (3, "Total", 3)]
    run = publication.describe().first()
    assert (run.raw_rows, run.included_rows, run.fact_rows) == (4, 3, 6)
    assert (str(run.first_invoice_date), str(run.last_invoice_date)) == (
        "2023-12-05",
        "2024-03-09",
    )


def test_publish_facts_overwrites_all_partitions(spark, folder):
    for sale_date in ("2023-05-01", "2024-01-01"):
        refresh.publish_facts(make_ledger(spark, [deal(sold=sale_date)]), folder)
    assert (
        collect_sorted_rows(Publication.open(spark, folder).facts(), "month")
        == [("2024-01",)] * 2
    )


def test_backfill_preserves_closed_months_and_is_idempotent(spark, folder):
    sale_dates = ["2023-12-01", "2024-01-01", "2024-02-01"]
    refresh.publish_facts(
        make_ledger(
            spark, [deal(sold=sale_date, sale_price=1) for sale_date in sale_dates]
        ),
        folder,
    )
    closed_month_files = get_input_files(
        Publication.open(spark, folder).facts(months=["2023-12"])
    )

    sale_dates[-1] = "2024-03-01"
    corrected_ledger = make_ledger(
        spark, [deal(sold=sale_date, sale_price=2) for sale_date in sale_dates]
    )
    for _ in range(2):
        publication = refresh.backfill_facts(folder, corrected_ledger, "2024-01")
        monthly_revenue = collect_sorted_rows(
            publication.facts(["accounting"]), "month", "revenue"
        )
        assert monthly_revenue == [("2023-12", 1), ("2024-01", 2), ("2024-03", 2)]
        assert closed_month_files <= set(publication.facts().inputFiles())


def test_exported_chunks_are_bounded_aligned_and_round_trip(spark, awkward, folder):
    ledger = Ledger.open(spark, awkward)
    export = refresh.export_chunks(ledger, folder, chunk_rows=7)

    file_contents = (
        path.read_text("utf-8") for path in Path(folder, "data").rglob("*.json")
    )
    chunks = [json.loads(line) for text in file_contents for line in text.splitlines()]
    assert max(len(chunk["entity_ids"]) for chunk in chunks) == 7
    for chunk in chunks:
        arrays = [
            chunk["entity_ids"],
            chunk["regions"],
            chunk["months"],
            *chunk["values"],
        ]
        assert chunk["lines"] == list(LINES)
        assert len({len(array) for array in arrays}) == len(set(chunk["months"])) == 1

    facts_df = cast_amounts_to_double(ledger.facts()).withColumn(
        "entity_id", F.col("entity_id").cast("string")
    )
    assert collect_sorted_rows(
        unpack_facts(export.read("chunks"))
    ) == collect_sorted_rows(facts_df)


def test_pack_facts_fills_missing_lines_with_zeros(spark):
    chunks_df = pack_facts(
        make_ledger(spark, [deal(sale_price=5, buy_price=3)]).facts(["revenue"])
    )
    assert (
        collect_sorted_rows(unpack_facts(chunks_df), "revenue", "purchase_cost")
        == [(5, 0)] * 2
    )


def test_outbox_has_one_message_per_cell_after_rerun(spark, catalog, folder):
    facts_df = make_ledger(spark, [deal(alarms_acc=-3)]).facts(["revenue", "alarms"])
    for _ in range(2):
        outbox.post_monthly_reports(facts_df, catalog.only("alarms"), folder)
    messages_df = Release.latest(spark, folder).read("messages")
    assert collect_sorted_rows(messages_df, "cell_region", "listing") == [
        ("NORTH", "1. 1 3 MXN"),
        ("Total", "1. 1 3 MXN"),
    ]


def test_merge_is_idempotent_and_atomic(spark, folder):
    original_df = make_tracker_df(spark, [deal(1), deal(1), deal(2), deal(None)])
    changes_df = make_changes_df(
        spark, [make_change(8, 0, deal(1, "SOUTH")), make_deletion(9, 0, 2)]
    )
    merged_df = tracker.store_merged(original_df, changes_df, folder)
    assert merged_df.columns == [*TRACKER.names, "change_id"]
    assert collect_sorted_rows(merged_df, "entity_id", "region", "change_id") == [
        (1, "SOUTH", 8),
        (None, "NORTH", None),
    ]
    assert collect_sorted_rows(
        tracker.store_merged(merged_df, changes_df, folder)
    ) == collect_sorted_rows(merged_df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Release, "publish", stop)
        tracker.store_merged(
            merged_df, make_changes_df(spark, [make_deletion(10, 1, 1)]), folder
        )
    assert collect_sorted_rows(
        Release.latest(spark, folder).read("tracker")
    ) == collect_sorted_rows(merged_df)


def test_invalid_rows_are_stored_with_all_columns_and_failed_rules(spark, folder):
    valid_prices = {"sale_price": 2, "sale_price_ex_fee": 2, "buy_price": 1}
    tracker_df = make_tracker_df(
        spark,
        [deal(1, **valid_prices), deal(None, remodel_kit_est="soon", **valid_prices)],
    )
    tracker.review_tracker(tracker_df, folder)
    review_df = Release.latest(spark, folder).read("review")
    assert review_df.columns == [*TRACKER.names, "broken_rules"]
    assert collect_sorted_rows(review_df, "broken_rules") == [
        (["null_id", "unreadable_cost"],)
    ]
    with pytest.raises(MissingColumnsError, match="lender, listed_date"):
        tracker.review_tracker(tracker_df.drop("listed_date", "lender"), folder)


def test_every_drill_request_is_either_answered_or_rejected(spark, small, folder):
    answered_df = requests.answer_drill_requests(spark, small, rejects=folder)
    rejected_df = Release.latest(spark, folder).read("rejects")
    requests_df = spark.read.parquet(f"{small}/report_requests.parquet").where(
        "kind LIKE '%_drill'"
    )
    handled_df = answered_df.select("request_id").union(
        rejected_df.select("request_id")
    )
    assert collect_sorted_rows(handled_df) == collect_sorted_rows(
        requests_df, "request_id"
    )
    assert rejected_df.count() == rejected_df.where("reason IS NOT NULL").count() > 0


@pytest.mark.parametrize("kind", ["statement", "comparison"])
def test_rejects_requests_for_unknown_view(spark, medium, folder, kind):
    getattr(requests, f"answer_{kind}_requests")(spark, medium, rejects=folder)
    requests_df = spark.read.parquet(f"{medium}/report_requests.parquet").where(
        F.col("kind") == kind
    )
    unknown_view_df = requests_df.where("view_name NOT IN ('accounting', 'synthetic')")
    rejected_rows = collect_sorted_rows(
        Release.latest(spark, folder).read("rejects"), "request_id", "reason"
    )
    assert (
        rejected_rows
        == collect_sorted_rows(
            unknown_view_df.selectExpr("request_id", "'unknown_view' AS reason")
        )
        != []
    )
