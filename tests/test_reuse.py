"""Test incremental refresh after tracker file changes, and data skipping in drill-downs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marginbook import Policy, browse
from marginbook.jobs import housekeeping, refresh
from marginbook.sources.schemas import TRACKER
from tests.building import make_arrow_table, deal, make_ledger, collect_sorted_rows
from tests.measuring import counting_rows

TWO_ROW_REGION_POLICY = Policy(min_rows_per_region=2)


@pytest.fixture
def deliver(folder):
    def write_tracker_file(name, *deals):
        path = Path(folder, "deal_tracker.parquet", f"{name}.parquet")
        path.parent.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(deals, TRACKER), path)
        return path

    return write_tracker_file


def collect_revenues(publication):
    revenue_df = (
        publication.facts(["accounting"]).groupBy("month", "region").sum("revenue")
    )
    return collect_sorted_rows(revenue_df)


def test_new_file_rewrites_only_its_months_and_months_with_relabelled_regions(
    spark, folder, deliver
):
    def run_refresh():
        return refresh.full_refresh(
            spark, folder, f"{folder}/out", TWO_ROW_REGION_POLICY
        )

    deliver(
        "closed",
        *[deal(sold=day, sale_price=1) for day in ("2023-01-01", "2025-01-01")],
    )
    deliver(
        "open", deal(2, "SOUTH", "2024-02-01", sale_price=2), deal(3, sold="2024-03-01")
    )
    first = run_refresh()
    deliver("new", deal(4, "SOUTH", "2024-04-01", sale_price=4), deal(5, sold=None))
    second = run_refresh()
    housekeeping.clean_up(spark, f"{folder}/out", keep=1)

    assert second.release.notes["rewritten_months"] == ["2024-02", "2024-04"]
    (initial_dir,) = first.release.tables["facts"].folders
    unchanged_months = ["2023-01", "2024-03", "2025-01"]
    assert second.release.tables["facts"].folders[initial_dir] == unchanged_months
    assert (
        refresh.open_snapshot(spark, f"{folder}/out").last_written("deals").count() == 2
    )

    statement_df = second.statement().where("view = 'accounting' AND NOT is_total")
    assert (
        collect_sorted_rows(statement_df, "month", "region", "revenue")
        == collect_revenues(second)
        == [
            ("2023-01", "NORTH", 1),
            ("2024-02", "SOUTH", 2),
            ("2024-03", "NORTH", 0),
            ("2024-04", "SOUTH", 4),
            ("2025-01", "NORTH", 1),
        ]
    )
    entries = collect_sorted_rows(
        second.region_entries(), "region_order", "region", "n_rows"
    )
    assert entries == [(1, "NORTH", 3), (2, "SOUTH", 2), (3, "Total", 5)]
    assert (second.run["raw_rows"], second.run["excluded_rows"]) == (6, 1)


def test_refresh_detects_modified_and_deleted_files_and_skips_unaffected_files(
    spark, folder, deliver
):
    def run_refresh(policy=TWO_ROW_REGION_POLICY):
        publication = refresh.refresh_facts(spark, folder, f"{folder}/out", policy)
        return (
            publication.release.notes["rewritten_months"],
            collect_revenues(publication)[1:-1],
        )

    deliver("large", *[deal(sold=day) for day in ("2023-01-01", "2025-01-01")] * 1000)
    deliver("edited", deal(1, "SOUTH", "2024-01-01", sale_price=1))
    removed_path = deliver("removed", deal(2, "SOUTH", "2024-02-01", sale_price=2))
    run_refresh()
    assert run_refresh() == ([], [("2024-01", "SOUTH", 1), ("2024-02", "SOUTH", 2)])

    deliver("edited", deal(1, "SOUTH", "2024-03-01", sale_price=3))
    removed_path.unlink()
    with counting_rows(spark) as row_counts:
        publication = refresh.refresh_facts(
            spark, folder, f"{folder}/out", TWO_ROW_REGION_POLICY
        )
    assert publication.release.notes["rewritten_months"] == [
        "2024-01",
        "2024-02",
        "2024-03",
    ]
    assert collect_revenues(publication)[1:-1] == [("2024-03", "Other", 3)]
    # Listing file metadata counts the large file's rows once, without reading any of its columns.
    assert row_counts["read"] < 2200

    assert run_refresh(Policy())[0] == ["2023-01", "2024-03", "2025-01"]


def test_refresh_rebuilds_backfilled_months_from_source_files(spark, folder, deliver):
    deliver("only", deal(sale_price=1))
    refresh.refresh_facts(spark, folder, folder)
    refresh.backfill_facts(folder, make_ledger(spark, [deal(sale_price=2)]), "2024-01")
    assert collect_revenues(refresh.refresh_facts(spark, folder, folder)) == [
        ("2024-01", "Other", 1)
    ]


def test_drill_down_skips_other_regions_within_month_partition(spark, folder, deliver):
    template_df = spark.read.parquet(
        str(deliver("template", deal(holding_admin_acc=1)))
    )
    deals_df = template_df.withColumn(
        "entity_id", F.explode(F.sequence(F.lit(1), F.lit(40_000)))
    )
    deals_df = deals_df.withColumn(
        "region", F.format_string("R%d", F.col("entity_id") % 200)
    )
    deals_df.write.parquet(f"{folder}/source/deal_tracker.parquet")
    publication = refresh.publish_statement(
        spark, f"{folder}/source", folder, with_facts=True
    )

    (month_file,) = Path(folder).glob("publication/data/*/view=accounting/*/*.parquet")
    assert pq.ParquetFile(month_file).num_row_groups == 2
    with counting_rows(spark) as row_counts:
        assert (
            len(
                browse.drill_down(
                    publication, "holding", "2024-01", region="R7"
                ).collect()
            )
            == 200
        )
    assert row_counts["read"] < 6000
