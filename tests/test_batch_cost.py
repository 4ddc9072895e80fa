"""Tests that the cost of a batch stays constant when the stored data grows tenfold."""

import pytest
from pyspark.sql import functions as F

from marginbook.jobs import episodes, incremental
from marginbook.operators.joins import LookupTable
from marginbook.sources import keyed
from marginbook.sources.releases import Release
from marginbook.sources.scratch import materialize
from tests.building import make_change, make_changes_df, deal, collect_sorted_rows
from tests.measuring import counting_rows

SIZES = (4_000, 40_000)


def generate_changes(spark, n_homes, day, **fields):
    """Generate one change per entity ID from 1 to ``n_homes``. Odd IDs get a unique region label."""
    entity_id = F.col("entity_id")
    template_df = make_changes_df(spark, [make_change(0, day, deal(**fields))])
    changes_df = template_df.withColumn(
        "entity_id", F.explode(F.sequence(F.lit(1), F.lit(n_homes)))
    )
    region = F.when(entity_id % 2 == 0, F.col("region")).otherwise(
        entity_id.cast("string")
    )
    id_columns = {
        "entity_id": entity_id.cast("long"),
        "change_id": entity_id.cast("long") + day * 10**6,
    }
    return materialize(changes_df.withColumns({**id_columns, "region": region}))


def assert_constant_cost(small_run, large_run, *metrics):
    assert all(0 < large_run[name] <= 1.05 * small_run[name] for name in metrics), (
        small_run,
        large_run,
    )


def test_lookup_reads_only_matching_row_groups(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed, "_ROWS_PER_FILE", 15_000)
    table = keyed.KeyedTable("counts", "label", rows_per_group=100)
    keys = LookupTable(
        spark.createDataFrame([("7",), ("3999",), ("new",)], ["label"]).coalesce(1)
    )
    for size in SIZES:
        labels_df = spark.range(size).selectExpr("string(id) AS label", "id AS count")
        draft = table.append(Release.latest(spark, f"{folder}/{size}"), labels_df, size)
        draft = table.append(draft, labels_df.where("count = 7"), 1)
        with counting_rows(spark) as metrics:
            assert collect_sorted_rows(table.fetch(draft, keys)) == [
                ("3999", 3999),
                ("7", 7),
                ("7", 7),
            ]
        assert metrics["read"] <= 2 * 100 + 1 + 2 * keys.n_rows
    assert table.fetch(draft, LookupTable(keys.table.limit(0))).isEmpty()


def test_incremental_refresh_cost_is_independent_of_table_size(spark, folder):
    batch_df = generate_changes(spark, 1000, day=2, sale_price=3)
    costs = []
    for size in SIZES:
        tracker_df = generate_changes(spark, size, day=1, sale_price=1)
        incremental.refresh_incrementally(
            tracker_df, batch_df.limit(0), f"{folder}/{size}"
        )
        with counting_rows(spark) as metrics:
            release = incremental.refresh_incrementally(
                tracker_df, batch_df, f"{folder}/{size}"
            )
        costs.append(metrics)
        totals_df = release.read("statement").where("is_total")
        assert (
            collect_sorted_rows(totals_df, "units", "revenue")
            == [(size, size + 2000)] * 2
        )
    assert_constant_cost(*costs, "written", "shuffled")


@pytest.mark.parametrize("job", ["episodes", "latest versions"])
def test_cost_of_updating_existing_keys_is_independent_of_state_size(
    spark, folder, job
):
    def apply_changes(draft, changes_df):
        if job == "episodes":
            return episodes.add_changes(draft, changes_df)
        draft, deltas_df = incremental.upsert_changes(draft, changes_df)
        materialize(deltas_df.select("entity_id", "sign"))
        return draft

    batch_df = generate_changes(spark, 1000, day=2)
    costs = []
    for size in SIZES:
        initial_df = generate_changes(spark, size, day=1, alarms_acc=-1)
        draft = apply_changes(Release.latest(spark, f"{folder}/{size}"), initial_df)
        with counting_rows(spark) as metrics:
            apply_changes(draft, batch_df)
        costs.append(metrics)
    assert_constant_cost(*costs, "written", "shuffled")
