"""Tests for streaming landing files with schema drift and varying directory layouts."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marginbook.sources.releases import Release
from marginbook.sources.schemas import TRACKER
from marginbook.streaming.landing import LandingZone, read_landing_stream
from marginbook.streaming.runner import apply_batches
from marginbook.streaming.statement import keep_statement
from tests.building import deal, collect_sorted_rows, make_tracker_file

OLD_SCHEMA_FILE = make_tracker_file(
    deal(1, sale_price=100, holding_admin_acc=1), without=["holding_admin_est"]
)
CURRENT_SCHEMA_FILE = make_tracker_file(
    deal(2, sale_price=200, holding_admin_acc=2, holding_admin_est=30)
)
CHANGED_TYPES_FILE = make_tracker_file(
    deal(holding_admin_acc=400),
    entity_id=pa.scalar(3, pa.int32()),
    invoice_date=datetime(2024, 1, 5, 10),
    Sale_Price=" 1.25E+03 ",
    holding_admin_est="N/A",
    remarks="made up",
)


@pytest.fixture
def landing(folder):
    path = Path(folder, "landing")
    path.mkdir()
    return str(path)


def write_landing_files(landing_dir, tables):
    """Write Parquet files with increasing modification times to simulate arrival order."""
    for name, table in tables.items():
        path = Path(landing_dir, f"{name}.parquet")
        path.parent.mkdir(exist_ok=True)
        pq.write_table(table, path)
        arrival_time = path.stat().st_mtime + len(
            list(Path(landing_dir).rglob("*.parquet"))
        )
        os.utime(path, (arrival_time, arrival_time))


def collect_new_batches(
    source,
    folder,
    inspect_batch=lambda batch_df: collect_sorted_rows(batch_df, "entity_id"),
):
    """Return the ``inspect_batch`` result for each micro-batch not yet applied to ``folder``."""
    results = []

    def process_batch(draft, batch_df):
        results.append(inspect_batch(batch_df))
        return draft

    apply_batches(source, folder, process_batch, every=None).awaitTermination()
    return results


def test_statement_aggregates_files_with_schema_drift(spark, landing, folder):
    write_landing_files(
        landing,
        {"a": OLD_SCHEMA_FILE, "b": CHANGED_TYPES_FILE, "c": CURRENT_SCHEMA_FILE},
    )
    keep_statement(LandingZone(spark, landing, TRACKER), folder).awaitTermination()
    totals_df = Release.latest(spark, folder).read("statement").where("is_total")
    assert collect_sorted_rows(
        totals_df, "view", "month", "revenue", "holding_admin"
    ) == [
        ("accounting", "2024-01", 1550, -403),
        ("synthetic", "2024-01", 1550, -431),
    ]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_rows_and_schema_are_independent_of_batch_size(
    spark, landing, folder, files_per_batch
):
    write_landing_files(
        landing,
        {
            "a [1] 50%": CHANGED_TYPES_FILE,
            "b": OLD_SCHEMA_FILE,
            "c": CURRENT_SCHEMA_FILE,
        },
    )

    def check_schema_and_collect(batch_df):
        assert batch_df.schema.simpleString() == TRACKER.simpleString()
        return collect_sorted_rows(batch_df, "entity_id", "sale_price")

    batches = collect_new_batches(
        LandingZone(spark, landing, TRACKER, files_per_batch),
        folder,
        check_schema_and_collect,
    )
    assert len(batches) == 3 // files_per_batch
    assert sorted(sum(batches, [])) == [(1, 100), (2, 200), (3, 1250)]


def test_stream_resumes_from_failed_file_after_type_mismatch(spark, landing, folder):
    write_landing_files(landing, {"a": CURRENT_SCHEMA_FILE, "b": CHANGED_TYPES_FILE})
    with pytest.raises(StreamingQueryException):
        collect_new_batches(
            read_landing_stream(spark, landing, TRACKER, files_per_batch=1), folder
        )
    assert collect_new_batches(LandingZone(spark, landing, TRACKER), folder) == [[(3,)]]


def test_batch_fails_until_each_required_column_exists_in_some_file(
    spark, landing, folder
):
    source = LandingZone(spark, landing, TRACKER)
    assert collect_new_batches(source, folder) == []
    write_landing_files(
        landing,
        {"a": make_tracker_file(deal(1), without=["alarms_acc", "listed_date"])},
    )
    with pytest.raises(
        StreamingQueryException, match=r"lacks the columns alarms_acc\s"
    ):
        collect_new_batches(source, folder)
    assert not Release.latest(spark, folder).number
    write_landing_files(landing, {"b": CURRENT_SCHEMA_FILE})
    assert collect_new_batches(source, folder) == [[(1,)], [(2,)]]


def test_invalid_id_fails_without_publishing(spark, landing, folder):
    write_landing_files(landing, {"a": make_tracker_file(deal(), entity_id="TMP-17")})
    with pytest.raises(
        StreamingQueryException, match="entity_id is not a bigint: TMP-17"
    ):
        collect_new_batches(LandingZone(spark, landing, TRACKER), folder)
    assert not Release.latest(spark, folder).number


def test_partition_values_are_read_without_type_inference(spark, landing, folder):
    write_landing_files(
        landing, {"region=007/a": make_tracker_file(deal(), without=["region"])}
    )
    original_conf = spark.conf.getAll
    source = LandingZone(spark, landing, TRACKER)
    assert collect_new_batches(
        source, folder, lambda batch_df: collect_sorted_rows(batch_df, "region")
    ) == [[("007",)]]
    assert spark.conf.getAll == original_conf


def test_zero_row_and_zero_byte_files_add_no_rows(spark, landing, folder):
    Path(landing, "empty.parquet").touch()
    write_landing_files(
        landing, {"a": CURRENT_SCHEMA_FILE[:0], "b": CURRENT_SCHEMA_FILE}
    )
    assert sum(
        collect_new_batches(
            LandingZone(spark, landing, TRACKER, files_per_batch=1), folder
        ),
        [],
    ) == [(2,)]


def test_batch_scan_prunes_unused_columns(spark, landing, folder):
    write_landing_files(landing, {"a": CURRENT_SCHEMA_FILE})

    def get_physical_plan(batch_df):
        return (
            batch_df.select("entity_id")._jdf.queryExecution().executedPlan().toString()
        )

    (plan,) = collect_new_batches(
        LandingZone(spark, landing, TRACKER), folder, get_physical_plan
    )
    assert "ReadSchema: struct<entity_id:bigint>" in plan
