"""Tests for schema evolution across Parquet files and schema drift in delivered files."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from marginbook import Ledger, Warehouse
from marginbook.errors import MissingColumnsError
from marginbook.operators.drift import profile_field_types
from marginbook.sources.schemas import EXPORT_LINES, TRACKER
from marginbook.sources.tables import read_tracker, summarize_file_schemas
from tests.building import (
    make_arrow_table,
    deal,
    collect_sorted_rows,
    make_tracker_file,
)

parametrize_file_order = pytest.mark.parametrize(
    "names", [("a", "b"), ("b", "a")], ids="".join
)


def write_files(folder, names, tables):
    for name, table in zip(names, tables, strict=True):
        path = Path(folder, "deal_tracker.parquet", f"{name}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, path)


@parametrize_file_order
def test_estimate_falls_back_only_for_files_missing_the_column(spark, folder, names):
    old_file = make_tracker_file(
        deal(1, holding_admin_acc=1), without=["holding_admin_est"]
    )
    new_file = make_tracker_file(deal(2, holding_admin_acc=20, holding_admin_est=300))
    write_files(folder, names, [old_file, new_file])

    warehouse = Warehouse(path=f"{folder}/deal_tracker.parquet")
    for ledger in (
        Ledger.open(spark, folder),
        Ledger.from_tracker(warehouse.read(spark)),
    ):
        totals_df = ledger.statement(["holding"]).where("is_total")
        assert collect_sorted_rows(totals_df, "view", "holding") == [
            ("accounting", -21),
            ("synthetic", -301),
        ]


def test_error_names_required_column_missing_from_all_files(spark, folder):
    files = [
        make_tracker_file(deal(), ["alarms_acc"]),
        make_tracker_file(deal(), ["alarms_acc", "lender"]),
    ]
    write_files(folder, "ab", files)
    with pytest.raises(MissingColumnsError, match="columns alarms_acc$"):
        Ledger.open(spark, folder).statement()


@parametrize_file_order
def test_column_names_are_case_insensitive(spark, folder, names):
    files = [
        make_tracker_file(deal(1), Alarms_Est=5.0),
        make_tracker_file(deal(2, alarms_est=7)),
    ]
    write_files(folder, names, files)
    tracker_df = read_tracker(spark, folder)
    assert sorted(tracker_df.columns) == sorted(TRACKER.names)
    assert collect_sorted_rows(tracker_df, "entity_id", "alarms_est") == [
        (1, 5),
        (2, 7),
    ]


@pytest.mark.parametrize(
    "names", [("year=1/a [1]", "year=2/b"), ("year=2/b", "year=1/a [1]")]
)
def test_retyped_columns_are_cast_to_declared_schema(spark, folder, names):
    retyped_file = make_tracker_file(
        deal(),
        entity_id=pa.scalar(1, pa.int32()),
        invoice_date=datetime(2024, 3, 5, 10),
        funding_date=None,
        sale_price=" 1.25E+03 ",
        buy_price="N/A",
        alarms_acc=Decimal("0.1234"),
        remodel_kit_est=7.5,
        note=17,
    )
    conforming_row = deal(
        2, sale_price=9, buy_price=8, funding_date=date(2023, 1, 1), remodel_kit_est="x"
    )
    write_files(
        folder, names, [retyped_file, make_tracker_file(conforming_row, note="hello")]
    )

    tracker_df = read_tracker(spark, folder)
    assert (
        tracker_df.select(TRACKER.names).schema.simpleString() == TRACKER.simpleString()
    )
    amount_exprs = [
        "sale_price",
        "isnan(buy_price) AS is_junk",
        "alarms_acc",
        "remodel_kit_est",
    ]
    result_df = tracker_df.selectExpr(
        "entity_id", "invoice_date", "funding_date", *amount_exprs, "note"
    )
    assert collect_sorted_rows(result_df) == [
        (1, date(2024, 3, 5), None, 1250, True, 0.1234, "7.5", "17"),
        (2, date(2024, 1, 15), date(2023, 1, 1), 9, False, None, "x", "hello"),
    ]
    assert collect_sorted_rows(tracker_df, "year") == [(1,), (2,)]


@pytest.mark.parametrize("junk", ["2024-02-30", 45000])
def test_invalid_date_in_retyped_file_raises(spark, folder, junk):
    write_files(
        folder,
        "ab",
        [make_tracker_file(deal()), make_tracker_file(deal(), invoice_date=junk)],
    )
    with pytest.raises(PySparkException, match=f"invoice_date is not a date: {junk}"):
        read_tracker(spark, folder).select("invoice_date").collect()


def test_schema_summary_lists_missing_retyped_and_extra_columns(spark, folder):
    drifted_file = make_tracker_file(
        deal(), ["alarms_est"], sale_price="1", note="hello"
    )
    write_files(folder, "abc", [drifted_file, make_tracker_file(deal()), drifted_file])
    schemas_df = summarize_file_schemas(spark, folder, "deal_tracker")
    assert [
        (Path(first_file).name, *rest)
        for first_file, *rest in collect_sorted_rows(schemas_df)
    ] == [
        ("a.parquet", 2, ["alarms_est"], ["sale_price string"], ["note"]),
        ("b.parquet", 1, [], [], []),
    ]


def test_type_profile_counts_each_record_once_per_field_in_its_file(spark):
    # Synthetic payloads with escape sequences, duplicate keys and malformed JSON.
    payloads = {
        "a": [
            '{"sale_price": 12, "buy_price": -1e999, "region": "", "lender": null, "Region": 1}',
            '{"sale_price": "12", "re\\u0067ion": "say \\"1\\\\", "lender": {"region": 1}}',
            '{"entity_id": "TMP", "sale_price": true, "x": 1, "x": [1], "": null}',
            '{"sale_price": 1',
        ],
        "b": ["{}", '{"region": "%s"}' % ("\\n" * 50_000)],
        "broken": [None, "[]", "{} {}"],
    }
    rows = [
        {"file_name": name, "payload": text}
        for name in payloads
        for text in payloads[name]
    ]
    profile = collect_sorted_rows(
        profile_field_types(spark.createDataFrame(make_arrow_table(rows, EXPORT_LINES)))
    )
    assert [row for row in profile if row[-1] != "absent"] == [
        ("a", "", 3, 0, 0, 0, "unknown"),
        ("a", "Region", 2, 1, 0, 0, "unknown"),
        ("a", "buy_price", 2, 1, 0, 0, "ok"),
        ("a", "entity_id", 2, 0, 1, 0, "ok"),
        ("a", "lender", 2, 0, 0, 1, "ok"),
        ("a", "region", 1, 0, 2, 0, "ok"),
        ("a", "sale_price", 0, 1, 1, 1, "mixed"),
        ("a", "x", 2, 0, 0, 1, "unknown"),
        ("b", "region", 1, 0, 1, 0, "ok"),
    ]
    assert len(profile) == 2 * len(TRACKER) + 3
    assert ("b", "lender", 2, 0, 0, 0, "absent") in profile
