from datetime import date

from marginbook.jobs.ingest import ingest_files
from marginbook.sources.exports import parse_export_lines, read_export_files
from marginbook.sources.schemas import EXPORT_LINES, TRACKER
from tests.building import collect_sorted_rows

# Synthetic payloads, most of them deliberately corrupted.
STATUS_BY_PAYLOAD = {
    ' {"entity_id": "12", "remarks": [1, {}]} ': "ok",
    '{"entity_id": null, "invoice_date": null, "sale_price": "soon", "listed_date": "?"}': "ok",
    '{"entity_id": -9223372036854775808, "invoice_date": "2024-02-29"}': "ok",
    None: "malformed",
    "": "malformed",
    "17": "malformed",
    "null": "malformed",
    '[{"entity_id": 1}]': "malformed",
    '{"entity_id": 1': "malformed",
    '{"entity_id": 1,}': "malformed",
    '{"entity_id": 1}{"entity_id": 2}': "malformed",
    '{"entity_id": 1}]}': "malformed",
    '{}],"reached_end":true}': "malformed",
    '{"entity_id":1}],"x":[': "malformed",
    '{"entity_id":1}],"found":[{"entity_id":2}': "malformed",
    '{"entity_id":1},0]': "malformed",
    '{"entity_id":1} and more': "malformed",
    "{'entity_id': 1}": "malformed",
    '{"unreadable": "just a field"}': "ok",
    '{"region": "bad \\x escape"}': "malformed",
    '{"entity_id": "TMP-17", "invoice_date": ""}': "bad_id",
    '{"entity_id": 9223372036854775808}': "bad_id",
    '{"entity_id": 1.0}': "bad_id",
    '{"invoice_date": ""}': "bad_date",
    '{"invoice_date": "2023-02-29"}': "bad_date",
    '{"invoice_date": "2024-01-01T00:00"}': "bad_date",
}


def test_assigns_parse_status_to_each_line(spark):
    lines = [
        (record_id, "file", payload)
        for record_id, payload in enumerate(STATUS_BY_PAYLOAD)
    ]
    parsed_df = parse_export_lines(spark.createDataFrame(lines, EXPORT_LINES))
    statuses = [
        status for _, status in collect_sorted_rows(parsed_df, "record_id", "status")
    ]
    assert dict(zip(STATUS_BY_PAYLOAD, statuses, strict=True)) == STATUS_BY_PAYLOAD


def test_each_file_is_loaded_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "tables")
    input_dir.mkdir()
    (input_dir / "a.jsonl").write_text(
        '{"entity_id": 1, "invoice_date": "2024-01-02"}\nnot json\n'
    )

    first_release = ingest_files(read_export_files(spark, str(input_dir)), output_dir)
    assert (
        ingest_files(read_export_files(spark, str(input_dir)), output_dir)
        == first_release
    )
    assert first_release.read("deals").columns == [
        "record_id",
        "file_name",
        *TRACKER.names,
    ]

    (input_dir / "b.jsonl").write_text('{"entity_id": 2, "sale_price": " 1.5e1 "}\n')
    second_release = ingest_files(read_export_files(spark, str(input_dir)), output_dir)
    assert collect_sorted_rows(
        second_release.read("deals"), "entity_id", "invoice_date", "sale_price"
    ) == [
        (1, date(2024, 1, 2), None),
        (2, None, 15),
    ]
    quarantined = collect_sorted_rows(
        second_release.read("quarantine"), "file_name", "payload", "reason"
    )
    assert quarantined == [("a.jsonl", "not json", "malformed")]


def test_tracks_files_by_path_and_logs_modified_files(spark, tmp_path, caplog):
    def write_and_ingest(day, entity_id):
        (tmp_path / day).mkdir(exist_ok=True)
        (tmp_path / day / "export.jsonl").write_text(f'{{"entity_id": {entity_id}}}\n')
        return ingest_files(
            read_export_files(spark, str(tmp_path / day)), str(tmp_path / "tables")
        )

    write_and_ingest("monday", 1)
    release = write_and_ingest("tuesday", 2)
    assert collect_sorted_rows(release.read("deals"), "entity_id") == [(1,), (2,)]
    assert "changed" not in caplog.text

    assert write_and_ingest("monday", 333) == release
    assert "monday/export.jsonl" in caplog.text
