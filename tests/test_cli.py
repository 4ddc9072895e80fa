"""End-to-end CLI tests, from source tables to printed output."""

import os
import subprocess
import sys
from decimal import Decimal
from pathlib import Path

import pytest

from marginbook import Publication, cli
from marginbook.cli import main
from marginbook.jobs.refresh import publish_facts
from marginbook.sources.releases import Release
from tests.building import deal, make_ledger, collect_sorted_rows, make_tracker_df


@pytest.fixture(scope="module")
def output(spark, awkward, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published with spaces"))
    assert main(["extract", awkward, output_dir]) == 0
    assert main(["refresh", awkward, output_dir]) == 0
    return output_dir


@pytest.fixture
def table(spark, capsys):
    """Return a function that runs a command and parses its printed table into rows, header first."""

    def run_command(*argv):
        capsys.readouterr()
        assert main(argv) == 0
        lines = (
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        )
        return [[cell.strip() for cell in line.split("|")[1:-1]] for line in lines]

    return run_command


def test_statement_prints_lines_by_month(table, output):
    header, *rows = table(
        "statement", output, "--region", "AT THRESHOLD", "--period", "all"
    )
    assert header[:4] == ["line_no", "line_label", "2023-02", "2023-12"]
    assert len(rows) == 44
    assert sum(int(units) for units in rows[0][2:] if units != "—") == 50


def test_compare_marks_best_and_worst_regions_and_includes_total(table, output):
    rows = table("compare", output, "--regions", "NORTH", "SOUTH", "--year", "2024")
    revenue_standings = [
        (region, standing)
        for _, line, region, _, _, standing in rows
        if line == "revenue"
    ]
    assert revenue_standings == [
        ("NORTH", "best"),
        ("SOUTH", "worst"),
        ("Total", "NULL"),
    ]


def test_insights_are_filtered_to_selected_regions(table, output):
    _, *rows = table("insights", output, "--regions", "NORTH", "SOUTH")
    assert [{row[1], row[3]} for row in rows] == [{"NORTH", "SOUTH"}] * 4


@pytest.mark.parametrize("when", [("--month", "2024-02"), ("--first", "2024-12")])
def test_drill_sorts_by_descending_magnitude_and_matches_summary(table, output, when):
    command = ["drill", output, "holding", "--region", "NORTH", *when]
    header, *rows = table(*command)
    values = [Decimal(row[header.index("value")]) for row in rows]
    assert len(values) > 1
    assert values == sorted(values, key=abs, reverse=True)

    _, (item_count, total, *_) = table(*command, "--summary")
    assert (int(item_count), Decimal(total)) == (len(values), sum(values))

    header, *text_rows = table(*command, "--text")
    shares = [
        float(row[header.index("line_share_text")].rstrip("%")) for row in text_rows
    ]
    assert shares == pytest.approx(
        [float(100 * value / sum(values)) for value in values], abs=0.1
    )


def test_digest_includes_period_in_every_message(spark, output, folder):
    assert main(["digest", output, folder, "--period", "last_12"]) == 0
    messages_df = Release.latest(spark, folder).read("messages")
    assert (
        messages_df.count()
        == messages_df.where("report LIKE '%→%months)%'").count()
        > 0
    )


def test_report_can_be_saved_as_parquet(spark, small, folder):
    assert main(["report", small, "raw_profile", "--save", f"{folder}/profile"]) == 0
    assert spark.read.parquet(f"{folder}/profile").count() == 1


def test_commands_run_with_default_spark_config(small, output, tmp_path):
    (tmp_path / "conf").mkdir()
    env_overrides = {
        "SPARK_CONF_DIR": str(tmp_path / "conf"),
        "PYTHONPATH": str(Path(__file__).parents[1]),
    }

    def start_cli(*argv):
        command = [sys.executable, "-m", "marginbook", *argv]
        return subprocess.Popen(command, cwd=tmp_path, env=os.environ | env_overrides)

    drill_process = start_cli("drill", output, "holding_admin", "--month", "2024-02")
    report_process = start_cli(
        "report", small, "margin_bridge", "--scratch", str(tmp_path / "steps")
    )
    assert [drill_process.wait(300), report_process.wait(300)] == [0, 0]
    assert (tmp_path / "spark-warehouse/scratch").is_dir()
    assert list(tmp_path.glob("steps/marginbook-*"))
    assert not list(tmp_path.rglob("step-*"))


def test_expected_errors_exit_with_message(output, capsys):
    assert main(["drill", output, "units"]) == 1
    assert "error: unknown line ['units']" in capsys.readouterr().err
    assert main(["statement", output, "--region", "north"]) == 1
    assert "error: unknown region 'north'" in capsys.readouterr().err


def test_releases_are_listed_and_selectable_by_number(table, output, capsys):
    _, (release_number, _, retained, *_) = table("releases", output)
    assert (release_number, retained) == ("1", "true")
    assert main(["statement", output, "--release", "2"]) == 1
    assert "error: there is no release 2" in capsys.readouterr().err


def test_layouts_and_drift_report_schema_differences(table, awkward, tmp_path):
    _, (_, *schema_summary) = table("layouts", awkward)
    assert schema_summary == ["1", "[]", "[]", "[]"]
    (tmp_path / "made-up.jsonl").write_text('{"sale_price": 1}\n{"sale_price": "2"}\n')
    rows = table("drift", str(tmp_path), "--rows", "99")
    assert ["made-up.jsonl", "sale_price", "0", "1", "1", "0", "mixed"] in rows


def test_periodic_refresh_does_not_grow_storage(spark, folder, monkeypatch):
    data_dir_counts = []

    def fake_sleep(seconds):
        data_dir_counts.append(len(list(Path(folder).glob("out/*/data/*"))))
        if len(data_dir_counts) == 3:
            raise InterruptedError

    make_tracker_df(spark, [deal()]).write.parquet(f"{folder}/deal_tracker.parquet")
    monkeypatch.setattr(cli, "sleep", fake_sleep)
    with pytest.raises(InterruptedError):
        main(
            [
                "full-refresh",
                folder,
                f"{folder}/out",
                "--rebuild",
                "--every",
                "5",
                "--keep",
                "1",
            ]
        )
    assert data_dir_counts == [4, 4, 4]


def test_rejects_month_without_zero_padding(capsys):
    with pytest.raises(SystemExit):
        main(["statement", "anywhere", "--first", "2024-2"])
    assert "'2024-2' is not a month" in capsys.readouterr().err


def test_change_feed_jobs_persist_their_tables(spark, awkward, folder):
    assert main(["history", awkward, f"{folder}/history"]) == 0
    assert not Release.latest(spark, f"{folder}/history").read("history").isEmpty()

    publish_facts(make_ledger(spark, [deal(sold="2020-01-15")]), folder)
    assert main(["backfill", awkward, folder, "2024-02"]) == 0
    months = collect_sorted_rows(
        Publication.open(spark, folder).facts().select("month").distinct()
    )
    assert months[:2] == [("2020-01",), ("2024-02",)]
