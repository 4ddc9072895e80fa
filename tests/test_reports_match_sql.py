"""Compare each report that has a DuckDB reference query against it, using edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from marginbook.plans import drill, drill_sql, get_reports
from tests.comparing import assert_matches_sql

SQL_BY_REPORT = {
    name: sql
    for name, report in get_reports().items()
    if (sql := getattr(import_module(f"{report.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward):
    """Check the selected reports concurrently, since each uses about one core on small inputs."""

    def check_report(name):
        assert_matches_sql(
            get_reports()[name](spark, awkward), SQL_BY_REPORT[name], awkward
        )

    selected_tests = (
        item
        for item in request.session.items
        if item.function is test_report_matches_sql
    )
    report_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check_report, name) for name in reversed(report_names)
        }


@pytest.mark.parametrize("name", SQL_BY_REPORT)
def test_report_matches_sql(outcomes, name):
    outcomes[name].result()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "prepare_deals",
        "region_catalog",
        "drill_cell",
        "drill_period",
        "drill_list_formatted",
        "restatement_drill",
        "drill_concentration",
        "period_anomaly_top",
        "margin_deciles",
        "audit_sample",
        "merge_tracker_changes",
        "deal_history",
        "credit_note_matches",
    ],
)
def test_report_matches_sql_on_large_input_code_paths(spark, awkward, name):
    assert_matches_sql(
        get_reports()[name](spark, awkward), SQL_BY_REPORT[name], awkward
    )


def test_anomaly_digest_matches_sql_and_renders_report_text(spark, awkward):
    digest_df = drill.anomaly_digest(spark, awkward)
    assert_matches_sql(digest_df.drop("report"), drill_sql.ANOMALY_LISTINGS, awkward)

    row = digest_df.where("omitted > 0 AND line = 'holding_admin'").first()
    expected_parts = [
        row.region,
        row.month,
        row.view,
        "Holding admin",
        row.kind,
        row.listing,
    ]
    expected_parts += [
        f"Flagged: {row.flagged}",
        f"{row.flagged_sum:.2f}",
        f"{row.omitted} more",
    ]
    assert all(part in row.report for part in expected_parts)
