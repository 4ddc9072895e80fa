from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marginbook import Period
from marginbook.errors import UnknownChoiceError
from marginbook.operators.periods import MODES
from marginbook.operators.requests import resolve_requests

MONTH_AXIS = [
    "2023-11",
    "2024-01",
    "2024-02",
    "2024-03",
    "2024-04",
    "2024-06",
    "2024-07",
]
FIRST_QUARTER = ["2022-01", "2022-02", "2022-03"]

any_month = st.builds("{}-{:02d}".format, st.integers(2020, 2026), st.integers(1, 12))


@pytest.mark.parametrize(
    ("period", "months"),
    [
        (Period("last_3"), ["2024-04", "2024-06", "2024-07"]),
        (Period("last_12"), MONTH_AXIS),
        (Period("full_quarter"), ["2024-01", "2024-02", "2024-03"]),
        (Period("year"), MONTH_AXIS[1:]),
        (Period("year", year=2023), ["2023-11"]),
        (Period("year", year=1999), []),
        (Period("range", first="2024-04"), ["2024-04", "2024-06", "2024-07"]),
        (Period("range", first="2024-06", last="2024-02"), ["2024-06"]),
        (
            Period("range", first="2024-06", last="2024-02", changed_bound="to"),
            ["2024-02"],
        ),
    ],
)
def test_period_resolves_to_expected_months(period, months):
    assert period.months(MONTH_AXIS) == months


def test_full_quarter_lookback_is_limited_to_eight_quarters():
    quarter = Period("full_quarter")
    assert quarter.months([*FIRST_QUARTER, "2023-12"]) == FIRST_QUARTER
    assert quarter.months([*FIRST_QUARTER, "2024-01"]) == [
        "2022-02",
        "2022-03",
        "2024-01",
    ]


def test_rejects_unknown_mode():
    with pytest.raises(UnknownChoiceError):
        Period("ytd")


@given(st.sets(any_month).map(sorted), st.sampled_from(MODES), any_month, any_month)
def test_period_is_contiguous_slice_of_month_axis(axis, mode, first, last):
    months = Period(mode, first=first, last=last).months(axis)
    start = axis.index(months[0]) if months else 0
    assert months == axis[start : start + len(months)]


def test_resolved_requests_match_period_months(spark):
    bounds = [None, "2024-02", "2024-05", "2025-01"]
    cases = list(product(MODES, [None, 2023], bounds, bounds, ["from", "to"]))
    columns = ["period_mode", "period_year", "from_month", "to_month", "changed_bound"]
    null_columns = (
        f"string(NULL) AS {name}" for name in ("view_name", "region", "drill_month")
    )
    requests_df = spark.createDataFrame(cases, columns)
    requests_df = requests_df.selectExpr("*", "'statement' AS kind", *null_columns)
    for *period_args, months in (
        resolve_requests(requests_df, MONTH_AXIS).select(*columns, "months").collect()
    ):
        assert months == Period(*period_args).months(MONTH_AXIS)
