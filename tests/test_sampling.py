"""Test the approximate reports against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from marginbook.operators.sampling import QUANTILES
from marginbook.plans import sampling
from marginbook.plans.shared_sql import build_query
from tests.comparing import run_sql


def exact(sql, source, key_size):
    rows = (
        tuple(row.values()) for row in run_sql(build_query(sql), source).to_pylist()
    )
    return {row[:key_size]: row[key_size:] for row in rows}


@pytest.fixture(params=["awkward", "medium"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, source):
    expected = exact(
        """
        SELECT if(is_total, 'Total', region), is_total, period, count(*), count(DISTINCT entity_id)
        FROM prepared, scopes, unnest([year::VARCHAR, 'all']) AS periods(period)
        GROUP BY 1, 2, 3""",
        source,
        key_size=3,
    )
    estimates = sampling.approx_distinct_entities(spark, source).collect()
    assert sorted(row[:3] for row in estimates) == sorted(expected)
    for row in estimates:
        units, homes = expected[row[:3]]
        assert (row.units, row.homes) == (units, pytest.approx(homes, rel=0.05, abs=2))


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, source
):
    expected = exact(
        """
        SELECT view, cell_region, is_total, line, list(value::DOUBLE ORDER BY value)
        FROM items GROUP BY ALL""",
        source,
        key_size=4,
    )
    estimates = sampling.approx_line_quantiles(spark, source).collect()
    assert sorted(row[:4] for row in estimates) == sorted(expected)
    for row in estimates:
        (values,) = expected[row[:4]]
        tolerance = 0.005 * len(values) + 1
        assert row["items"] == len(values)
        for name, fraction in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= fraction * len(values) <= max_rank + tolerance
            )


def test_sampled_previews_are_within_error_bounds_and_exact_for_small_years(
    spark, source
):
    expected = exact(
        """
        SELECT year, line, count(*), sum(value)::DOUBLE, stddev_samp(value)
        FROM (UNPIVOT facts ON revenue, gross_profit, direct_costs, contribution_margin
            INTO NAME line VALUE value)
        WHERE view = 'accounting' GROUP BY ALL""",
        source,
        key_size=2,
    )
    previews = sampling.sampled_statement_preview(spark, source).collect()
    assert sorted(row[:2] for row in previews) == sorted(expected)
    for row in previews:
        population, total, stddev = expected[row[:2]]
        sample_size = row.sample_rows
        std_error = (
            population
            * stddev
            * math.sqrt((1 - sample_size / population) / sample_size)
        )
        assert row.population_rows == population
        assert sample_size == pytest.approx(
            min(population, max(population / 10, 500)), rel=0.25
        )
        assert row.estimate == pytest.approx(total, abs=0.01 + 4 * std_error)
        assert row.standard_error == pytest.approx(std_error, rel=0.5)
