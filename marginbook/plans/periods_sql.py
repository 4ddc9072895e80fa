"""DuckDB definitions of the reports in :mod:`marginbook.plans.periods`."""

from marginbook.plans.shared_sql import PERIOD_LABEL, cast_doubles_sql, build_query


def _key_lines_sql(preset: str) -> str:
    return build_query(f"""
        SELECT view, region, is_total, month, units,
            {cast_doubles_sql(["revenue", "direct_costs", "contribution_margin"])}
        FROM statement JOIN presets USING (month) WHERE preset = '{preset}'""")


MONTH_AXIS = build_query("""
    SELECT month, row_number() OVER (ORDER BY month)::INT AS month_order, year,
        year = max(year) OVER () AS is_default_year, n_rows
    FROM axis""")

YEAR_AXIS = build_query("""
    SELECT year, year = max(year) OVER () AS is_default_year, count(*) AS n_months,
        sum(n_rows)::BIGINT AS n_rows
    FROM axis GROUP BY year""")

PERIOD_PRESETS = build_query("SELECT * FROM presets")

PERIOD_SUMMARY = build_query(f"""
    SELECT preset, count(*)::INT AS n_months, min(month) AS first_month, max(month) AS last_month,
        {PERIOD_LABEL} AS label
    FROM presets GROUP BY preset""")

PERIOD_ROLLUP = build_query(
    "SELECT * REPLACE (amount::DOUBLE AS amount) FROM period_sums"
)

PERIOD_LAST_N = _key_lines_sql("last_12")
PERIOD_YEAR = _key_lines_sql("year")
PERIOD_RANGE = _key_lines_sql("all")
PERIOD_LAST_FULL_QUARTER = _key_lines_sql("full_quarter")
