"""DuckDB definitions of the reports in :mod:`marginbook.plans.statement`."""

from marginbook.plans.shared_sql import (
    MONEY_LINES,
    cast_doubles_sql,
    expand_template,
    format_number_sql,
    build_query,
)
from marginbook.plans.tracker_sql import RUN_COVERAGE

_CELL_KEYS = "view, region, is_total, month, line"
_LINE_COLUMNS = f"units, {cast_doubles_sql(MONEY_LINES)}"

CELL_VALUES = f"SELECT {_CELL_KEYS}, value::DOUBLE AS value FROM cells"

REVENUE_SHARE = """if(line IN ('units', 'revenue_ex_fee', 'fee', 'revenue'), NULL,
    value / nullif(month_revenue, 0))"""


def _page_sql(preset: str) -> str:
    return f"""
        (SELECT * FROM entries, shown, presets WHERE preset = '{preset}')
        LEFT JOIN cells USING ({_CELL_KEYS})"""


MARGIN_OVERVIEW = build_query(
    f"""
    SELECT region, is_total, month, units, {cast_doubles_sql(["revenue", "contribution_margin"])},
        contribution_margin / nullif(revenue, 0) AS revenue_share
    FROM statement JOIN presets USING (month) WHERE view = 'accounting' AND preset = 'last_12'"""
)

PNL_BY_REGION_MONTH = build_query(f"""
    SELECT view, region, month, {_LINE_COLUMNS} FROM statement
    WHERE view = 'accounting' AND NOT is_total""")

PNL_BOTH_VIEWS = build_query(
    f"SELECT view, region, is_total, month, {_LINE_COLUMNS} FROM statement"
)

PNL_WITH_TOTAL = f"{PNL_BOTH_VIEWS} WHERE view = 'accounting'"

PNL_LONG = build_query(f"{CELL_VALUES} WHERE view = 'synthetic'")

REFRESH_STATEMENT = build_query(CELL_VALUES)

STATEMENT_EXPORT = build_query("""
    SELECT region, is_total, view, count(*) AS n_months, min(month) AS first_month,
        max(month) AS last_month, n_rows, region_order
    FROM statement JOIN entries USING (region, is_total) GROUP BY ALL""")

PUBLISHED_READ = build_query(f"""
    SELECT view, month, units, {cast_doubles_sql(["revenue", "contribution_margin"])}, units AS fact_rows
    FROM statement WHERE is_total""")

FULL_REFRESH_RESTART = build_query(f"""
    SELECT *, (SELECT count(DISTINCT region) FROM prepared) AS n_regions,
        (SELECT count(*) FROM axis) AS n_months, (SELECT count(*) FROM cells) AS statement_cells,
        (SELECT count(*) FROM facts) AS fact_rows
    FROM ({RUN_COVERAGE})""")

STATEMENT_PAGE = build_query(f"""
    SELECT {_CELL_KEYS}, line_no, line_label, value::DOUBLE AS value, {REVENUE_SHARE} AS revenue_share,
        coalesce(value, 0) != 0 AND is_audited AS drillable
    FROM {_page_sql("last_12")}""")

STATEMENT_FORMATTED = build_query(f"""
    SELECT {_CELL_KEYS},
        coalesce(if(line = 'units', {format_number_sql("value", "1", 0)},
            {format_number_sql("value", "1000", 1)}), '—') AS value_text,
        if({REVENUE_SHARE} IS NULL, '', {format_number_sql("value * 100", "month_revenue", 1)} || '%')
            AS share_text
    FROM {_page_sql("last_6")}""")

_MONTH_COLUMNS = expand_template(
    "max(if(month LIKE '%-@', value, NULL))::DOUBLE AS m@",
    [f"{n:02d}" for n in range(1, 13)],
)

STATEMENT_GRID = build_query(f"""
    SELECT view, region, is_total, line, line_no, (SELECT max(year) FROM axis) AS year,
        {_MONTH_COLUMNS}
    FROM (FROM entries, shown) LEFT JOIN (
        FROM cells JOIN presets USING (month) WHERE preset = 'year'
    ) USING (view, region, is_total, line)
    GROUP BY view, region, is_total, line, line_no""")

PENDING_LINES = build_query("""
    SELECT view, region, is_total, line, line_label, sum(value)::DOUBLE AS amount,
        count_if(value != 0)::INT AS months_affected
    FROM cells JOIN shown USING (view, line) WHERE pending GROUP BY ALL""")

LINE_CATALOG = build_query(f"""
    SELECT view, line, amount, line_no, line_label, parent_line, line_type, expected_sign, only_view
    FROM (UNPIVOT (
        SELECT view, {expand_template("round(sum(@), 2)::DOUBLE AS @", ["units", *MONEY_LINES])}
        FROM exact_facts GROUP BY view)
        ON COLUMNS(* EXCLUDE (view)) INTO NAME line VALUE amount)
    JOIN statement_lines USING (line)""")

VIEW_VISIBLE_LINES = build_query(f"{CELL_VALUES} JOIN shown USING (view, line)")

HEADLINE_LINES = build_query(
    f"{CELL_VALUES} JOIN shown USING (view, line) WHERE is_headline"
)

DRILLABLE_CELLS = build_query(
    f"{CELL_VALUES} JOIN shown USING (view, line) WHERE is_audited AND cells.value != 0"
)

PCT_OF_REVENUE = build_query(
    f"SELECT {_CELL_KEYS}, value::DOUBLE AS value, {REVENUE_SHARE} AS revenue_share FROM cells"
)

# Recursively expand each custom line until reaching a statement line, an undefined line or a cycle.
CUSTOM_LINE_STATEMENT = build_query(f"""
    WITH RECURSIVE known AS (SELECT unnest(['units', {expand_template("'@'", MONEY_LINES)}]) AS line),
    paths(custom_line, line, factor, seen) AS (
        SELECT custom_line, term_line, factor, [custom_line] FROM custom_terms
        UNION ALL
        SELECT p.custom_line, t.term_line, p.factor * t.factor, list_append(seen, t.custom_line)
        FROM paths p JOIN custom_terms t ON t.custom_line = p.line
        WHERE p.line NOT IN (FROM known) AND NOT list_contains(seen, p.line)),
    definitions AS (
        SELECT custom_line, max(len(seen))::INT AS depth,
            bool_and(line IN (FROM known) OR (NOT list_contains(seen, line)
                AND line IN (SELECT custom_line FROM custom_terms))) AS resolved
        FROM paths GROUP BY custom_line),
    sums AS (
        SELECT view, region, is_total, month, custom_line, sum(factor * value) AS value
        FROM paths JOIN cells USING (line) GROUP BY ALL)
    SELECT view, region, is_total, month, custom_line, resolved, if(resolved, depth, NULL) AS depth,
        if(resolved, value, NULL)::DOUBLE AS value
    FROM (FROM statement, definitions)
    LEFT JOIN sums USING (view, region, is_total, month, custom_line)""")
