"""DuckDB definitions of the reports in :mod:`marginbook.plans.requests`."""

from marginbook.plans.drill_sql import CELL_SUMMARY, LARGEST_FIRST
from marginbook.plans.shared_sql import PERIOD_LABEL, build_query
from marginbook.plans.statement_sql import REVENUE_SHARE

_REQUESTS = """
    WITH asked AS (
        SELECT *, coalesce(view_name, 'accounting') AS view,
            coalesce(region, 'Total') AS cell_region, cell_region = 'Total' AS is_total,
            CASE WHEN period_mode IN ('all', 'last_3', 'last_6', 'last_12', 'full_quarter', 'year',
                    'range') THEN period_mode
                 WHEN kind = 'statement' THEN 'last_12' ELSE 'last_3' END AS mode,
            coalesce(from_month, (SELECT min(month) FROM axis)) AS low,
            coalesce(to_month, (SELECT max(month) FROM axis)) AS high
        FROM report_requests),
    asked_months AS (
        SELECT request_id, month FROM asked, axis
        WHERE CASE WHEN kind = 'cell_drill' THEN month = drill_month
            WHEN mode = 'year' AND period_year IS NOT NULL THEN year = period_year
            WHEN mode = 'range' AND low > high THEN month = if(changed_bound = 'to', high, low)
            WHEN mode = 'range' THEN month BETWEEN low AND high
            ELSE mode || month IN (SELECT preset || month FROM presets) END)"""

REQUEST_PERIODS = build_query(f"""{_REQUESTS}
    SELECT request_id, count(month)::INT AS n_months, min(month) AS first_month,
        max(month) AS last_month, {PERIOD_LABEL} AS label
    FROM asked LEFT JOIN asked_months USING (request_id)
    WHERE kind != 'cell_drill' GROUP BY request_id""")

ANSWER_STATEMENT_REQUESTS = build_query(f"""{_REQUESTS}
    SELECT request_id, month, line, value::DOUBLE AS value, {REVENUE_SHARE} AS revenue_share
    FROM (SELECT request_id, view, cell_region AS region, is_total FROM asked
          WHERE kind = 'statement')
    JOIN asked_months USING (request_id) JOIN shown USING (view)
    LEFT JOIN cells USING (view, region, is_total, month, line)""")

ANSWER_COMPARISON_REQUESTS = build_query(f"""{_REQUESTS},
    chosen AS (
        SELECT request_id, view, metric, e.* FROM asked, entries e
        WHERE kind = 'comparison'
            AND (e.is_total OR regions IS NULL OR list_contains(regions, e.region))),
    sums AS (
        SELECT request_id, region, is_total, line, sum(value) AS amount,
            sum(month_revenue) AS revenue, sum(units) AS units
        FROM chosen JOIN asked_months USING (request_id)
        JOIN (FROM cells SEMI JOIN (FROM shown WHERE is_headline) USING (view, line))
            USING (view, region, is_total, month)
        JOIN statement USING (view, region, is_total, month)
        GROUP BY ALL),
    answers AS (
        SELECT *, CASE WHEN metric IN ('share', 'per_unit') AND line = 'units' THEN NULL
                WHEN metric = 'share' THEN (amount * 100) / nullif(revenue * 100, 0)
                WHEN metric = 'per_unit' THEN (amount * 100) / (units * 100)::DOUBLE
                ELSE amount::DOUBLE END AS value,
            NOT is_total AND value IS NOT NULL AND expected_sign IN ('cost', 'income') AS competes
        FROM chosen JOIN shown USING (view)
        LEFT JOIN sums USING (request_id, region, is_total, line) WHERE is_headline)
    SELECT request_id, region, is_total, line, value,
        CASE WHEN NOT competes OR count(*) OVER contest < 2 THEN NULL
             WHEN row_number() OVER (contest ORDER BY value, region_order) = 1 THEN 'worst'
             WHEN row_number() OVER (contest ORDER BY value DESC, region_order DESC) = 1 THEN 'best'
        END AS standing
    FROM answers WINDOW contest AS (PARTITION BY request_id, line, competes)""")

ANSWER_INSIGHT_REQUESTS = build_query(f"""{_REQUESTS},
    shares AS (
        SELECT request_id, c.line, e.region, region_order,
            (sum(value) * 100) / (sum(month_revenue) * 100) AS share
        FROM asked JOIN asked_months USING (request_id) JOIN cells c USING (view, month)
        JOIN entries e ON e.region = c.region AND NOT e.is_total AND NOT c.is_total
        WHERE kind = 'comparison' AND (regions IS NULL OR list_contains(regions, e.region))
            AND c.line IN ('gross_profit', 'gross_profit_ex_vat', 'direct_costs',
                'contribution_margin')
        GROUP BY ALL HAVING sum(month_revenue) != 0)
    SELECT request_id, line,
        first(region ORDER BY share DESC, region_order) AS best_region, max(share) AS best_share,
        last(region ORDER BY share DESC, region_order) AS worst_region, min(share) AS worst_share,
        100 * (max(share) - min(share)) AS gap_points, count(*)::INT AS n_regions
    FROM shares GROUP BY request_id, line HAVING count(*) > 1""")

ANSWER_DRILL_REQUESTS = build_query(f"""{_REQUESTS},
    drills AS (
        SELECT request_id, kind, view, line, cell_region, is_total, expected_sign
        FROM asked JOIN shown USING (view, line)
        WHERE kind IN ('cell_drill', 'period_drill') AND is_audited),
    found AS (
        SELECT request_id, entity_id, if(kind = 'cell_drill', row_id, 0) AS part,
            first(region ORDER BY month, region) AS region, sum(value) AS value
        FROM drills JOIN asked_months USING (request_id)
        JOIN items USING (view, line, cell_region, is_total, month)
        GROUP BY ALL HAVING sum(value) != 0)
    SELECT request_id, {CELL_SUMMARY}
    FROM drills LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY request_id {LARGEST_FIRST}) AS rank FROM found
    ) USING (request_id)
    GROUP BY request_id""")
