"""DuckDB definitions of the reports in :mod:`marginbook.plans.drill`."""

from marginbook.plans.shared_sql import format_number_sql, build_query

LARGEST_FIRST = "ORDER BY abs(value) DESC, entity_id NULLS LAST, region, value"
IS_WRONG_SIGN = (
    "(expected_sign = 'cost' AND value > 0 OR expected_sign = 'income' AND value < 0)"
)
CELL_SUMMARY = f"""
    count(value) AS items, coalesce(sum(value), 0)::DOUBLE AS total,
    coalesce(100 * sum(if(rank <= 5, value, 0)) / nullif(sum(value), 0), 0) AS top_five_pct,
    count(*) FILTER ({IS_WRONG_SIGN}) AS flagged, sum(if({IS_WRONG_SIGN}, value, 0))::DOUBLE AS flagged_sum"""

_ANOMALY_KIND = "if(expected_sign = 'cost', 'positive_cost', 'negative_income')"
_AUDITED_ITEMS = "(SELECT * FROM items JOIN shown USING (view, line) WHERE is_audited)"
_DRILL_METRICS = """
    value::DOUBLE AS value, own_revenue::DOUBLE AS revenue,
    coalesce(100 * value / nullif(cell_sum, 0), 0) AS pct_of_line,
    100 * value / nullif(own_revenue, 0) AS pct_of_own_revenue, value > 0 AS wrong_sign"""
_ANOMALY_METRICS = """
    cell_items AS flagged, cell_sum::DOUBLE AS flagged_sum,
    greatest(cell_items - 20, 0) AS omitted"""


def _ranked_items_sql(relation: str, period_column: str, tiebreakers: str = "") -> str:
    return f"""(
        SELECT *, row_number() OVER (cell {LARGEST_FIRST}{tiebreakers}) AS rank,
            sum(value) OVER cell AS cell_sum, count(*) OVER cell AS cell_items
        FROM {relation} WINDOW cell AS (PARTITION BY view, line, cell_region, is_total, {period_column}))"""


def _monthly_items_sql(line: str, scope_predicate: str) -> str:
    relation = (
        f"items WHERE view = 'accounting' AND line = '{line}' AND {scope_predicate}"
    )
    return _ranked_items_sql(relation, "month", ", own_revenue")


def _entity_totals_sql(relation: str, predicate: str) -> str:
    return f"""(
        SELECT preset, view, line, cell_region, is_total, entity_id, sum(value) AS value,
            sum(own_revenue) AS own_revenue, first(region ORDER BY month, region) AS region,
            string_agg(month, ',' ORDER BY month) AS months
        FROM {relation} JOIN presets USING (month) WHERE {predicate}
        GROUP BY ALL HAVING sum(value) != 0)"""


def _format_share_sql(denominator: str, positive_prefix: str) -> str:
    abs_pct = format_number_sql("abs(value) * 100", f"abs({denominator})", 1)
    return f"if((value < 0) != ({denominator} < 0), '-', '{positive_prefix}') || replace({abs_pct}, ',', '') || '%'"


_PERIOD_COSTS = _entity_totals_sql(
    "items", "view = 'synthetic' AND line = 'direct_costs' AND preset = 'last_12'"
)
_COMPARISON_ENTITY_TOTALS = (
    _entity_totals_sql(_AUDITED_ITEMS, "is_headline AND preset NOT IN ('all', 'year')")
    + " JOIN shown USING (view, line)"
)
_MONTHLY_ANOMALIES = _ranked_items_sql(
    f"{_AUDITED_ITEMS} WHERE {IS_WRONG_SIGN}", "month"
)

DRILL_CELL = build_query(f"""
    SELECT cell_region, is_total, month, rank, entity_id, region, {_DRILL_METRICS}
    FROM {_monthly_items_sql("holding_admin", "true")}""")

DRILL_PERIOD = build_query(f"""
    SELECT cell_region, is_total, rank, entity_id, region, months, {_DRILL_METRICS}
    FROM {_ranked_items_sql(_PERIOD_COSTS, "preset")}""")

_DRILL_LIST_FILTER = (
    "view = 'accounting' AND line IN ('revenue', 'direct_costs', 'contribution_margin')"
)
_DRILL_LIST_COLUMNS = (
    "view, line, cell_region, is_total, entity_id, region, value, own_revenue"
)
_DRILL_LIST_ITEMS = f"""(
    SELECT month AS period, {_DRILL_LIST_COLUMNS} FROM items WHERE {_DRILL_LIST_FILTER}
    UNION ALL SELECT preset, {_DRILL_LIST_COLUMNS}
    FROM {_entity_totals_sql("items", f"{_DRILL_LIST_FILTER} AND preset = 'last_3'")})"""

DRILL_LIST_FORMATTED = build_query(
    f"""
    SELECT line, period, cell_region, is_total, rank, entity_id, region,
        {format_number_sql("value", "1", 0)} AS value_text,
        if(own_revenue = 0, '—', {format_number_sql("own_revenue", "1", 0)}) AS revenue_text,
        coalesce({_format_share_sql("own_revenue", "+")}, '—') AS revenue_share_text,
        coalesce({_format_share_sql("cell_sum", "")}, '0.0%') AS line_share_text,
        {IS_WRONG_SIGN} AS wrong_sign
    FROM {_ranked_items_sql(_DRILL_LIST_ITEMS, "period", ", own_revenue")} JOIN statement_lines USING (line)"""
)

DRILL_RANK = build_query(f"""
    SELECT month, rank, entity_id, region, value::DOUBLE AS value
    FROM {_monthly_items_sql("contribution_margin", "is_total")}""")

DRILL_SHARES = build_query(f"""
    SELECT * EXCLUDE (revenue, wrong_sign) FROM (
        SELECT month, rank, entity_id, region, {_DRILL_METRICS}
        FROM {_monthly_items_sql("financing_costs", "is_total")})""")

DRILL_CONCENTRATION = build_query(f"""
    SELECT view, cell_region AS region, is_total, month, line, {CELL_SUMMARY}
    FROM {_ranked_items_sql(_AUDITED_ITEMS, "month")} GROUP BY 1, 2, 3, 4, 5""")

PERIOD_DRILL_SUMMARY = build_query(
    f"""
    SELECT preset, view, cell_region AS region, is_total, line, {CELL_SUMMARY}
    FROM {_ranked_items_sql(_COMPARISON_ENTITY_TOTALS, "preset")} GROUP BY 1, 2, 3, 4, 5"""
)

SIGN_ANOMALIES = build_query(f"""
    SELECT view, region, month, line, entity_id, {_ANOMALY_KIND} AS kind, value::DOUBLE AS value,
        own_revenue::DOUBLE AS revenue
    FROM {_AUDITED_ITEMS} WHERE {IS_WRONG_SIGN} AND NOT is_total""")

ANOMALY_SUMMARY = build_query(f"""
    SELECT view, cell_region AS region, is_total, month, line, count(*) AS flagged,
        sum(value)::DOUBLE AS flagged_sum
    FROM {_AUDITED_ITEMS} WHERE {IS_WRONG_SIGN} GROUP BY 1, 2, 3, 4, 5""")

ANOMALY_TOP = build_query(f"""
    SELECT view, cell_region, is_total, month, line, rank::INT AS rank, entity_id, region,
        value::DOUBLE AS value, {_ANOMALY_METRICS}
    FROM {_MONTHLY_ANOMALIES} WHERE rank <= 20""")

#: The anomaly digest, excluding the free-text ``report`` column.
ANOMALY_LISTINGS = build_query(f"""
    SELECT view, cell_region AS region, is_total, month, line, {_ANOMALY_KIND} AS kind, {_ANOMALY_METRICS},
        string_agg(format('{{}}. {{}} {{:,}} MXN', rank, coalesce(entity_id::VARCHAR, 'null'),
            round(value)::BIGINT), chr(10) ORDER BY rank) AS listing
    FROM {_MONTHLY_ANOMALIES} WHERE rank <= 20 GROUP BY ALL""")

PERIOD_ANOMALY_TOP = build_query(f"""
    SELECT view, cell_region, is_total, line, rank::INT AS rank, entity_id, region,
        value::DOUBLE AS value, {_ANOMALY_METRICS}
    FROM {_ranked_items_sql(f"{_COMPARISON_ENTITY_TOTALS} WHERE preset = 'last_3' AND {IS_WRONG_SIGN}", "preset")}
    WHERE rank <= 20""")
