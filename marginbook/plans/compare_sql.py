"""DuckDB definitions of the reports in :mod:`marginbook.plans.compare`."""

from marginbook.plans.shared_sql import PERIOD_LABEL, format_number_sql, build_query

_ROW_KEYS = "view, region, is_total, line"
_REGION_METRICS = """
    SELECT * FROM metrics JOIN entries USING (region, is_total)
    WHERE NOT is_total AND preset NOT IN ('all', 'year')"""


def _comparison_sql(preset: str) -> str:
    return f"""
        (SELECT *, '{preset}' AS preset FROM entries, shown WHERE is_headline)
        LEFT JOIN metrics USING (preset, {_ROW_KEYS})"""


def _best_worst_regions_sql(metric: str, gap_columns: str) -> str:
    return build_query(f"""
        SELECT preset, view, line,
            first(region ORDER BY {metric} DESC, region_order) AS best_region,
            max({metric})::DOUBLE AS best_{metric},
            last(region ORDER BY {metric} DESC, region_order) AS worst_region,
            min({metric})::DOUBLE AS worst_{metric}, {gap_columns}
        FROM ({_REGION_METRICS})
        WHERE {metric} IS NOT NULL AND line IN (
            'gross_profit', 'gross_profit_ex_vat', 'direct_costs', 'contribution_margin')
        GROUP BY preset, view, line HAVING count(*) > 1""")


COMPARE_REGIONS = build_query(f"""
    SELECT {_ROW_KEYS}, region_order, amount::DOUBLE AS amount, share, per_unit
    FROM {_comparison_sql("last_3")}""")

COMPARE_PCT = build_query(
    f"SELECT {_ROW_KEYS}, share FROM {_comparison_sql('last_12')}"
)

COMPARE_PER_UNIT = build_query(
    f"SELECT {_ROW_KEYS}, per_unit FROM {_comparison_sql('last_12')}"
)

QUARTER_COMPARISON_REPORT = build_query(f"""
    SELECT {_ROW_KEYS},
        (SELECT {PERIOD_LABEL} FROM presets WHERE preset = 'full_quarter') AS period_label,
        coalesce(if(line = 'units', {format_number_sql("amount", "1", 0)},
            {format_number_sql("amount", "1000", 1)}), '—') AS amount_text,
        if(share IS NULL, '—', {format_number_sql("amount * 100", "revenue", 1)} || '%') AS share_text,
        if(per_unit IS NULL, '—', {format_number_sql("amount", "units", 0)}) AS per_unit_text
    FROM {_comparison_sql("full_quarter")}""")

COMPARE_BEST_WORST = build_query(f"""
    SELECT preset, view, metric, line,
        last(region ORDER BY value, region_order) AS best_region, max(value) AS best_value,
        first(region ORDER BY value, region_order) AS worst_region, min(value) AS worst_value,
        count(*)::INT AS n_regions
    FROM (UNPIVOT (SELECT * REPLACE (amount::DOUBLE AS amount) FROM ({_REGION_METRICS}))
        ON amount, share, per_unit INTO NAME metric VALUE value)
    JOIN shown USING (view, line)
    WHERE is_headline AND expected_sign IN ('cost', 'income')
    GROUP BY ALL HAVING count(*) > 1""")

COMPARE_INSIGHTS = _best_worst_regions_sql(
    "share", "100 * (max(share) - min(share)) AS gap_points, count(*)::INT AS n_regions"
)

COMPARE_RELATIVE_GAP = _best_worst_regions_sql(
    "amount",
    "coalesce(100 * (max(amount) - min(amount)) / nullif(abs(min(amount)), 0), 0) AS gap_pct",
)
