"""DuckDB definitions of the :mod:`marginbook.plans.models` reports that can be expressed in SQL."""

from marginbook.plans.quality_sql import COST_PAIRS
from marginbook.plans.shared_sql import PAIRED_COSTS, expand_template, build_query

_CLIPPING_PASSES = ", ".join(
    f"""pass_{iteration} AS (
        SELECT * REPLACE (CASE WHEN removed_in_round IS NOT NULL THEN removed_in_round
            WHEN abs(cost_share - avg(cost_share) OVER peers)
                > 3 * stddev_pop(cost_share) OVER peers + 1e-9
            THEN {iteration} END AS removed_in_round)
        FROM pass_{iteration - 1} WINDOW peers AS (PARTITION BY region, line, removed_in_round))"""
    for iteration in range(1, 11)
)

COST_OUTLIERS_CLIPPED = build_query(f"""
    WITH pass_0 AS (
        SELECT region, line, entity_id, month, value::DOUBLE AS value,
            value / own_revenue AS cost_share, NULL::INT AS removed_in_round
        FROM fact_values WHERE view = 'accounting' AND own_revenue > 0
            AND line IN ('remodeling', 'transaction_costs', 'holding', 'security', 'commercial')),
    {_CLIPPING_PASSES}
    FROM pass_10 WHERE removed_in_round IS NOT NULL""")

_BACKFITTING_PASSES = ", ".join(f"""sweep_{iteration} AS (
        SELECT * REPLACE (sum(residual - deals * region_effect) OVER peers / sum(deals) OVER peers
            AS month_effect)
        FROM (
            SELECT * REPLACE (sum(residual - deals * month_effect) OVER peers
                / sum(deals) OVER peers AS region_effect)
            FROM sweep_{iteration - 1} WINDOW peers AS (PARTITION BY view, region))
        WINDOW peers AS (PARTITION BY view, month))""" for iteration in range(1, 21))

_EFFECTS = expand_template(
    """
    SELECT view, '@' AS factor, @ AS level, sum(deals)::BIGINT AS deals,
        min(overall_mean) AS overall_mean,
        if(abs(min(@_effect)) < 0.001, 0, min(@_effect)) AS effect
    FROM sweep_20 GROUP BY view, @""",
    ["region", "month"],
    " UNION ALL ",
)

REGION_MONTH_EFFECTS = build_query(f"""
    WITH sweep_0 AS (
        SELECT view, region, month, overall_mean, count(*) AS deals,
            sum(contribution_margin - overall_mean) AS residual,
            0::DOUBLE AS region_effect, 0::DOUBLE AS month_effect
        FROM (SELECT *, avg(contribution_margin) OVER (PARTITION BY view) AS overall_mean
              FROM facts)
        GROUP BY 1, 2, 3, 4),
    {_BACKFITTING_PASSES} {_EFFECTS}""")

ESTIMATE_CALIBRATION = build_query(f"""
    SELECT line, count(booked) AS pairs,
        if(count(DISTINCT estimate) > 1, regr_slope(booked, estimate), NULL) AS slope,
        if(count(DISTINCT estimate) > 1, regr_intercept(booked, estimate), NULL) AS intercept,
        if(count(DISTINCT estimate) > 1 AND count(DISTINCT booked) > 1,
            corr(booked, estimate) ** 2, NULL) AS r_squared,
        sum(booked) / sum(estimate) AS overrun
    FROM (SELECT unnest([{expand_template("'@'", PAIRED_COSTS)}]) AS line)
    LEFT JOIN (FROM {COST_PAIRS} WHERE estimate > 0 AND booked > 0) USING (line)
    GROUP BY line""")
