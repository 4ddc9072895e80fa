"""DuckDB definition of the only exact report in :mod:`marginbook.plans.sampling`."""

from marginbook.plans.shared_sql import build_query

AUDIT_SAMPLE = build_query("""
    SELECT year, draw::INT AS draw, entity_id, month, region, direct_costs::DOUBLE AS direct_costs
    FROM (
        SELECT year, entity_id, month, region, direct_costs,
            sum(abs(direct_costs)) OVER (PARTITION BY year) AS whole,
            sum(abs(direct_costs)) OVER (PARTITION BY year
                ORDER BY entity_id NULLS LAST, month, region, direct_costs
                ROWS UNBOUNDED PRECEDING) AS running
        FROM facts WHERE view = 'accounting' AND direct_costs != 0),
        generate_series(1, 100) AS draws(draw)
    WHERE 200 * running >= (2 * draw - 1) * whole
    QUALIFY row_number() OVER (PARTITION BY year, draw ORDER BY running) = 1""")
