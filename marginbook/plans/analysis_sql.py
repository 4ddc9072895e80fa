"""DuckDB reference queries for the reports in :mod:`marginbook.plans.analysis`."""

from marginbook.plans.shared_sql import expand_template, build_query

_CATEGORIES = ["remodeling", "transaction_costs", "holding", "security", "commercial"]
_SEGMENT_LINES = (
    "revenue gross_profit direct_costs financing_costs contribution_margin".split()
)
_VAT_CLASSES = ["exempt", "unpriced", "no_margin", "taxed"]
_HOMES_WITH_REGION = """(
    SELECT * REPLACE (if(coalesce(region, 'EDO MEX') IN (SELECT region FROM prepared),
        coalesce(region, 'EDO MEX'), 'Other') AS region)
    FROM deals)"""

VIEW_VARIANCE = build_query("""
    SELECT region, is_total, month, line, a.value::DOUBLE AS accounting_value,
        s.value::DOUBLE AS synthetic_value, (s.value - a.value)::DOUBLE AS difference,
        (s.value - a.value) / nullif(abs(a.value), 0) AS relative_difference
    FROM cells a JOIN cells s USING (region, is_total, month, line)
    WHERE a.view = 'accounting' AND s.view = 'synthetic' AND a.value != s.value""")

VIEW_VARIANCE_TOP_DEALS = build_query(f"""
    SELECT region, year,
        row_number() OVER (PARTITION BY region, year ORDER BY abs(gap) DESC, entity_id NULLS LAST,
            month, gap, accounting_margin, driver)::INT AS rank,
        entity_id, month, accounting_margin::DOUBLE AS accounting_margin, gap::DOUBLE AS gap, driver
    FROM (
        SELECT a.region, a.year, a.entity_id, a.month, a.contribution_margin AS accounting_margin,
            s.contribution_margin - a.contribution_margin AS gap,
            CASE greatest({expand_template("abs(s.@ - a.@)", _CATEGORIES)})
                {expand_template("WHEN abs(s.@ - a.@) THEN '@'", _CATEGORIES, " ")} END AS driver
        FROM facts a JOIN facts s USING (row_id)
        WHERE a.view = 'accounting' AND s.view = 'synthetic')
    WHERE gap != 0 QUALIFY rank <= 20""")

STATEMENT_TREND = build_query("""
    WITH series AS (
        FROM cells JOIN axis USING (month)
        WHERE line IN ('units', 'revenue', 'gross_profit', 'direct_costs', 'contribution_margin'))
    SELECT view, region, is_total, c.month, line, c.value::DOUBLE AS value,
        (sum(p.value) FILTER (p.position = c.position - 1))::DOUBLE AS previous_month,
        (sum(p.value) FILTER (p.position = c.position - 12))::DOUBLE AS previous_year,
        (sum(p.value) FILTER (p.year = c.year))::DOUBLE AS year_to_date,
        (sum(p.value) FILTER (p.position > c.position - 12))::DOUBLE AS trailing_12
    FROM series c JOIN series p USING (view, region, is_total, line)
    WHERE p.position <= c.position GROUP BY ALL""")

CALENDAR_ROLLUP = build_query("""
    SELECT view, region, is_total, period, line, sum(value)::DOUBLE AS amount,
        count(*)::INT AS n_months,
        if(line = 'units', NULL, sum(value) / nullif(sum(month_revenue), 0)) AS share
    FROM cells JOIN (
        SELECT month, month[:4] || unnest(['', '-Q' || (quarter % 4 + 1)]) AS period FROM axis
    ) USING (month)
    GROUP BY 1, 2, 3, 4, 5""")

MARGIN_BRIDGE = build_query("""
    SELECT view, region, month, (m1 - m0)::DOUBLE AS margin_change,
        m0 * (t1 - t0) / t0 AS volume_effect,
        if(u0 = 0, m1::DOUBLE, m0 * (u1 * t0 - u0 * t1) / nullif(u0 * t0, 0)) AS mix_effect,
        if(u0 = 0, 0, (m1 * u0 - m0 * u1) / nullif(u0, 0)) AS rate_effect
    FROM (
        SELECT view, region, later.month, later.n_rows AS t1, earlier.n_rows AS t0,
            sum(if(s.month = later.month, contribution_margin, 0)) AS m1,
            sum(if(s.month = earlier.month, contribution_margin, 0)) AS m0,
            sum(if(s.month = later.month, units, 0))::BIGINT AS u1,
            sum(if(s.month = earlier.month, units, 0))::BIGINT AS u0
        FROM axis later JOIN axis earlier ON earlier.position = later.position - 12
        JOIN statement s ON s.month IN (later.month, earlier.month)
        WHERE NOT is_total GROUP BY ALL)""")

SEGMENT_STATEMENT = build_query(f"""
    SELECT view, year, dimension, segment, count(*) AS units,
        {expand_template("round(sum(@), 2)::DOUBLE AS @", _SEGMENT_LINES)}
    FROM exact_facts JOIN (
        SELECT row_id, unnest(['deal_type', 'lender', 'lender_type', 'fee_flag']) AS dimension,
            unnest([deal_type, lender, lender_type, fee_flag]) AS segment
        FROM deals) USING (row_id)
    GROUP BY ALL""")

MARGIN_DECILES = build_query("""
    SELECT view, decile, count(*) AS deals, count(*) FILTER (m < 0) AS loss_deals,
        max(m)::DOUBLE AS highest, min(m)::DOUBLE AS lowest, sum(m)::DOUBLE AS margin,
        sum(sum(m)) OVER (PARTITION BY view ORDER BY decile)
            / nullif(sum(sum(m)) OVER (PARTITION BY view), 0) AS cumulative_share
    FROM (
        SELECT view, contribution_margin AS m,
            (10 * (row_number() OVER (PARTITION BY view ORDER BY contribution_margin DESC) - 1)
                // count(*) OVER (PARTITION BY view) + 1)::INT AS decile
        FROM facts)
    GROUP BY view, decile""")

VAT_BY_MONTH = build_query(f"""
    SELECT region, month,
        {expand_template("count(*) FILTER (class = '@') AS @_rows", _VAT_CLASSES)},
        sum(if(class = 'taxed', sale_price_ex_fee - buy_price, 0))::DOUBLE AS taxed_margin,
        round(coalesce(sum(vat_amount), 0), 2)::DOUBLE AS vat_due
    FROM (
        SELECT *, CASE WHEN deal_type = 'compra-venta' THEN 'exempt'
            WHEN sale_price_ex_fee > buy_price THEN 'taxed'
            WHEN sale_price_ex_fee <= buy_price THEN 'no_margin' ELSE 'unpriced' END AS class
        FROM prepared)
    GROUP BY region, month""")

FINANCING_BY_LENDER = build_query("""
    SELECT lender, strftime(funding_date, '%Y-%m') AS funding_month, count(*) AS deals,
        sum(d.financed_amount)::DOUBLE AS financed_amount,
        sum(if(invoice_date IS NULL, d.financed_amount, 0))::DOUBLE AS unsold_amount,
        coalesce(sum(financing_costs_acc), 0)::DOUBLE AS financing_costs,
        financing_costs / nullif(sum(d.financed_amount), 0) AS cost_ratio
    FROM deals d WHERE d.financed_amount IS NOT NULL GROUP BY 1, 2""")

BUYER_COMMISSION_GAP = build_query("""
    SELECT region, month, sum(expected)::DOUBLE AS expected_amount,
        sum(booked)::DOUBLE AS booked_amount, count(*) FILTER (booked < expected) AS short_rows,
        sum(if(booked < expected, expected - booked, 0))::DOUBLE AS shortfall
    FROM (SELECT *, buyer_commission_max AS expected,
              coalesce(int_commission_buyer_acc, 0) AS booked FROM prepared)
    GROUP BY region, month""")

INVENTORY_AGING = build_query(f"""
    SELECT region,
        CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 90 THEN '0-89'
            WHEN age < 180 THEN '90-179' WHEN age < 365 THEN '180-364' ELSE '365+' END AS age_band,
        count(*) AS homes, coalesce(sum(buy_price), 0)::DOUBLE AS purchase_value,
        coalesce(sum(financed_amount), 0)::DOUBLE AS financed_amount
    FROM (SELECT *, max(invoice_date) OVER () - purchase_deed_date AS age FROM {_HOMES_WITH_REGION})
    WHERE invoice_date IS NULL GROUP BY 1, 2""")

INVENTORY_ROLLFORWARD = build_query(f"""
    WITH owned AS (
        SELECT region, buy_price, date_trunc('month', purchase_deed_date) AS came,
            date_trunc('month', invoice_date) AS went
        FROM {_HOMES_WITH_REGION} WHERE purchase_deed_date IS NOT NULL
            AND (invoice_date IS NULL OR invoice_date >= purchase_deed_date)),
    calendar AS (
        SELECT unnest(generate_series(min(came), greatest(max(came), max(went)), INTERVAL 1 MONTH))
            AS start
        FROM owned)
    SELECT region, strftime(start, '%Y-%m') AS month,
        count(*) FILTER (came < start AND (went IS NULL OR went >= start)) AS opening,
        count(*) FILTER (came = start) AS bought, count(*) FILTER (went = start) AS sold,
        count(*) FILTER (came <= start AND (went IS NULL OR went > start)) AS closing,
        sum(if(came <= start AND (went IS NULL OR went > start), coalesce(buy_price, 0), 0))::DOUBLE
            AS closing_value
    FROM owned, calendar GROUP BY region, start""")

MILESTONE_DURATIONS = build_query("""
    SELECT region, year, stage, deals, out_of_order, list_avg(lengths) AS mean_days,
        lengths[(deals + 1) // 2]::INT AS median_days,
        lengths[(9 * deals + 9) // 10]::INT AS p90_days
    FROM (
        SELECT region, year, stage, count(*) FILTER (days >= 0) AS deals,
            count(*) FILTER (days < 0) AS out_of_order,
            list(days ORDER BY days) FILTER (days >= 0) AS lengths
        FROM (UNPIVOT (
            SELECT region, year, purchase_deed_date - purchase_promise_date AS buying,
                remodel_end_date - purchase_deed_date AS remodeling,
                listed_date - remodel_end_date AS listing,
                sale_promise_date - listed_date AS marketing,
                sale_deed_date - sale_promise_date AS closing
            FROM prepared) ON COLUMNS(* EXCLUDE (region, year)) INTO NAME stage VALUE days)
        GROUP BY ALL)""")

LOSS_CAUSES = build_query("""
SELECT view, region, year,
    CASE WHEN gross_profit < 0 THEN 'price' WHEN gross_profit_ex_vat < 0 THEN 'vat'
         WHEN unlevered_profit < 0 THEN 'direct_costs' ELSE 'financing' END AS cause,
    count(*) AS deals, sum(revenue)::DOUBLE AS revenue, sum(contribution_margin)::DOUBLE AS loss
FROM facts WHERE facts.revenue > 0 AND contribution_margin < 0 GROUP BY ALL""")

SELL_THROUGH_CURVE = build_query("""
WITH waits AS (
    SELECT if(coalesce(region, 'EDO MEX') IN (SELECT region FROM prepared),
              coalesce(region, 'EDO MEX'), 'Other') AS region, invoice_date,
        coalesce(invoice_date, max(invoice_date) OVER ()) - purchase_deed_date AS days
    FROM deals),
steps AS (
    SELECT region, (days // 30 * 30 + 30)::INT AS within_days, count(invoice_date) AS sold,
        count(*) - count(invoice_date) AS in_stock
    FROM waits WHERE days >= 0 GROUP BY ALL),
waiting AS (
    SELECT steps.*, count(*) AS homes
    FROM steps JOIN waits ON waits.region = steps.region AND days >= within_days - 30 GROUP BY ALL)
SELECT *, 1 - product(1 - sold / (homes - in_stock / 2))
    OVER (PARTITION BY region ORDER BY within_days) AS sold_share
FROM waiting""")
