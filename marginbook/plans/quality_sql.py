"""DuckDB definitions of the reports in :mod:`marginbook.plans.quality`."""

from marginbook.plans.shared_sql import (
    BOOKED_COSTS,
    COST_COLUMNS,
    FALLBACK_COSTS,
    PAIRED_COSTS,
    PRICES,
    amount,
    expand_template,
    build_query,
)

COST_PAIRS = f"""(
    SELECT month, unnest([{expand_template("'@'", PAIRED_COSTS)}]) AS line,
        unnest([{expand_template("@_est", PAIRED_COSTS)}]) AS estimate,
        unnest([{expand_template("@_acc", PAIRED_COSTS)}]) AS booked
    FROM prepared)"""


def _subtract_estimates_sql(prefix: str) -> str:
    costs = [cost for cost in FALLBACK_COSTS if cost.startswith(prefix)]
    return expand_template("- coalesce(@_est, 0)", costs, " ")


VALIDATE_TRACKER = build_query(
    f"""
    UNPIVOT (
        SELECT count(*) FILTER (entity_id IS NULL) AS null_id,
            count(*) FILTER (rows_with_id > 1) AS repeated_id,
            count(*) FILTER (region IS NULL) AS null_region,
            count(invoice_date) FILTER (sale_price IS NULL OR sale_price = 0) AS sold_without_price,
            count(*) FILTER (buy_price IS NULL) AS missing_buy_price,
            count(sale_price) FILTER (sale_price_ex_fee IS NULL) AS fee_is_whole_price,
            count(*) FILTER (sale_price < sale_price_ex_fee) AS negative_fee,
            count(*) FILTER (invoice_date < purchase_deed_date) AS sold_before_bought,
            count(*) FILTER (filled_costs > {expand_template("(@ IS NOT NULL)::INT", COST_COLUMNS, " + ")})
                AS unreadable_cost
        FROM amounts)
    ON COLUMNS(*) INTO NAME rule VALUE failing_rows""",
    tracker=f"""
        SELECT *, count(entity_id) OVER (PARTITION BY entity_id) AS rows_with_id,
            {expand_template("(@ IS NOT NULL)::INT", COST_COLUMNS, " + ")} AS filled_costs
        FROM deal_tracker""",
)

AMOUNT_COERCION_AUDIT = expand_template(
    f"""
    SELECT '@' AS column_name, count(*) - count(@) AS null_rows,
        count(@) - count(value) AS unreadable_rows, count(*) FILTER (value = 0) AS zero_rows,
        count(*) FILTER (value < 0) AS negative_rows, count(*) FILTER (value > 0) AS positive_rows,
        coalesce(sum(value), 0)::DOUBLE AS total
    FROM (SELECT @, {amount("@")} AS value FROM deal_tracker)""",
    PRICES + COST_COLUMNS,
    " UNION ALL ",
)

ESTIMATE_FALLBACK_COVERAGE = build_query(f"""
    SELECT month, line, count(estimate) AS estimate_rows,
        count(booked) FILTER (estimate IS NULL) AS booked_only_rows,
        count(*) FILTER (estimate IS NULL AND booked IS NULL) AS neither_rows,
        coalesce(sum(booked) FILTER (estimate IS NULL), 0)::DOUBLE AS booked_only_amount,
        line NOT IN ('alarms', 'int_commission_buyer', 'int_commission_seller') AS falls_back
    FROM {COST_PAIRS} GROUP BY month, line""")

SOURCE_SUBTOTAL_CHECK = build_query(f"""
    SELECT subtotal, month, count(*) AS compared_rows,
        count(*) FILTER (abs(gap) > 0.01) AS mismatched_rows, sum(gap)::DOUBLE AS net_gap,
        max(abs(gap))::DOUBLE AS largest_gap
    FROM (UNPIVOT (
        SELECT month,
            est_total_remodel - coalesce(remodel_upgrades_est, 0) - coalesce(remodel_paint_est, 0)
                - coalesce(remodel_repairs_est, 0) AS est_total_remodel,
            acc_total_remodel - coalesce(remodel_booked_acc, 0) - coalesce(remodel_prep_acc, 0)
                AS acc_total_remodel,
            est_total_seller {_subtract_estimates_sql("seller_")} AS est_total_seller,
            est_total_buyer {_subtract_estimates_sql("buyer_")} - coalesce(certificates_quote, 0)
                AS est_total_buyer,
            est_total_holding {_subtract_estimates_sql("holding_")} AS est_total_holding
        FROM prepared) ON COLUMNS(* EXCLUDE (month)) INTO NAME subtotal VALUE gap)
    GROUP BY subtotal, month""")

REPEATED_ENTITY_AUDIT = build_query(
    """
    SELECT f.entity_id, count(*) AS n_rows, count(DISTINCT original) AS distinct_rows,
        count(DISTINCT f.region) AS n_regions, min(month) AS first_month, max(month) AS last_month,
        sum(revenue)::DOUBLE AS revenue, sum(contribution_margin)::DOUBLE AS contribution_margin,
        CASE WHEN distinct_rows = 1 THEN 'copy' WHEN bool_or(f.revenue < 0) THEN 'credited'
            ELSE 'reinvoiced' END AS kind
    FROM facts f JOIN deals USING (row_id)
    WHERE view = 'accounting' AND f.entity_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1""",
    tracker="SELECT *, deal_tracker AS original FROM deal_tracker",
)

LINE_HIERARCHY_CHECK = build_query("""
    WITH RECURSIVE beneath(view, line, ancestor) AS (
        SELECT view, line, parent_line FROM shown WHERE line_type = 'detail'
        UNION
        SELECT view, b.line, parent_line FROM beneath b JOIN statement_lines s ON s.line = ancestor)
    SELECT view, region, is_total, month, line, detail_lines, detail_sum::DOUBLE AS detail_sum,
        value::DOUBLE AS value, (cells.value - details.detail_sum)::DOUBLE AS difference
    FROM cells JOIN (
        SELECT view, region, is_total, month, ancestor AS line, count(*)::INT AS detail_lines,
            sum(value) AS detail_sum
        FROM cells JOIN beneath USING (view, line) GROUP BY 1, 2, 3, 4, 5
    ) details USING (view, region, is_total, month, line)""")

FACTS_STATEMENT_RECONCILIATION = build_query("""
    SELECT view, region, is_total, month, line, value::DOUBLE AS value,
        coalesce(summed, 0)::DOUBLE AS facts_sum,
        (cells.value - coalesce(summed, 0))::DOUBLE AS difference, units AS fact_rows
    FROM cells JOIN statement USING (view, region, is_total, month)
    LEFT JOIN (
        SELECT view, cell_region AS region, is_total, month, line, sum(value) AS summed
        FROM items GROUP BY 1, 2, 3, 4, 5) USING (view, region, is_total, month, line)
    WHERE line != 'units' AND cells.value != coalesce(summed, 0)""")

CREDIT_NOTE_MATCHES = build_query("""
WITH sales AS (
    SELECT entity_id, abs(sale_price) AS amount, sale_price < 0 AS is_note, invoice_date, month,
        region, row_number() OVER (PARTITION BY entity_id, sale_price ORDER BY invoice_date, region)
            AS note_no
    FROM prepared WHERE sale_price != 0)
SELECT entity_id, amount::DOUBLE AS amount, note_no, n.invoice_date AS note_date,
    n.region AS note_region, i.invoice_date, i.region AS invoice_region,
    CASE WHEN i.month IS NULL THEN 'unmatched'
         WHEN i.month = n.month AND i.region = n.region THEN 'same_cell'
         ELSE 'other_cell' END AS status
FROM (FROM sales WHERE is_note) n
LEFT JOIN (FROM sales WHERE NOT is_note) i USING (entity_id, amount, note_no)""")

_COST_PAIR = """
SELECT entity_id, region, month, '@' AS line, @_est AS estimate, @_acc AS booked FROM prepared"""

TENFOLD_SLIPS = build_query(f"""
SELECT entity_id, region, month, line, p.estimate::DOUBLE AS estimate, p.booked::DOUBLE AS booked,
    if(p.booked > p.estimate, 'booked', 'estimate') AS larger,
    (greatest(p.booked, p.estimate) * 0.9)::DOUBLE AS excess
FROM ({expand_template(_COST_PAIR, PAIRED_COSTS, " UNION ALL ")}) p
WHERE p.estimate > 0 AND p.booked > 0 AND (
    p.booked BETWEEN 7 * p.estimate AND 14 * p.estimate
    OR p.estimate BETWEEN 7 * p.booked AND 14 * p.booked)""")

_MONTHLY_BOOKING_COUNTS = """
SELECT '@' AS line, month, count(*) AS bookings, count(*) FILTER (@_acc < 0) AS wrong
FROM prepared WHERE @_acc != 0 GROUP BY month"""

WRONG_SIGN_BURSTS = build_query(f"""
WITH months AS ({expand_template(_MONTHLY_BOOKING_COUNTS, BOOKED_COSTS, " UNION ALL ")}),
rates AS (
    SELECT m.*, (coalesce(sum(o.wrong), 0) + 1) / (coalesce(sum(o.bookings), 0) + 2) AS usual_rate
    FROM months m LEFT JOIN months o ON o.line = m.line AND o.month != m.month GROUP BY ALL)
SELECT *, (wrong - bookings * usual_rate) / sqrt(bookings * usual_rate * (1 - usual_rate)) AS score,
    score >= 4 AND wrong >= 5 AS is_burst
FROM rates""")
