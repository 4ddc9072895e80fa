"""The tables that the DuckDB definitions of the reports share.

The formulas are spelled out here on purpose rather than taken from :mod:`marginbook.chart`, so that
a mistake in the chart does not pass on both sides.
"""

from collections.abc import Iterable

FALLBACK_COSTS = """
    seller_attorney seller_notary seller_clg seller_mortgage_release seller_certificates
    buyer_file_opening buyer_appraisal buyer_income_tax buyer_loan_registration holding_admin
    holding_cleaning holding_utilities holding_property_tax ext_commission_buyer""".split()
SWITCHED_COSTS = ["alarms", "int_commission_buyer", "int_commission_seller"]
BOOKED_ONLY_COSTS = """
    remodel_booked remodel_prep seller_other buyer_notary buyer_other ext_commission_seller
    financing_costs""".split()
ESTIMATED_ONLY_COSTS = [
    "remodel_upgrades",
    "remodel_paint",
    "remodel_repairs",
    "remodel_kit",
]
PAIRED_COSTS = FALLBACK_COSTS + SWITCHED_COSTS
BOOKED_COSTS = PAIRED_COSTS + BOOKED_ONLY_COSTS
COST_COLUMNS = [f"{cost}_acc" for cost in BOOKED_COSTS] + [
    f"{cost}_est" for cost in PAIRED_COSTS + ESTIMATED_ONLY_COSTS
]
PRICES = ["sale_price", "sale_price_ex_fee", "buy_price"]
_OTHER_AMOUNTS = """
    financing_base int_commission_buyer_infra certificates_quote est_total_remodel
    acc_total_remodel est_total_seller est_total_buyer est_total_holding""".split()
MONEY_LINES = """
    revenue_ex_fee fee revenue purchase_cost gross_profit vat gross_profit_ex_vat
    remodel_upgrades remodel_paint remodel_repairs remodel_booked remodel_prep remodel_kit
    remodeling seller_attorney seller_notary seller_clg seller_mortgage_release seller_certificates
    seller_other seller_costs buyer_file_opening buyer_appraisal buyer_income_tax
    buyer_loan_registration buyer_notary buyer_other buyer_costs transaction_costs holding_admin
    holding_cleaning holding_utilities holding_property_tax holding alarms security
    ext_commission_buyer ext_commission_seller external_commissions int_commission_buyer
    int_commission_seller internal_commissions commercial direct_costs unlevered_profit
    financing_costs contribution_margin""".split()


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """A piece of SQL once per name, which takes the place of ``@``."""
    return separator.join(template.replace("@", name) for name in names)


def cast_doubles_sql(names: Iterable[str]) -> str:
    """Columns cast to double under their own names."""
    return expand_template("@::DOUBLE AS @", names)


def amount(value: str) -> str:
    """A number or text read to four decimals, null if it is missing."""
    number = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"""(CASE WHEN regexp_full_match(({value})::VARCHAR, '{number}')
        THEN TRY_CAST(trim(({value})::VARCHAR) AS DECIMAL(18, 4)) END)::DECIMAL(28, 4)"""


def format_number_sql(part: str, base: str, decimals: int) -> str:
    """An exact quotient as report text with no or one decimal."""
    scale = 10**decimals
    size = f"abs(({part}) * 100)::HUGEINT"
    divisor = f"nullif(abs(({base}) * 100)::HUGEINT, 0)"
    steps = f"((2 * {scale} * {size} + {divisor}) // (2 * {divisor}))"
    sign = f"CASE WHEN {steps} > 0 AND (({part}) < 0) != (({base}) < 0) THEN '-' ELSE '' END"
    fraction = f" || '.' || ({steps} % 10)" if decimals else ""
    return f"({sign} || format('{{:,}}', ({steps} // {scale})::BIGINT){fraction})"


PERIOD_LABEL = """CASE count(month) WHEN 0 THEN '' WHEN 1 THEN min(month)
    ELSE min(month) || ' → ' || max(month) || ' (' || count(month) || ' months)' END"""

_SHARED_CTES = f"""
views AS (SELECT unnest(['accounting', 'synthetic']) AS view),
scopes AS (SELECT unnest([false, true]) AS is_total),
amounts AS (
    SELECT * REPLACE ({expand_template(amount("@") + " AS @", PRICES + COST_COLUMNS + _OTHER_AMOUNTS)})
    FROM tracker),
deals AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id,
        CASE WHEN deal_type = 'compra-venta' OR sale_price_ex_fee <= buy_price THEN 0
             ELSE ((((sale_price_ex_fee - buy_price) * 10000)::HUGEINT * 32 + 116) // 232
                  )::DECIMAL(24, 0) * 0.0001 END AS vat_amount,
        greatest(coalesce(int_commission_buyer_infra, 0), coalesce(int_commission_buyer_est, 0))
            AS buyer_commission_max,
        financing_base * CASE WHEN funding_date IS NULL THEN NULL WHEN lender = 'IDB' THEN 0.85
            WHEN lender = 'BBVA' AND funding_date >= DATE '2025-07-01' THEN 0.88 ELSE 0.80 END
            AS financed_amount
    FROM amounts),
rare AS (
    SELECT region FROM tracker WHERE invoice_date IS NOT NULL AND region != 'GUANAJUATO'
    GROUP BY region HAVING count(*) < 50),
prepared AS (
    SELECT d.* EXCLUDE (region), d.region AS raw_region, strftime(invoice_date, '%Y-%m') AS month,
        year(invoice_date)::INT AS year,
        CASE WHEN rare.region IS NULL THEN coalesce(d.region, 'EDO MEX') ELSE 'Other' END AS region
    FROM deals d LEFT JOIN rare ON rare.region = coalesce(d.region, 'EDO MEX')
    WHERE invoice_date IS NOT NULL),
leaves AS (
    SELECT view, row_id, entity_id, region, month, year, 1::BIGINT AS units,
        coalesce(sale_price, 0) AS revenue, coalesce(sale_price_ex_fee, 0) AS revenue_ex_fee,
        -coalesce(buy_price, 0) AS purchase_cost, -coalesce(vat_amount, 0) AS vat,
        {expand_template("-coalesce(@_acc, 0) AS @", BOOKED_ONLY_COSTS)},
        {expand_template("-coalesce(@_est, 0) AS @", ESTIMATED_ONLY_COSTS)},
        {expand_template("-coalesce(if(view = 'synthetic', @_est, NULL), @_acc, 0) AS @", FALLBACK_COSTS)},
        {expand_template("-coalesce(if(view = 'synthetic', @_est, @_acc), 0) AS @", SWITCHED_COSTS)}
    FROM prepared, views),
exact_facts AS (
    SELECT *, revenue - revenue_ex_fee AS fee, revenue + purchase_cost AS gross_profit,
        gross_profit + vat AS gross_profit_ex_vat,
        remodel_prep + if(view = 'accounting', remodel_booked,
            remodel_upgrades + remodel_paint + remodel_repairs + remodel_kit) AS remodeling,
        seller_attorney + seller_notary + seller_clg + seller_mortgage_release
            + seller_certificates + seller_other AS seller_costs,
        buyer_file_opening + buyer_appraisal + buyer_income_tax + buyer_loan_registration
            + buyer_notary + buyer_other AS buyer_costs,
        seller_costs + buyer_costs AS transaction_costs,
        holding_admin + holding_cleaning + holding_utilities + holding_property_tax AS holding,
        alarms AS security,
        ext_commission_buyer + ext_commission_seller AS external_commissions,
        int_commission_buyer + int_commission_seller AS internal_commissions,
        external_commissions + internal_commissions AS commercial,
        remodeling + transaction_costs + holding + alarms + commercial AS direct_costs,
        gross_profit_ex_vat + direct_costs AS unlevered_profit,
        unlevered_profit + financing_costs AS contribution_margin
    FROM leaves),
facts AS (SELECT * REPLACE ({expand_template("round(@, 2) AS @", MONEY_LINES)}) FROM exact_facts),
statement AS (
    SELECT view, if(is_total, 'Total', region) AS region, is_total, month,
        count(*) AS units, {expand_template("round(sum(@), 2)::DECIMAL(28, 2) AS @", MONEY_LINES)}
    FROM exact_facts, scopes GROUP BY 1, 2, 3, 4),
cells AS (
    UNPIVOT (SELECT *, revenue AS month_revenue FROM statement)
    ON units, {expand_template("@", MONEY_LINES)} INTO NAME line VALUE value),
entries AS (
    SELECT *, row_number() OVER (ORDER BY is_total, region = 'Other', n_rows DESC, region)::INT
        AS region_order
    FROM (SELECT region, false AS is_total, count(*) AS n_rows FROM prepared GROUP BY region
          UNION ALL SELECT 'Total', true, count(*) FROM prepared)),
axis AS (
    SELECT *, row_number() OVER (ORDER BY month DESC) AS age, (position // 3) AS quarter
    FROM (SELECT strftime(invoice_date, '%Y-%m') AS month, year(invoice_date)::INT AS year,
              year(invoice_date) * 12 + month(invoice_date) - 1 AS position, count(*) AS n_rows
          FROM tracker WHERE invoice_date IS NOT NULL GROUP BY 1, 2, 3)),
full_quarters AS (
    SELECT quarter FROM axis WHERE quarter > (SELECT max(quarter) FROM axis) - 8
    GROUP BY quarter HAVING count(*) = 3),
presets AS (
    SELECT 'all' AS preset, month FROM axis
    UNION ALL SELECT 'last_' || n, month FROM axis, unnest([3, 6, 12]) AS spans(n) WHERE age <= n
    UNION ALL SELECT 'year', month FROM axis WHERE year = (SELECT max(year) FROM axis)
    UNION ALL SELECT 'full_quarter', month FROM axis
        WHERE coalesce(quarter = (SELECT max(quarter) FROM full_quarters), age <= 3)),
period_sums AS (
    SELECT preset, view, region, is_total, line, sum(value) AS amount, count(*)::INT AS n_months
    FROM cells JOIN presets USING (month) GROUP BY ALL),
metrics AS (
    SELECT *, if(line = 'units', NULL, (amount * 100) / nullif(revenue * 100, 0)) AS share,
        if(line = 'units', NULL, (amount * 100) / nullif(units * 100, 0)) AS per_unit
    FROM (SELECT *, max(if(line = 'revenue', amount, NULL)) OVER entry AS revenue,
              max(if(line = 'units', amount, NULL)) OVER entry AS units
          FROM period_sums WINDOW entry AS (PARTITION BY preset, view, region, is_total))),
shown AS (
    SELECT *, line_type IN ('kpi', 'category', 'total') AS is_headline,
        NOT pending AND line NOT IN ('units', 'fee') AS is_audited
    FROM statement_lines, views WHERE only_view IS NULL OR only_view = view),
fact_values AS (
    SELECT * FROM (UNPIVOT (SELECT *, revenue AS own_revenue FROM facts)
        ON {expand_template("@", MONEY_LINES)} INTO NAME line VALUE value)
    WHERE value != 0),
items AS (SELECT *, if(is_total, 'Total', region) AS cell_region FROM fact_values, scopes)
"""


def build_query(body: str, tracker: str = "SELECT * FROM deal_tracker") -> str:
    """A query that may use the shared tables, which are derived from the rows of ``tracker``."""
    return f"WITH tracker AS ({tracker}), {_SHARED_CTES} SELECT * FROM ({body})"
