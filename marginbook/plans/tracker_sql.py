"""DuckDB definitions of the reports in :mod:`marginbook.plans.tracker`."""

from marginbook.plans.shared_sql import (
    ESTIMATED_ONLY_COSTS,
    amount,
    expand_template,
    build_query,
)

SOURCE_SCAN = """
    SELECT entity_id, region, invoice_date, deal_type, lender, funding_date FROM deal_tracker"""

RAW_PROFILE = """
    SELECT count(*) AS n_rows, min(invoice_date) AS first_invoice_date,
        max(invoice_date) AS last_invoice_date, count(DISTINCT region) AS distinct_regions,
        count(*) - count(region) AS null_region_rows
    FROM deal_tracker"""

SNAPSHOT_WRITE = RAW_PROFILE

RUN_COVERAGE = """
    SELECT count(*) AS raw_rows, count(invoice_date) AS included_rows,
        count(*) - count(invoice_date) AS excluded_rows, min(invoice_date) AS first_invoice_date,
        max(invoice_date) AS last_invoice_date, 50 AS min_rows_per_region, 'MXN' AS currency
    FROM deal_tracker"""

RUN_METADATA = (
    f"SELECT *, 'invoice_date' AS cohort_basis, 'ones' AS unit FROM ({RUN_COVERAGE})"
)

TRACKER_EXTRACT = build_query(
    """
    SELECT unnest(original), vat_amount::DOUBLE AS vat_amount,
        buyer_commission_max::DOUBLE AS buyer_commission_max,
        month(invoice_date)::INT AS invoice_month_number, year(invoice_date)::INT AS invoice_year,
        financed_amount::DOUBLE AS financed_amount
    FROM deals""",
    tracker="SELECT *, deal_tracker AS original FROM deal_tracker",
)

SNAPSHOT_READ = TRACKER_EXTRACT

EXTRACT_SNAPSHOT = f"""
    SELECT entity_id, region, invoice_date, deal_type, lender, funding_date, vat_amount,
        buyer_commission_max, invoice_month_number AS invoice_month, invoice_year, financed_amount
    FROM ({TRACKER_EXTRACT})"""

MARGIN_VAT = build_query(
    "SELECT entity_id, deal_type, vat_amount::DOUBLE AS vat_amount FROM deals"
)

BUYER_COMMISSION_MAX = build_query(
    "SELECT entity_id, buyer_commission_max::DOUBLE AS buyer_commission_max FROM deals"
)

INVOICE_DATE_PARTS = """
    SELECT entity_id, invoice_date, month(invoice_date)::INT AS invoice_month_number,
        year(invoice_date)::INT AS invoice_year
    FROM deal_tracker"""

FINANCED_AMOUNT = build_query(
    "SELECT entity_id, lender, funding_date, financed_amount::DOUBLE AS financed_amount FROM deals"
)

_RAW_TEXT_AMOUNTS = expand_template(
    "SELECT '@_est' AS column_name, @_est AS text FROM deal_tracker",
    [*ESTIMATED_ONLY_COSTS, "seller_attorney", "buyer_appraisal"],
    " UNION ALL ",
)

NUMERIC_COERCE = f"""
    SELECT column_name, text, count(*) AS n_rows, coalesce({amount("text")}, 0)::DOUBLE AS read_as
    FROM ({_RAW_TEXT_AMOUNTS}) GROUP BY column_name, text"""

INVOICED_FILTER = build_query(
    "SELECT entity_id, raw_region, invoice_date FROM prepared"
)

MONTH_COHORT = build_query("SELECT entity_id, invoice_date, month FROM prepared")

REGION_DEFAULT_FILL = build_query("""
    SELECT coalesce(raw_region, 'EDO MEX') AS label, count(*) AS n_rows,
        count(*) - count(raw_region) AS filled_rows
    FROM prepared GROUP BY 1""")

REGION_RARE_BUCKET = build_query("""
    SELECT coalesce(raw_region, 'EDO MEX') AS label, count(*) AS n_rows, region
    FROM prepared GROUP BY 1, 3""")

PREPARE_DEALS = build_query(
    "SELECT entity_id, invoice_date, month, raw_region, region FROM prepared"
)

REGION_CATALOG = build_query("SELECT * FROM entries")
