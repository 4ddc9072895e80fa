"""DuckDB reference queries for each streaming job's output after processing a full input table."""

from marginbook.plans.changes_sql import CURRENT_IMAGES, INGEST_EXPORT_FILES, KEY_TOTALS
from marginbook.plans.shared_sql import (
    BOOKED_COSTS,
    amount,
    expand_template,
    build_query,
)

_STATUSES = ["ok", "malformed", "bad_id", "bad_date"]

CURRENT_MARGIN = build_query(
    f"SELECT view, month, {KEY_TOTALS} FROM exact_facts GROUP BY view, month",
    CURRENT_IMAGES,
)

SIGN_ALERTS = f"""
    SELECT DISTINCT change_id, line, entity_id, changed_at, region, value::DOUBLE AS value
    FROM (UNPIVOT (
        SELECT change_id, entity_id, changed_at, region,
            {expand_template(f"round(-{amount('@_acc')}, 2) AS @", BOOKED_COSTS)}
        FROM tracker_changes WHERE op != 'delete')
        ON {expand_template("@", BOOKED_COSTS)} INTO NAME line VALUE value)
    WHERE value > 0"""

ANOMALY_EPISODES = f"""
    WITH edits AS (
        SELECT *, row_number() OVER home AS version, lead(changed_at) OVER home AS next_at,
            lead(op) OVER home AS next_op
        FROM (SELECT DISTINCT change_id, entity_id, changed_at, op FROM tracker_changes)
        WINDOW home AS (PARTITION BY entity_id ORDER BY changed_at, change_id)),
    flagged AS (
        SELECT *, version - row_number() OVER (PARTITION BY entity_id ORDER BY version) AS run
        FROM edits SEMI JOIN ({SIGN_ALERTS}) USING (change_id))
    SELECT first(change_id ORDER BY version) AS opening_change_id, entity_id,
        min(changed_at) AS opened_at, last(next_at ORDER BY version) AS closed_at,
        count(*) AS changes,
        CASE WHEN closed_at IS NULL THEN 'open'
            WHEN last(next_op ORDER BY version) = 'delete' THEN 'deleted'
            ELSE 'corrected' END AS outcome
    FROM flagged GROUP BY entity_id, run"""

CHANGE_ACTIVITY = """
    SELECT changed_at::DATE AS day, count(*) AS changes, count(*) FILTER (op = 'delete') AS deletes,
        count(DISTINCT entity_id) AS entities,
        count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes,
        count(*) FILTER (op != 'delete' AND invoice_date < date_trunc('month', changed_at))
            AS past_month_changes
    FROM (SELECT DISTINCT * FROM tracker_changes) GROUP BY 1"""

EXPORT_QUALITY = f"""
    SELECT file_name, count(*) AS n_lines,
        {expand_template("count(*) FILTER (status = '@') AS @_lines", _STATUSES)},
        count(invoice_date) AS sold_lines,
        sum(if(invoice_date IS NULL, 0, coalesce({amount("sale_price")}, 0)))::DOUBLE AS revenue
    FROM ({INGEST_EXPORT_FILES}) GROUP BY file_name"""
