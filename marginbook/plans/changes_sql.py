"""DuckDB definitions of the reports in :mod:`marginbook.plans.changes`."""

from marginbook.plans.shared_sql import (
    COST_COLUMNS,
    PRICES,
    amount,
    expand_template,
    build_query,
)
from marginbook.plans.statement_sql import CELL_VALUES

_NEWEST_FIRST = "ORDER BY changed_at DESC, change_id DESC"

CURRENT_IMAGES = f"""
    SELECT * EXCLUDE (op, changed_at, received_at) FROM (
        FROM tracker_changes QUALIFY row_number() OVER (PARTITION BY entity_id {_NEWEST_FIRST}) = 1)
    WHERE op != 'delete'"""

KEY_TOTALS = "count(*) AS units, " + expand_template(
    "round(sum(@), 2)::DOUBLE AS @", ["revenue", "direct_costs", "contribution_margin"]
)


def _merged(tracker: str) -> str:
    return f"""
        SELECT * FROM {tracker} ANTI JOIN tracker_changes USING (entity_id)
        UNION ALL BY NAME {CURRENT_IMAGES}"""


_MERGED_TRACKER = _merged("deal_tracker")

_VALIDATED_EXPORT_LINES = """
    WITH documents AS (
        SELECT *, CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
        FROM tracker_export),
    judged AS (
        SELECT *, json_extract_string(doc, '$.entity_id') AS id,
            json_extract_string(doc, '$.invoice_date') AS day,
            CASE WHEN doc IS NULL THEN 'malformed'
                WHEN NOT regexp_full_match(id, '[+-]?[0-9]+')
                    OR id IS NOT NULL AND TRY_CAST(id AS BIGINT) IS NULL THEN 'bad_id'
                WHEN day IS DISTINCT FROM strftime(TRY_CAST(day AS DATE), '%Y-%m-%d')
                    THEN 'bad_date'
                ELSE 'ok' END AS status
        FROM documents)"""

INGEST_EXPORT_FILES = f"""{_VALIDATED_EXPORT_LINES}
    SELECT record_id, file_name, status, TRY_CAST(id AS BIGINT) AS entity_id,
        json_extract_string(doc, '$.region') AS region, TRY_CAST(day AS DATE) AS invoice_date,
        {amount("json_extract_string(doc, '$.sale_price')")}::DOUBLE AS sale_price,
        {amount("json_extract_string(doc, '$.buy_price')")}::DOUBLE AS buy_price
    FROM judged WHERE status = 'ok'
    UNION ALL BY NAME SELECT record_id, file_name, status FROM judged WHERE status != 'ok'"""

EXPORT_SCHEMA_DRIFT = f"""{_VALIDATED_EXPORT_LINES},
    taken AS (SELECT file_name, record_id, doc FROM judged WHERE status != 'malformed'),
    entries AS (
        SELECT file_name, record_id, entry.key AS field, last(entry.type ORDER BY entry.id) AS type
        FROM taken, json_each(doc) AS entry GROUP BY ALL),
    fields AS (
        SELECT file_name, field FROM entries
        UNION SELECT file_name, column_name FROM taken, (DESCRIBE deal_tracker))
    SELECT file_name, field, count(*) FILTER (coalesce(type, 'NULL') = 'NULL') AS absent_lines,
        count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_lines,
        count(*) FILTER (type = 'VARCHAR') AS text_lines,
        count(*) FILTER (type IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS other_lines,
        CASE WHEN field NOT IN (SELECT column_name FROM (DESCRIBE deal_tracker)) THEN 'unknown'
            WHEN absent_lines = count(*) THEN 'absent'
            WHEN sign(number_lines) + sign(text_lines) + sign(other_lines) > 1 THEN 'mixed'
            ELSE 'ok' END AS status
    FROM fields JOIN taken USING (file_name) LEFT JOIN entries USING (file_name, record_id, field)
    GROUP BY file_name, field"""

MERGE_TRACKER_CHANGES = f"""
    SELECT entity_id, region, invoice_date, deal_type,
        {expand_template("if(isnan(@), NULL, @) AS @", ["sale_price", "buy_price", "financing_costs_acc"])},
        change_id
    FROM ({_MERGED_TRACKER})"""

DEAL_HISTORY = """
    SELECT change_id, entity_id, row_number() OVER home AS version, changed_at AS valid_from,
        lead(changed_at) OVER home AS valid_to, op = 'delete' AS is_deleted,
        valid_to IS NULL AND NOT is_deleted AS is_current,
        if(is_deleted, NULL, region) AS region, if(is_deleted, NULL, invoice_date) AS invoice_date,
        if(is_deleted OR isnan(sale_price), NULL, sale_price) AS sale_price
    FROM (SELECT DISTINCT * FROM tracker_changes)
    WINDOW home AS (PARTITION BY entity_id ORDER BY changed_at, change_id)"""

INCREMENTAL_STATEMENT_REFRESH = build_query(CELL_VALUES, _MERGED_TRACKER)

CONSOLIDATED_STATEMENT = build_query(
    f"""
    SELECT view, if(is_total, 'Total', region) AS region, is_total, month, {KEY_TOTALS}
    FROM exact_facts, scopes GROUP BY 1, 2, 3, 4""",
    tracker=_merged(f"""({_VALIDATED_EXPORT_LINES}
        FROM deal_tracker UNION ALL BY NAME
        SELECT TRY_CAST(id AS BIGINT) AS entity_id, TRY_CAST(day AS DATE) AS invoice_date,
            {expand_template("doc ->> '$.@' AS @", ["region", "deal_type", *PRICES, *COST_COLUMNS])}
        FROM judged WHERE status = 'ok')"""),
)

_MONTH_ENDS = (
    "SELECT DISTINCT strftime(received_at, '%Y-%m') AS as_of FROM tracker_changes"
)
_RELEASES = f"SELECT '' AS as_of UNION {_MONTH_ENDS}"


def _tracker_as_of(as_of_query: str) -> str:
    return f"""
        WITH states AS ({as_of_query}),
        winners AS (
            FROM tracker_changes JOIN states ON strftime(received_at, '%Y-%m') <= as_of
            QUALIFY row_number() OVER (PARTITION BY as_of, entity_id {_NEWEST_FIRST}) = 1)
        SELECT * FROM (FROM deal_tracker, states) ANTI JOIN winners USING (as_of, entity_id)
        UNION ALL BY NAME SELECT * FROM winners WHERE op != 'delete'"""


STATEMENT_AS_OF = build_query(
    f"""
    SELECT as_of, view, month, {KEY_TOTALS}
    FROM exact_facts JOIN deals USING (row_id) GROUP BY 1, 2, 3""",
    _tracker_as_of(_MONTH_ENDS),
)

PUBLICATION_RETENTION = build_query(
    f"""
    WITH sales AS (
        SELECT as_of, month, coalesce(raw_region, 'EDO MEX') AS label,
            count(raw_region) OVER (PARTITION BY as_of, label) BETWEEN 1 AND 49
                AND label != 'GUANAJUATO' AS is_rare
        FROM prepared),
    sizes AS (
        SELECT as_of, count(*) AS sold,
            count(DISTINCT month) + count(DISTINCT (month, if(is_rare, 'Other', label))) AS filled
        FROM sales GROUP BY as_of),
    margins AS (
        SELECT as_of, month, round(sum(contribution_margin), 2) AS margin
        FROM exact_facts JOIN deals USING (row_id) WHERE view = 'accounting' GROUP BY ALL)
    SELECT row_number() OVER (ORDER BY r.as_of)::INT AS release, nullif(r.as_of, '') AS as_of,
        row_number() OVER (ORDER BY r.as_of DESC) <= 2 AS kept,
        (SELECT count(*) FROM tracker t WHERE t.as_of = r.as_of) AS snapshot_rows,
        2 * 48 * coalesce(filled, 0) AS statement_cells, 2 * coalesce(sold, 0) AS fact_rows,
        (SELECT coalesce(sum(margin), 0) FROM margins m WHERE m.as_of = r.as_of)::DOUBLE
            AS contribution_margin
    FROM ({_RELEASES}) r LEFT JOIN sizes USING (as_of)""",
    _tracker_as_of(_RELEASES),
)

RESTATEMENT_REPORT = f"""
    SELECT view, region, is_total, month, line,
        CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
        o.value::DOUBLE AS old_value, n.value::DOUBLE AS new_value,
        (coalesce(n.value, 0) - coalesce(o.value, 0))::DOUBLE AS difference
    FROM ({build_query("FROM cells")}) o
    FULL JOIN ({build_query("FROM cells", _MERGED_TRACKER)}) n USING (view, region, is_total, month, line)
    WHERE o.value IS DISTINCT FROM n.value"""

_ENTITY_TOTALS = """
    SELECT view, region, month, entity_id, count(*) AS n, sum(revenue) AS revenue,
        sum(direct_costs) AS costs, sum(contribution_margin) AS margin
    FROM facts GROUP BY ALL"""

RESTATEMENT_DRILL = f"""
    WITH sides AS (
        SELECT *, -1 AS side FROM ({build_query(_ENTITY_TOTALS)})
        UNION ALL SELECT *, 1 FROM ({build_query(_ENTITY_TOTALS, _MERGED_TRACKER)})),
    homes AS (
        SELECT view, region, month, entity_id, sum(if(side < 0, n, 0))::BIGINT AS old_rows,
            sum(if(side > 0, n, 0))::BIGINT AS new_rows,
            sum(side * revenue)::DOUBLE AS revenue_change,
            sum(side * costs)::DOUBLE AS direct_costs_change,
            sum(side * margin)::DOUBLE AS margin_change
        FROM sides GROUP BY ALL)
    SELECT view, region, month, entity_id,
        CASE WHEN entity_id IS NULL OR entity_id NOT IN (SELECT entity_id FROM tracker_changes)
                THEN 'relabelled'
            WHEN sum(old_rows) OVER home = 0 THEN 'added'
            WHEN sum(new_rows) OVER home = 0 THEN 'removed'
            WHEN old_rows = 0 OR new_rows = 0 THEN 'moved' ELSE 'revised' END AS cause,
        old_rows, new_rows, revenue_change, direct_costs_change, margin_change
    FROM homes WINDOW home AS (PARTITION BY entity_id)
    QUALIFY old_rows != new_rows OR revenue_change != 0 OR direct_costs_change != 0
        OR margin_change != 0"""

_REGION_LABEL_COUNTS = (
    "SELECT raw_region, region, count(*) AS n_rows FROM prepared GROUP BY ALL"
)

REGION_RELABEL_AUDIT = f"""
    SELECT coalesce(o.raw_region, n.raw_region) AS raw_region, coalesce(o.n_rows, 0) AS old_rows,
        coalesce(n.n_rows, 0) AS new_rows, o.region AS old_region, n.region AS new_region,
        coalesce(o.region != n.region, false) AS relabelled
    FROM ({build_query(_REGION_LABEL_COUNTS)}) o
    FULL JOIN ({build_query(_REGION_LABEL_COUNTS, _MERGED_TRACKER)}) n ON o.raw_region IS NOT DISTINCT FROM n.raw_region
    WHERE old_rows != new_rows OR relabelled"""

_FACT_MONTHS = """
    SELECT view, region, month,
        coalesce(year >= (SELECT year(max(invoice_date)) FROM deal_tracker), true) AS rewritten,
        count(*) AS fact_rows, sum(revenue)::DOUBLE AS revenue,
        sum(contribution_margin)::DOUBLE AS contribution_margin
    FROM facts GROUP BY view, region, month, year"""

BACKFILL_OPEN_YEAR = f"""
    ({build_query(_FACT_MONTHS)} WHERE NOT rewritten)
    UNION ALL ({build_query(_FACT_MONTHS, _MERGED_TRACKER)} WHERE rewritten)"""
