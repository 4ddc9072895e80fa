"""DuckDB definitions of the reports in :mod:`marginbook.plans.facts`."""

from marginbook.plans.shared_sql import (
    FALLBACK_COSTS,
    MONEY_LINES,
    cast_doubles_sql,
    build_query,
)

_DEAL_KEYS = "view, entity_id, region, month"
_EXPORT_DEAL_KEYS = "view, entity_id::VARCHAR AS entity_id, region, month"


def _section_sql(first_line: str, last_line: str, key_columns: str = _DEAL_KEYS) -> str:
    lines = MONEY_LINES[
        MONEY_LINES.index(first_line) : MONEY_LINES.index(last_line) + 1
    ]
    return build_query(f"SELECT {key_columns}, {cast_doubles_sql(lines)} FROM facts")


ENTITY_FACTS = build_query(
    f"SELECT {_EXPORT_DEAL_KEYS}, units, {cast_doubles_sql(MONEY_LINES)} FROM facts"
)

FACTS_EXPORT = ENTITY_FACTS

FACTS_COLUMNAR = build_query(f"""
    SELECT {_EXPORT_DEAL_KEYS}, {cast_doubles_sql(["revenue", "direct_costs", "contribution_margin"])}
    FROM facts""")

VIEW_SOURCE_PICK = build_query(
    f"SELECT {_DEAL_KEYS}, {cast_doubles_sql(FALLBACK_COSTS)} FROM facts"
)

ESTIMATE_FALLBACK = f"{VIEW_SOURCE_PICK} WHERE view = 'synthetic'"

LINES_GROSS_PROFIT = _section_sql(
    "revenue_ex_fee", "gross_profit_ex_vat", f"{_DEAL_KEYS}, units"
)
LINES_REMODELING = _section_sql("remodel_upgrades", "remodeling")
LINES_SELLER_COSTS = _section_sql("seller_attorney", "seller_costs")
LINES_TRANSACTION_COSTS = _section_sql("buyer_file_opening", "transaction_costs")
LINES_HOLDING = _section_sql("holding_admin", "holding")
LINES_SECURITY = _section_sql("alarms", "security")
LINES_COMMERCIAL = _section_sql("ext_commission_buyer", "commercial")
LINES_CONTRIBUTION_MARGIN = _section_sql("direct_costs", "contribution_margin")
