"""Declared schemas of the source tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marginbook.chart import LEAVES

_LEAF_COLUMNS = [column for leaf in LEAVES.values() for column in sorted(leaf.columns)]

PRICE_COLUMNS = ("sale_price", "sale_price_ex_fee", "buy_price")
COST_COLUMNS = tuple(
    column for column in _LEAF_COLUMNS if column.endswith(("_acc", "_est"))
)
BOOKED_COSTS = tuple(cost for cost in LEAVES if f"{cost}_acc" in COST_COLUMNS)
#: Costs that have both a booked and an estimated column.
PAIRED_COSTS = tuple(cost for cost in BOOKED_COSTS if f"{cost}_est" in COST_COLUMNS)
REMODEL_ESTIMATES = (
    "remodel_upgrades_est",
    "remodel_paint_est",
    "remodel_repairs_est",
    "remodel_kit_est",
)
#: Manually entered estimates that arrive as strings.
TEXT_AMOUNTS = (*REMODEL_ESTIMATES, "seller_attorney_est", "buyer_appraisal_est")
MILESTONES = (
    "purchase_promise_date",
    "purchase_deed_date",
    "remodel_end_date",
    "listed_date",
    "sale_promise_date",
    "sale_deed_date",
)


def _schema(columns: dict[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_TRACKER_COLUMNS = {
    "entity_id": LongType(),
    "region": StringType(),
    "invoice_date": DateType(),
    "deal_type": StringType(),
    **dict.fromkeys(PRICE_COLUMNS, DoubleType()),
    "lender": StringType(),
    "funding_date": DateType(),
    "financing_base": DoubleType(),
    "int_commission_buyer_infra": DoubleType(),
    **{
        name: StringType() if name in TEXT_AMOUNTS else DoubleType()
        for name in COST_COLUMNS
    },
    **dict.fromkeys(MILESTONES, DateType()),
    "est_total_remodel": DoubleType(),
    "acc_total_remodel": DoubleType(),
    "est_total_seller": DoubleType(),
    "est_total_buyer": DoubleType(),
    "est_total_holding": DoubleType(),
    "certificates_quote": DoubleType(),
    "security_quote": DoubleType(),
    "prep_payable": DoubleType(),
    "marketing_model": DoubleType(),
    "fee_flag": StringType(),
    "lender_type": StringType(),
    "holding_days": LongType(),
}

TRACKER = _schema(_TRACKER_COLUMNS)

CHANGES = _schema(
    {
        "change_id": LongType(),
        "op": StringType(),
        "changed_at": TimestampNTZType(),
        "received_at": TimestampNTZType(),
        **_TRACKER_COLUMNS,
    }
)

EXPORT_LINES = _schema(
    {"record_id": LongType(), "file_name": StringType(), "payload": StringType()}
)

#: Declared schemas keyed by table name.
DECLARED_SCHEMAS = {
    "deal_tracker": TRACKER,
    "tracker_changes": CHANGES,
    "tracker_export": EXPORT_LINES,
}
