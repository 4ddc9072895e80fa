"""Match credit notes to the invoices they reverse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import amount
from marginbook.operators.joins import LookupTable
from marginbook.operators.ranking import with_running_totals

_SALE_KEY = ("entity_id", "amount")


def match_credit_notes(prepared_deals: DataFrame) -> DataFrame:
    """Match each credit note (negative-price sale) to an invoice with the same home and ``amount``.

    Multiple notes and invoices are paired in order (``note_no``), so no invoice is reversed twice
    and a bulk id cannot cause a many-to-many join. A pair with ``status`` ``same_cell`` cancels
    out; ``other_cell`` overstates one month or region and understates another; an ``unmatched``
    note deducts revenue that was never recorded.
    """
    price = amount(prepared_deals, "sale_price")
    sale_cols = [
        "entity_id",
        F.abs(price).alias("amount"),
        "invoice_date",
        "month",
        "region",
    ]
    credit_notes = prepared_deals.where(price < 0).select(sale_cols)
    credited_keys = LookupTable(credit_notes.select(*_SALE_KEY).distinct())
    invoices = credited_keys.join_to(
        prepared_deals.where(price > 0).select(sale_cols), _SALE_KEY, "left_semi"
    )

    status = (
        F.when(F.col("invoice").isNull(), "unmatched")
        .when(
            F.expr("note.month = invoice.month AND note.region = invoice.region"),
            "same_cell",
        )
        .otherwise("other_cell")
    )
    return (
        _number_sales(credit_notes, "note")
        .join(_number_sales(invoices, "invoice"), [*_SALE_KEY, "note_no"], "left")
        .select(
            *_SALE_KEY,
            "note_no",
            F.col("note.invoice_date").alias("note_date"),
            F.col("note.region").alias("note_region"),
            F.col("invoice.invoice_date"),
            F.col("invoice.region").alias("invoice_region"),
            status.alias("status"),
        )
    )


def _number_sales(sales: DataFrame, struct_name: str) -> DataFrame:
    numbered = with_running_totals(
        sales, _SALE_KEY, ["invoice_date", "region"], sales=F.lit(1)
    )
    details = F.struct("invoice_date", "month", "region").alias(struct_name)
    return numbered.select(*_SALE_KEY, F.col("running_sales").alias("note_no"), details)
