"""Fact reports with statement lines per sold deal, in full or by section."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.chart import FALLBACK_COSTS, LINES, SYNTHETIC
from marginbook.functions.money import cast_amounts_to_double
from marginbook.jobs.refresh import export_chunks, refresh_facts
from marginbook.ledger import Ledger
from marginbook.operators.columnar import unpack_facts
from marginbook.sources.scratch import new_scratch_path


def entity_facts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish all lines of every sold deal in both views and read them back with string IDs."""
    return _publish_and_read_facts(spark, source, output, "parquet")


def facts_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export facts as gzipped JSON Lines by view and month, for tools without Parquet support."""
    return _publish_and_read_facts(spark, source, output, "json")


def facts_columnar(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export facts as compact JSON chunks and unpack three key lines as a client would."""
    export = export_chunks(
        Ledger.open(spark, source), output or new_scratch_path(spark, "chunks")
    )
    return unpack_facts(
        export.read("chunks"), ["revenue", "direct_costs", "contribution_margin"]
    )


def estimate_fallback(spark: SparkSession, source: str) -> DataFrame:
    """Return the per-deal costs that fall back to the booked amount when there is no estimate."""
    return cast_amounts_to_double(
        Ledger.open(spark, source).facts(FALLBACK_COSTS, [SYNTHETIC])
    )


def view_source_pick(spark: SparkSession, source: str) -> DataFrame:
    """Return the per-deal costs that can fall back to the booked amount, in both views."""
    return cast_amounts_to_double(Ledger.open(spark, source).facts(FALLBACK_COSTS))


def lines_gross_profit(spark: SparkSession, source: str) -> DataFrame:
    """Return each deal's lines from revenue through gross profit excluding VAT."""
    return _load_section_facts(spark, source, "units", "gross_profit_ex_vat")


def lines_remodeling(spark: SparkSession, source: str) -> DataFrame:
    """Return remodeling costs per deal: a booked total (accounting) or by trade (synthetic)."""
    return _load_section_facts(spark, source, "remodel_upgrades", "remodeling")


def lines_seller_costs(spark: SparkSession, source: str) -> DataFrame:
    """Return each deal's seller-side (acquisition) legal costs."""
    return _load_section_facts(spark, source, "seller_attorney", "seller_costs")


def lines_transaction_costs(spark: SparkSession, source: str) -> DataFrame:
    """Return each deal's buyer-side legal costs and the combined buyer and seller total."""
    return _load_section_facts(spark, source, "buyer_file_opening", "transaction_costs")


def lines_holding(spark: SparkSession, source: str) -> DataFrame:
    """Return each deal's holding costs from purchase to sale."""
    return _load_section_facts(spark, source, "holding_admin", "holding")


def lines_security(spark: SparkSession, source: str) -> DataFrame:
    """Return each deal's alarm costs, booked or estimated depending on the view."""
    return _load_section_facts(spark, source, "alarms", "security")


def lines_commercial(spark: SparkSession, source: str) -> DataFrame:
    """Return each deal's external and internal commissions."""
    return _load_section_facts(spark, source, "ext_commission_buyer", "commercial")


def lines_contribution_margin(spark: SparkSession, source: str) -> DataFrame:
    """Return each deal's lines from direct costs through contribution margin."""
    return _load_section_facts(spark, source, "direct_costs", "contribution_margin")


def _load_section_facts(
    spark: SparkSession, source: str, first: str, last: str
) -> DataFrame:
    lines = LINES[LINES.index(first) : LINES.index(last) + 1]
    return cast_amounts_to_double(Ledger.open(spark, source).facts(lines))


def _publish_and_read_facts(
    spark: SparkSession, source: str, output: str | None, file_format: str
) -> DataFrame:
    output = output or new_scratch_path(spark, "facts")
    facts = refresh_facts(spark, source, output, file_format=file_format).facts()
    return cast_amounts_to_double(
        facts.withColumn("entity_id", F.col("entity_id").cast("string"))
    )
