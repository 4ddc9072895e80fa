"""Reports on the tracker and on each step that prepares it for the statement."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.money import amount, cast_amounts_to_double, or_zero
from marginbook.jobs.refresh import open_snapshot, write_snapshot
from marginbook.ledger import Ledger
from marginbook.operators.extract import describe_run, extract_deals, profile_tracker
from marginbook.operators.periods import sold_deals
from marginbook.operators.regions import (
    label_or_default,
    map_labels_to_regions,
    with_region_order,
)
from marginbook.sources.schemas import TEXT_AMOUNTS
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.tables import query_tables, read_tracker

log = logging.getLogger(__name__)

_DEAL_LIST = "SELECT entity_id, region, invoice_date, deal_type, lender, funding_date FROM {deal_tracker}"


def source_scan(spark: SparkSession, source: str, sql: str = _DEAL_LIST) -> DataFrame:
    """Run SQL over the source tables. The default query lists each deal's main attributes."""
    return query_tables(spark, source, sql)


def raw_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the raw tracker's row count, date range and region labels."""
    return profile_tracker(read_tracker(spark, source))


def run_metadata(spark: SparkSession, source: str) -> DataFrame:
    """Return the statement's included and excluded row counts, date range, rules and units."""
    return describe_run(read_tracker(spark, source))


def tracker_extract(spark: SparkSession, source: str) -> DataFrame:
    """Return every tracker row with its derived VAT, commission, date and financing columns."""
    return cast_amounts_to_double(extract_deals(read_tracker(spark, source)))


def extract_snapshot(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Snapshot the full tracker, log its profile, and read back each deal's derived columns."""
    output = output or new_scratch_path(spark, "refresh")
    log.info(
        "the snapshot holds %s", snapshot_write(spark, source, output).first().asDict()
    )
    deals = open_snapshot(spark, output).read("deals")
    source_cols = [
        "entity_id",
        "region",
        "invoice_date",
        "deal_type",
        "lender",
        "funding_date",
    ]
    derived_cols = [
        "vat_amount",
        "buyer_commission_max",
        "invoice_month",
        "invoice_year",
    ]
    deals = deals.withColumnRenamed("invoice_month_number", "invoice_month")
    return cast_amounts_to_double(deals, *source_cols, *derived_cols, "financed_amount")


def snapshot_write(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a snapshot of the extract and profile the written data."""
    output = output or new_scratch_path(spark, "refresh")
    snapshot = write_snapshot(read_tracker(spark, source), source, output)
    return profile_tracker(snapshot.read("deals"))


def snapshot_read(spark: SparkSession, source: str) -> DataFrame:
    """Round-trip the extract through a snapshot, as a refresh does, preserving dates."""
    output = new_scratch_path(spark, "refresh")
    write_snapshot(read_tracker(spark, source), source, output)
    return cast_amounts_to_double(open_snapshot(spark, output).read("deals"))


def margin_vat(spark: SparkSession, source: str) -> DataFrame:
    """Return the VAT included in each deal's margin and the deal type, which may be exempt."""
    return tracker_extract(spark, source).select("entity_id", "deal_type", "vat_amount")


def buyer_commission_max(spark: SparkSession, source: str) -> DataFrame:
    """Return the larger of each deal's two internal buyer commission amounts."""
    return tracker_extract(spark, source).select("entity_id", "buyer_commission_max")


def invoice_date_parts(spark: SparkSession, source: str) -> DataFrame:
    """Return each deal's invoice date with its month number and year."""
    date_cols = ["invoice_date", "invoice_month_number", "invoice_year"]
    return tracker_extract(spark, source).select("entity_id", *date_cols)


def financed_amount(spark: SparkSession, source: str) -> DataFrame:
    """Return each deal's financed amount, with the lender and funding date that set its rate."""
    financing_cols = ["lender", "funding_date", "financed_amount"]
    return tracker_extract(spark, source).select("entity_id", *financing_cols)


def numeric_coerce(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct free-text amount per column, with its row count and parsed value."""
    unpivoted = read_tracker(spark, source).unpivot(
        [], list(TEXT_AMOUNTS), "column_name", "text"
    )
    counts = unpivoted.groupBy("column_name", "text").agg(F.count("*").alias("n_rows"))
    return cast_amounts_to_double(
        counts.withColumn("read_as", or_zero(amount(counts, "text")))
    )


def invoiced_filter(spark: SparkSession, source: str) -> DataFrame:
    """Return the invoiced deals. Only these are included in the statement."""
    return sold_deals(read_tracker(spark, source)).select(
        "entity_id", "raw_region", "invoice_date"
    )


def month_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Return the reporting month of each sold deal."""
    return sold_deals(read_tracker(spark, source)).select(
        "entity_id", "invoice_date", "month"
    )


def region_default_fill(spark: SparkSession, source: str) -> DataFrame:
    """Fill null region labels with the default, then count sold deals and filled rows per label."""
    sold = sold_deals(read_tracker(spark, source))
    by_label = sold.groupBy(label_or_default("raw_region").alias("label"))
    filled_count = F.count_if(F.col("raw_region").isNull())
    return by_label.agg(F.count("*").alias("n_rows"), filled_count.alias("filled_rows"))


def region_rare_bucket(spark: SparkSession, source: str) -> DataFrame:
    """Return each label's sold deal count and reporting region. Rare labels map to Other."""
    return map_labels_to_regions(sold_deals(read_tracker(spark, source)))


def prepare_deals(spark: SparkSession, source: str) -> DataFrame:
    """Return every sold deal with its reporting month and region."""
    prepared = Ledger.open(spark, source).prepared()
    return prepared.select("entity_id", "invoice_date", "month", "raw_region", "region")


def region_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Return each region's sold deal count and report order: largest first, then Other, Total."""
    return with_region_order(Ledger.open(spark, source).region_entries())
