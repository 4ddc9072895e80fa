"""Data quality reports for the tracker and the published figures."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.functions.money import cast_amounts_to_double
from marginbook.jobs.refresh import publish_statement
from marginbook.jobs.tracker import review_tracker
from marginbook.ledger import Ledger
from marginbook.operators import quality, slips
from marginbook.operators.credit_notes import match_credit_notes
from marginbook.operators.periods import sold_deals
from marginbook.operators.reconcile import check_hierarchy, reconcile_facts
from marginbook.operators.statement import CELL_KEY
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.tables import read_catalog, read_tracker


def validate_tracker(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the rows that fail each validation rule and write those rows to a review table."""
    return review_tracker(
        read_tracker(spark, source), output or new_scratch_path(spark, "review")
    )


def amount_coercion_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count null, unparseable, zero, negative and positive values in each amount column."""
    return cast_amounts_to_double(quality.audit_amounts(read_tracker(spark, source)))


def estimate_fallback_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Measure estimate coverage in the estimate-first view, by cost and month."""
    return cast_amounts_to_double(
        quality.estimate_coverage(sold_deals(read_tracker(spark, source)))
    )


def source_subtotal_check(spark: SparkSession, source: str) -> DataFrame:
    """Compare the source's subtotal columns with the sums of their components."""
    return cast_amounts_to_double(
        quality.check_source_subtotals(sold_deals(read_tracker(spark, source)))
    )


def repeated_entity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find homes counted more than once because of duplicates, credit notes or reinvoicing."""
    return cast_amounts_to_double(
        quality.audit_repeated_homes(Ledger.open(spark, source).prepared())
    )


def credit_note_matches(spark: SparkSession, source: str) -> DataFrame:
    """Match each credit note to the invoice it reverses and report whether they share a cell."""
    return cast_amounts_to_double(
        match_credit_notes(Ledger.open(spark, source).prepared())
    )


def tenfold_slips(spark: SparkSession, source: str) -> DataFrame:
    """Find booked and estimated costs that differ by about 10x, suggesting an extra digit."""
    return cast_amounts_to_double(
        slips.find_tenfold_errors(Ledger.open(spark, source).prepared())
    )


def wrong_sign_bursts(spark: SparkSession, source: str) -> DataFrame:
    """Flag months with a spike in the rate of wrong-sign bookings for a cost."""
    return slips.find_wrong_sign_spikes(sold_deals(read_tracker(spark, source)))


def line_hierarchy_check(spark: SparkSession, source: str) -> DataFrame:
    """Compare each statement subtotal with the sum of its visible detail lines."""
    statement = Ledger.open(spark, source).statement()
    return cast_amounts_to_double(
        check_hierarchy(statement, read_catalog(spark, source))
    )


def facts_statement_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile published cells against the sums of their facts and return the differences."""
    publication = publish_statement(
        spark, source, new_scratch_path(spark, "refresh"), with_facts=True
    )
    differences = reconcile_facts(publication.statement(), publication.facts())
    return cast_amounts_to_double(
        differences, *CELL_KEY, "value", "facts_sum", "difference", "fact_rows"
    )
