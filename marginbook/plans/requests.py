"""Reports driven by the ``report_requests`` table, one per request type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.catalog import LineCatalog
from marginbook.functions.money import cast_amounts_to_double
from marginbook.ledger import Ledger
from marginbook.operators import requests
from marginbook.operators.compare import BASE_LINES, INSIGHT_LINES
from marginbook.operators.periods import describe_periods
from marginbook.sources.releases import publish_table
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.tables import read_catalog, read_table


def request_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return each request's period after applying defaults and resolving inverted ranges."""
    requests_df = read_table(spark, source, "report_requests").where(
        F.col("kind") != requests.CELL_DRILL
    )
    resolved_df = requests.resolve_requests(
        requests_df, Ledger.open(spark, source).axis
    )
    return describe_periods(resolved_df, "request_id")


def answer_statement_requests(
    spark: SparkSession, source: str, rejects: str | None = None
) -> DataFrame:
    """Return the statement for each request's view, region and period."""
    ledger, catalog, requests_df = _load_valid_requests(
        spark, source, rejects, requests.STATEMENT
    )
    return cast_amounts_to_double(
        requests.answer_statements(requests_df, ledger.statement(), catalog)
    )


def answer_comparison_requests(
    spark: SparkSession, source: str, rejects: str | None = None
) -> DataFrame:
    """Compare the regions in each request and flag the best and worst."""
    ledger, catalog, requests_df = _load_valid_requests(
        spark, source, rejects, requests.COMPARISON
    )
    statement = ledger.statement([*BASE_LINES, *catalog.headline().names])
    return requests.answer_comparisons(requests_df, statement, ledger.regions, catalog)


def answer_insight_requests(
    spark: SparkSession, source: str, rejects: str | None = None
) -> DataFrame:
    """Return the best and worst regions on four key margins for each comparison request."""
    ledger, _, requests_df = _load_valid_requests(
        spark, source, rejects, requests.COMPARISON
    )
    statement = ledger.statement([*BASE_LINES, *INSIGHT_LINES])
    return requests.answer_insights(requests_df, statement, ledger.regions)


def answer_drill_requests(
    spark: SparkSession, source: str, rejects: str | None = None
) -> DataFrame:
    """Summarize each requested drill-down into a monthly cell or over a period."""
    ledger, catalog, requests_df = _load_valid_requests(
        spark, source, rejects, *requests.DRILLS
    )
    lines = requests.filter_requested_lines(requests_df, catalog)
    return cast_amounts_to_double(
        requests.answer_drills(requests_df, ledger.facts(lines.names), lines)
    )


def _load_valid_requests(
    spark: SparkSession, source: str, rejects: str | None, *kinds: str
) -> tuple[Ledger, LineCatalog, DataFrame]:
    """Load valid requests of the given kinds and write invalid ones to ``rejects``."""
    ledger = Ledger.open(spark, source)
    catalog = read_catalog(spark, source)
    requests_df = read_table(spark, source, "report_requests").where(
        F.col("kind").isin(*kinds)
    )
    resolved_df = requests.resolve_requests(requests_df, ledger.axis)
    valid_df, rejected_df = requests.split_rejects(resolved_df, catalog)
    publish_table(
        rejected_df, rejects or new_scratch_path(spark, "requests"), "rejects"
    )
    return ledger, catalog, valid_df
