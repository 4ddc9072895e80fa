"""Reports based on sampling and approximate aggregations."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.chart import ACCOUNTING, LINES, UNITS
from marginbook.functions.money import cast_amounts_to_double
from marginbook.ledger import Ledger
from marginbook.operators import sampling


def audit_sample(spark: SparkSession, source: str) -> DataFrame:
    """Draw a deterministic audit sample of 100 deals per year, weighted by booked direct costs."""
    facts = Ledger.open(spark, source).facts(["direct_costs"], [ACCOUNTING])
    return cast_amounts_to_double(
        sampling.monetary_unit_sample(facts, "direct_costs").drop("view")
    )


def approx_distinct_entities(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct homes sold, by region and year and in total."""
    return sampling.estimate_distinct_homes(Ledger.open(spark, source).prepared())


def approx_line_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quantiles of per-deal amounts for each line and region."""
    money_lines = [line for line in LINES if line != UNITS]
    return sampling.estimate_quantiles(Ledger.open(spark, source).facts(money_lines))


def sampled_statement_preview(spark: SparkSession, source: str) -> DataFrame:
    """Estimate yearly booked headline totals, with standard errors, from a random 10% of deals."""
    lines = ["revenue", "gross_profit", "direct_costs", "contribution_margin"]
    return sampling.preview_totals(Ledger.open(spark, source).sold(), lines)
