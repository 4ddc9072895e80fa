"""Statement analysis reports: trends, variances between views, segments and obligations."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.chart import KEY_LINES, UNITS
from marginbook.functions.money import cast_amounts_to_double
from marginbook.ledger import Ledger
from marginbook.operators import inventory, obligations, segments, trends, variance
from marginbook.operators.lines import deal_lines
from marginbook.operators.statement import REGION_KEY
from marginbook.sources.layout import repartition_if_small


def view_variance(spark: SparkSession, source: str) -> DataFrame:
    """Return the statement cells that differ between the synthetic and accounting views."""
    return cast_amounts_to_double(
        variance.cell_variances(Ledger.open(spark, source).statement())
    )


def view_variance_top_deals(spark: SparkSession, source: str) -> DataFrame:
    """List the top 20 deals per region and year by margin variance between views, with drivers."""
    deals = variance.largest_margin_gaps(
        repartition_if_small(Ledger.open(spark, source).prepared())
    )
    variance_cols = ["accounting_margin", "gap", "driver"]
    return cast_amounts_to_double(
        deals, "region", "year", "rank", "entity_id", "month", *variance_cols
    )


def statement_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return key lines with prior-month, prior-year, year-to-date and trailing 12-month values."""
    statement = Ledger.open(spark, source).statement([*KEY_LINES, "gross_profit"])
    return cast_amounts_to_double(trends.with_trend_metrics(statement))


def calendar_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up the statement by calendar quarter and year, with revenue shares."""
    rollup = trends.aggregate_by_quarter_and_year(
        Ledger.open(spark, source).statement()
    )
    return cast_amounts_to_double(
        rollup, *REGION_KEY, "period", "line", "amount", "n_months", "share"
    )


def margin_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each year-on-year margin change into volume, regional mix and rate effects."""
    statement = Ledger.open(spark, source).statement([UNITS, "contribution_margin"])
    return cast_amounts_to_double(trends.build_margin_bridge(statement))


def segment_statement(spark: SparkSession, source: str) -> DataFrame:
    """Sum key lines per year by deal type, lender, lender type and fee flag."""
    lines = [*KEY_LINES, "gross_profit", "financing_costs"]
    return cast_amounts_to_double(
        segments.sum_by_segment(Ledger.open(spark, source).sold(), lines)
    )


def margin_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Measure margin concentration by grouping deals into deciles, highest margin first."""
    sold = repartition_if_small(Ledger.open(spark, source).sold())
    bands = segments.margin_bands(
        deal_lines(sold, [], ["contribution_margin"]), bands=10
    )
    return cast_amounts_to_double(bands.withColumnRenamed("band", "decile"))


def loss_causes(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each region's loss-making sales to price, VAT, direct costs or financing."""
    facts = Ledger.open(spark, source).facts(
        ["revenue", *segments.LOSS_CAUSES.values()]
    )
    return cast_amounts_to_double(segments.losses_by_cause(facts))


def vat_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute the VAT due on margins per region and month, and count untaxed deals by reason."""
    return cast_amounts_to_double(
        obligations.vat_due(Ledger.open(spark, source).prepared())
    )


def financing_by_lender(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each lender's monthly funding, its cost and the amount tied up in unsold homes."""
    return cast_amounts_to_double(
        obligations.financing(Ledger.open(spark, source).deals)
    )


def buyer_commission_gap(spark: SparkSession, source: str) -> DataFrame:
    """Return expected but unbooked internal buyer commissions per region and month."""
    return cast_amounts_to_double(
        obligations.commission_shortfall(Ledger.open(spark, source).prepared())
    )


def inventory_aging(spark: SparkSession, source: str) -> DataFrame:
    """Summarise unsold homes (excluded from the statement) and their invested capital by age."""
    return cast_amounts_to_double(
        inventory.age_unsold(Ledger.open(spark, source).all_deals())
    )


def inventory_rollforward(spark: SparkSession, source: str) -> DataFrame:
    """Return each region's monthly inventory roll-forward, with the closing purchase value."""
    return cast_amounts_to_double(
        inventory.roll_forward(Ledger.open(spark, source).all_deals())
    )


def sell_through_curve(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each region's sell-through rate at 30-day intervals, accounting for unsold homes."""
    return inventory.sell_through(Ledger.open(spark, source).all_deals())


def milestone_durations(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the days sold homes spent in each stage from purchase promise to sale deed."""
    return inventory.stage_durations(Ledger.open(spark, source).prepared())
