"""Reports based on statistical and ML models fitted to deal data."""

from pyspark.sql import DataFrame, SparkSession

from marginbook.chart import ACCOUNTING, COST_CATEGORIES, KEY_LINES, UNITS
from marginbook.functions.money import cast_amounts_to_double
from marginbook.ledger import Ledger
from marginbook.models.effects import fit_additive_effects
from marginbook.models.forecast import backtest, complete_months, forecast
from marginbook.models.outliers import (
    MIX_LINES,
    find_cost_outliers,
    score_unusual_deals,
)
from marginbook.models.predictions import predict_remodeling, score_loss_risk
from marginbook.models.profiles import cluster_cost_profiles
from marginbook.models.region_classifier import predict_regions
from marginbook.models.regression import calibrate_estimates, explain_margin
from marginbook.operators.labels import cluster_labels, find_misspelled_region_deals
from marginbook.operators.lines import sum_lines
from marginbook.sources.layout import repartition_if_small
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.tables import read_tracker

_FORECAST_LINES = (UNITS, "revenue", "contribution_margin")
_TEST_PERIOD = "last_6"


def cost_outliers_clipped(spark: SparkSession, source: str) -> DataFrame:
    """Find booked cost outliers per region, clipping iteratively to detect masked outliers."""
    facts = Ledger.open(spark, source).facts(
        ["revenue", *COST_CATEGORIES], [ACCOUNTING]
    )
    metric_columns = ["value", "cost_share", "removed_in_round"]
    return cast_amounts_to_double(
        find_cost_outliers(facts),
        "region",
        "line",
        "entity_id",
        "month",
        *metric_columns
    )


def unusual_deal_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank sold deals by the anomaly score of their price and cost mix, most anomalous first."""
    facts = Ledger.open(spark, source).facts(MIX_LINES, [ACCOUNTING])
    return cast_amounts_to_double(score_unusual_deals(facts))


def region_month_effects(spark: SparkSession, source: str) -> DataFrame:
    """Fit additive region and month effects on per-unit margin, each controlling for the other."""
    return fit_additive_effects(
        Ledger.open(spark, source).facts(["contribution_margin"])
    )


def region_label_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Suggest canonical labels for misspelled regions so deals can be reassigned from ``Other``."""
    return cluster_labels(read_tracker(spark, source))


def region_rescue(spark: SparkSession, source: str) -> DataFrame:
    """Sum the booked amounts that correcting typos would reassign from ``Other`` to each region."""
    ledger = Ledger.open(spark, source)
    mislabelled_deals = find_misspelled_region_deals(
        ledger.prepared(), cluster_labels(ledger.deals), ledger.regions
    )
    reassigned_totals = sum_lines(
        mislabelled_deals, ["canonical"], KEY_LINES, [ACCOUNTING]
    )
    return cast_amounts_to_double(
        reassigned_totals.withColumnRenamed("canonical", "region").drop("view")
    )


def estimate_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Regress booked amounts on estimates for each cost line."""
    return calibrate_estimates(Ledger.open(spark, source).sold())


def margin_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the effects of price, remodeling, holding time, fee and deal type on margin."""
    return explain_margin(repartition_if_small(Ledger.open(spark, source).sold()))


def loss_risk_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the risk of selling at a loss for unsold homes and a test set of recent sales."""
    ledger = Ledger.open(spark, source)
    deals = repartition_if_small(ledger.all_deals())
    model_path = new_scratch_path(spark, "loss-model")
    return score_loss_risk(deals, ledger.months(_TEST_PERIOD), model_path)


def unbooked_cost_accruals(spark: SparkSession, source: str) -> DataFrame:
    """Predict remodeling accruals for sold homes with no booked cost, testing on recent sales."""
    ledger = Ledger.open(spark, source)
    prepared_deals = repartition_if_small(ledger.prepared())
    return cast_amounts_to_double(
        predict_remodeling(prepared_deals, ledger.months(_TEST_PERIOD))
    )


def missing_region_prediction(spark: SparkSession, source: str) -> DataFrame:
    """Predict regions for unlabelled deals to validate the default-region rule."""
    ledger = Ledger.open(spark, source)
    return predict_regions(
        repartition_if_small(ledger.prepared()), ledger.months(_TEST_PERIOD)
    )


def cost_profile_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster sold deals into five profiles by their mix of booked direct costs."""
    return cluster_cost_profiles(
        Ledger.open(spark, source).facts(COST_CATEGORIES, [ACCOUNTING])
    )


def statement_forecast(spark: SparkSession, source: str, horizon: int = 6) -> DataFrame:
    """Forecast monthly booked units, revenue and margin per region, with 95% intervals."""
    return forecast(*_load_forecast_inputs(spark, source), horizon).drop("view")


def forecast_backtest(spark: SparkSession, source: str, horizon: int = 6) -> DataFrame:
    """Backtest the forecast against actuals for the most recent complete months."""
    return cast_amounts_to_double(
        backtest(*_load_forecast_inputs(spark, source), horizon).drop("view")
    )


def _load_forecast_inputs(
    spark: SparkSession, source: str
) -> tuple[DataFrame, list[str]]:
    ledger = Ledger.open(spark, source)
    statement = ledger.statement(_FORECAST_LINES, [ACCOUNTING])
    return statement, complete_months(ledger.deals, ledger.axis)
