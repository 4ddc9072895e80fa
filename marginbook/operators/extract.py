"""Row-level derived columns and summary statistics for the raw tracker."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.chart import LEAVES, VIEWS
from marginbook.functions.money import AMOUNT_TYPE, amount, or_zero
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.schemas import COST_COLUMNS, PRICE_COLUMNS, TRACKER
from marginbook.sources.tables import require_columns

_INPUT_COLUMNS = (
    "entity_id",
    "region",
    "invoice_date",
    "deal_type",
    "sale_price_ex_fee",
    "buy_price",
    "lender",
    "funding_date",
    "financing_base",
    "int_commission_buyer_infra",
    "int_commission_buyer_est",
)


def extract_deals(tracker: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add tax, commission, date and financing fields. All other columns pass through."""
    require_columns(tracker, _INPUT_COLUMNS)
    return tracker.withColumns(
        {
            "vat_amount": vat_amount(tracker, policy),
            "buyer_commission_max": F.greatest(
                or_zero(amount(tracker, "int_commission_buyer_infra")),
                or_zero(amount(tracker, "int_commission_buyer_est")),
            ),
            "invoice_month_number": F.month("invoice_date"),
            "invoice_year": F.year("invoice_date"),
            "financed_amount": financed_amount(tracker, policy),
        }
    )


def select_statement_inputs(tracker: DataFrame) -> DataFrame:
    """Select only the tracker columns used by the extract or a statement line."""
    required_columns = {*_INPUT_COLUMNS, *PRICE_COLUMNS, *COST_COLUMNS}
    return tracker.select(
        *(name for name in tracker.columns if name in required_columns)
    )


def essential_columns(declared_columns: Iterable[str]) -> list[str]:
    """Filter out unused tracker columns and estimates that fall back to a booked amount."""
    fallback_chains = (
        leaf.columns_in(view) for leaf in LEAVES.values() for view in VIEWS
    )
    optional = set(TRACKER.names).difference(
        _INPUT_COLUMNS, *(chain[-1:] for chain in fallback_chains)
    )
    return [name for name in declared_columns if name not in optional]


def is_vat_exempt(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether the deal type is VAT-exempt. A null deal type is not exempt."""
    return F.col("deal_type").eqNullSafe(policy.vat_exempt_deal_type)


def taxable_margin(tracker: DataFrame) -> Column:
    """Return sale price (excluding service fee) minus purchase price; null if either is null."""
    return amount(tracker, "sale_price_ex_fee") - amount(tracker, "buy_price")


def vat_amount(tracker: DataFrame, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the VAT included in a deal's margin: 0 if exempt or at a loss, null if unpriced."""
    margin = taxable_margin(tracker)
    included_vat = margin * F.lit(policy.vat_rate) / F.lit(1 + policy.vat_rate)
    return (
        F.when(is_vat_exempt(policy) | (margin <= 0), 0)
        .otherwise(included_vat)
        .cast(AMOUNT_TYPE)
    )


def financed_amount(tracker: DataFrame, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the loan amount at the rate effective on the funding date; null if not funded."""
    rate = F.lit(policy.default_financing_rate)
    for rule in sorted(policy.financing_rates, key=lambda rule: rule.since or date.min):
        matches_rule = F.col("lender") == rule.lender
        if rule.since:
            matches_rule &= F.col("funding_date") >= F.to_date(
                F.lit(rule.since.isoformat())
            )
        rate = F.when(matches_rule, F.lit(rule.rate)).otherwise(rate)
    return F.when(
        F.col("funding_date").isNotNull(), amount(tracker, "financing_base") * rate
    )


def profile_tracker(tracker: DataFrame) -> DataFrame:
    """Return one row with the tracker's row count, date range and region label statistics."""
    return tracker.agg(
        F.count("*").alias("n_rows"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        F.count_distinct("region").alias("distinct_regions"),
        F.count_if(F.col("region").isNull()).alias("null_region_rows"),
    )


def describe_run(tracker: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row with the statement's coverage of the tracker and the rules applied."""
    return tracker.agg(
        F.count("*").alias("raw_rows"),
        F.count("invoice_date").alias("included_rows"),
        F.count_if(F.col("invoice_date").isNull()).alias("excluded_rows"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        *(F.lit(value).alias(name) for name, value in run_rules(policy).items()),
    )


def run_rules(policy: Policy = DEFAULT_POLICY) -> dict[str, str | int]:
    """Return the metadata needed to interpret a run's figures."""
    return {
        "min_rows_per_region": policy.min_rows_per_region,
        "currency": policy.currency,
        "cohort_basis": "invoice_date",
        "unit": "ones",
    }
