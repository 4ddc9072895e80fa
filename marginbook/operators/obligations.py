"""VAT, financing and sales commission liabilities arising from deals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import amount, or_zero, ratio
from marginbook.functions.months import month_of
from marginbook.operators.extract import is_vat_exempt, taxable_margin
from marginbook.policy import DEFAULT_POLICY, Policy

_VAT_CLASSES = ("exempt", "unpriced", "no_margin", "taxed")


def vat_due(deals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute VAT due on margins and deal counts by VAT class, per region and month.

    VAT is calculated per deal: one deal's loss never offsets another's margin.
    """
    margin = taxable_margin(deals)
    vat_class = (
        F.when(is_vat_exempt(policy), "exempt")
        .when(margin.isNull(), "unpriced")
        .when(margin <= 0, "no_margin")
        .otherwise("taxed")
    )
    classified = deals.withColumns({"margin": margin, "vat_class": vat_class})
    taxed_margin = F.when(F.col("vat_class") == "taxed", F.col("margin"))
    return classified.groupBy("region", "month").agg(
        *(
            F.count_if(F.col("vat_class") == name).alias(f"{name}_rows")
            for name in _VAT_CLASSES
        ),
        or_zero(F.sum(taxed_margin)).alias("taxed_margin"),
        F.round(or_zero(F.sum("vat_amount")), 2).alias("vat_due"),
    )


def financing(deals: DataFrame) -> DataFrame:
    """Aggregate total and unsold loan amounts and financing costs per lender and funding month."""
    unsold_amount = F.when(F.col("invoice_date").isNull(), F.col("financed_amount"))
    return (
        deals.where(F.col("financed_amount").isNotNull())
        .groupBy("lender", month_of("funding_date").alias("funding_month"))
        .agg(
            F.count("*").alias("deals"),
            F.sum("financed_amount").alias("financed_amount"),
            or_zero(F.sum(unsold_amount)).alias("unsold_amount"),
            or_zero(F.sum(amount(deals, "financing_costs_acc"))).alias(
                "financing_costs"
            ),
        )
        .withColumn(
            "cost_ratio", ratio(F.col("financing_costs"), F.col("financed_amount"))
        )
    )


def commission_shortfall(deals: DataFrame) -> DataFrame:
    """Compare booked and expected internal buyer commissions per region and month.

    Overbooked deals do not offset the ``shortfall`` of other deals.
    """
    expected = F.col("buyer_commission_max")
    booked = or_zero(amount(deals, "int_commission_buyer_acc"))
    return deals.groupBy("region", "month").agg(
        F.sum(expected).alias("expected_amount"),
        F.sum(booked).alias("booked_amount"),
        F.count_if(booked < expected).alias("short_rows"),
        F.sum(F.greatest(expected - booked, F.lit(0))).alias("shortfall"),
    )
