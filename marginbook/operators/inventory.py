"""Home inventory metrics: aging, roll-forward, sell-through and stage durations."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import amount, or_zero
from marginbook.functions.months import month_of
from marginbook.sources.schemas import MILESTONES

#: Maps each age band to its lower bound in days, oldest first.
AGE_BANDS = {"365+": 365, "180-364": 180, "90-179": 90, "0-89": 0}
#: The stages between consecutive milestones.
STAGES = ("buying", "remodeling", "listing", "marketing", "closing")


def age_unsold(deals: DataFrame) -> DataFrame:
    """Aggregate unsold homes and amounts by region and age band as of the latest invoice date."""
    as_of_date = deals.agg(F.max("invoice_date")).scalar()
    age = F.col("age")
    bands = (F.when(age >= min_days, band) for band, min_days in AGE_BANDS.items())
    return (
        deals.where(F.col("invoice_date").isNull())
        .withColumn("age", F.datediff(as_of_date, "purchase_deed_date"))
        .groupBy("region", F.coalesce(*bands, F.lit("unknown")).alias("age_band"))
        .agg(
            F.count("*").alias("homes"),
            or_zero(F.sum(amount(deals, "buy_price"))).alias("purchase_value"),
            or_zero(F.sum("financed_amount")).alias("financed_amount"),
        )
    )


def roll_forward(deals: DataFrame) -> DataFrame:
    """Compute opening, bought, sold and closing inventory per region for every month in range.

    Homes with no purchase deed, or invoiced before it, are excluded. Inventory is a running sum of
    purchase and sale movements, so the cost is independent of how long homes are held.
    """
    purchase_date = F.col("purchase_deed_date")
    sale_date = F.col("invoice_date")
    valid_deals = deals.where(F.coalesce(sale_date, purchase_date) >= purchase_date)
    price = or_zero(amount(deals, "buy_price"))
    one, zero = F.lit(1), F.lit(0)
    stacked_movements = F.stack(
        F.lit(2), purchase_date, one, zero, price, sale_date, zero, one, -price
    )
    movements = (
        valid_deals.select(
            "region", stacked_movements.alias("day", "bought", "sold", "value")
        )
        .where(F.col("day").isNotNull())
        .groupBy("region", F.trunc("day", "month").alias("start"))
        .agg(*(F.sum(name).alias(name) for name in ("bought", "sold", "value")))
    )
    start_date = F.trunc(F.min(purchase_date), "month")
    end_date = F.max(F.coalesce(sale_date, purchase_date))
    calendar = valid_deals.agg(
        F.sequence(start_date, end_date, F.expr("INTERVAL 1 MONTH"))
    ).scalar()
    regions = movements.select("region").distinct().withColumn("starts", calendar)
    month_spine = regions.select("region", F.explode("starts").alias("start"))

    cumulative_window = Window.partitionBy("region").orderBy("start")
    net_change = or_zero("bought") - or_zero("sold")
    return month_spine.join(movements, ["region", "start"], "left").select(
        "region",
        month_of("start").alias("month"),
        (F.sum(net_change).over(cumulative_window) - net_change).alias("opening"),
        or_zero("bought").alias("bought"),
        or_zero("sold").alias("sold"),
        F.sum(net_change).over(cumulative_window).alias("closing"),
        or_zero(F.sum("value").over(cumulative_window)).alias("closing_value"),
    )


def sell_through(deals: DataFrame, step_days: int = 30) -> DataFrame:
    """Estimate the cumulative share of homes sold per region, by days since the purchase deed.

    Uses a life table, since sold homes alone would overstate the sales rate. Unsold homes are
    right-censored at the latest invoice date and count as at risk for half of their final
    interval. Intervals with no sold or censored homes are omitted.
    """
    as_of_date = deals.agg(F.max("invoice_date")).scalar()
    days = F.col("days")
    is_sold = F.col("invoice_date").isNotNull()
    holding_days = F.datediff(
        F.coalesce("invoice_date", as_of_date), "purchase_deed_date"
    )
    within_days = ((F.floor(days / step_days) + 1) * step_days).cast("int")
    intervals = (
        deals.withColumn("days", holding_days)
        .where(days >= 0)
        .groupBy("region", within_days.alias("within_days"))
        .agg(F.count_if(is_sold).alias("sold"), F.count_if(~is_sold).alias("in_stock"))
    )
    cumulative_window = Window.partitionBy("region").orderBy("within_days")
    remaining_window = cumulative_window.rowsBetween(0, Window.unboundedFollowing)
    hazard = F.col("sold") / (F.col("homes") - F.col("in_stock") / 2)
    at_risk = intervals.withColumn(
        "homes", F.sum(F.col("sold") + F.col("in_stock")).over(remaining_window)
    )
    return at_risk.withColumn(
        "sold_share", 1 - F.product(1 - hazard).over(cumulative_window)
    )


def stage_durations(deals: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 of each stage's days, per region and invoice year.

    Negative durations only count towards ``out_of_order``. Percentiles are exact: they come from
    a histogram of whole days, whose size is bounded by the date range.
    """
    group_key = ["region", "year", "stage"]
    durations = [
        F.datediff(end, start).alias(stage)
        for stage, (start, end) in zip(STAGES, pairwise(MILESTONES), strict=True)
    ]
    days = F.col("days")
    group_window = Window.partitionBy(*group_key)
    histogram = (
        deals.unpivot(
            ["region", F.col("invoice_year").alias("year")], durations, "stage", "days"
        )
        .where(days.isNotNull())
        .groupBy(*group_key, "days")
        .agg(
            F.count_if(days >= 0).alias("deals"),
            F.count_if(days < 0).alias("out_of_order"),
        )
        .withColumn("reached", F.sum("deals").over(group_window.orderBy("days")))
        .withColumn("all_deals", F.sum("deals").over(group_window))
    )

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("reached") * 100 >= F.col("all_deals") * percent
        return F.min(F.when(meets_threshold & (days >= 0), days))

    return histogram.groupBy(*group_key).agg(
        F.sum("deals").alias("deals"),
        F.sum("out_of_order").alias("out_of_order"),
        F.try_divide(F.sum(days * F.col("deals")), F.sum("deals")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
