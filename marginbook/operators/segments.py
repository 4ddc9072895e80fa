"""Deal aggregations by dimensions other than region and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import or_zero, ratio
from marginbook.functions.months import year_of
from marginbook.operators.lines import aggregate_block_sums, finalize_lines, sum_blocks
from marginbook.operators.ranking import with_running_totals

DIMENSIONS = ("deal_type", "lender", "lender_type", "fee_flag")
#: Maps each loss cause to the first profit line it affects, in statement order.
LOSS_CAUSES = {
    "price": "gross_profit",
    "vat": "gross_profit_ex_vat",
    "direct_costs": "unlevered_profit",
    "financing": "contribution_margin",
}


def sum_by_segment(
    sold: DataFrame, lines: Sequence[str], dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Sum lines by year, ``dimension`` and ``segment`` (its raw value, including null)."""
    sums = sum_blocks(
        sold.withColumnRenamed("invoice_year", "year"), ["year", *dimensions], lines
    )
    id_cols = [column for column in sums.columns if column not in dimensions]
    segments = sums.unpivot(id_cols, list(dimensions), "dimension", "segment")
    key_cols = ["year", "dimension", "segment"]
    return finalize_lines(aggregate_block_sums(segments, key_cols), key_cols, lines)


def losses_by_cause(facts: DataFrame) -> DataFrame:
    """Aggregate loss-making sales by view, region, year and cause (first negative profit line).

    Credit notes and unpriced sales do not count as losses and are excluded.
    """
    cause = F.coalesce(
        *(F.when(F.col(line) < 0, name) for name, line in LOSS_CAUSES.items())
    )
    return (
        facts.where("revenue > 0 AND contribution_margin < 0")
        .groupBy("view", "region", year_of("month").alias("year"), cause.alias("cause"))
        .agg(
            F.count("*").alias("deals"),
            F.sum("revenue").alias("revenue"),
            F.sum("contribution_margin").alias("loss"),
        )
    )


def margin_bands(facts: DataFrame, bands: int = 10) -> DataFrame:
    """Summarise each view's deals in equal-frequency bands by descending contribution margin.

    Deals with the same margin are grouped into one range of positions, and their count is split
    across the bands that the range overlaps.
    """
    margin = F.col("contribution_margin")
    band = F.col("band")
    total_deals = F.col("total_deals")
    counts = facts.groupBy("view", "contribution_margin").count()
    cumulative = with_running_totals(
        counts, ["view"], [margin.desc()], deals=F.col("count")
    )
    start = F.col("running_deals") - F.col("count")
    end = F.col("running_deals")

    def get_band(position: Column) -> Column:
        return F.call_function("div", position * bands, total_deals).cast("int") + 1

    def get_band_end(band_number: Column) -> Column:
        return F.call_function(
            "div", band_number * total_deals + bands - 1, F.lit(bands)
        )

    deal_count = F.least(end, get_band_end(band)) - F.greatest(
        start, get_band_end(band - 1)
    )
    summary = (
        cumulative.withColumn(
            "band", F.explode(F.sequence(get_band(start), get_band(end - 1)))
        )
        .where(deal_count > 0)
        .groupBy("view", "band")
        .agg(
            F.sum(deal_count).alias("deals"),
            or_zero(F.sum(F.when(margin < 0, deal_count))).alias("loss_deals"),
            F.max(margin).alias("highest"),
            F.min(margin).alias("lowest"),
            F.sum(margin * deal_count).alias("margin"),
        )
    )
    window = Window.partitionBy("view")
    share = ratio(
        F.sum("margin").over(window.orderBy("band")), F.sum("margin").over(window)
    )
    return summary.withColumn("cumulative_share", share)
