"""Calendar-based statement trends. Unlike reporting periods, these count months with no sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.chart import UNITS, get_line_columns
from marginbook.functions.money import or_zero, ratio
from marginbook.functions.months import (
    month_to_index,
    index_to_month,
    quarter_of,
    year_of,
)
from marginbook.operators.compare import with_metrics
from marginbook.operators.statement import REGION_KEY, statement_cells, sum_months
from marginbook.sources.scratch import materialize


def with_trend_metrics(statement: DataFrame) -> DataFrame:
    """Return each cell with prior-month, prior-year, year-to-date and trailing 12-month values."""
    month_window = Window.partitionBy(*REGION_KEY, "line").orderBy(
        month_to_index("month")
    )
    ytd_window = Window.partitionBy(*REGION_KEY, "line", year_of("month")).orderBy(
        "month"
    )
    total = F.sum("value")
    return statement_cells(statement).withColumns(
        {
            "previous_month": total.over(month_window.rangeBetween(-1, -1)),
            "previous_year": total.over(month_window.rangeBetween(-12, -12)),
            "year_to_date": total.over(ytd_window),
            "trailing_12": total.over(month_window.rangeBetween(-11, 0)),
        }
    )


def aggregate_by_quarter_and_year(statement: DataFrame) -> DataFrame:
    """Compute each line's metrics per ``period``, either a year (2025) or a quarter (2025-Q3)."""
    period = F.explode(F.array(F.substring_index("month", "-", 1), quarter_of("month")))
    sums = sum_months(statement.withColumn("period", period), ["period"])
    return with_metrics(
        sums, [*REGION_KEY, "period", "n_months"], get_line_columns(statement.columns)
    )


def build_margin_bridge(statement: DataFrame) -> DataFrame:
    """Decompose each region's year-on-year change in contribution margin into three effects.

    *Volume* is the change had the region's units grown at the overall rate. *Mix* is the effect
    of its change in unit share at prior-year margin per unit. *Rate* is the effect of the change
    in margin per unit. With no prior-year sales, a region's entire change is attributed to mix.
    """
    years_ago = F.col("years_ago")

    def sum_for_year(line: str, year_offset: int) -> Column:
        return or_zero(F.sum(F.when(years_ago == year_offset, F.col(line))))

    year_on_year = materialize(
        statement.withColumn("years_ago", F.explode(F.lit([0, 1])))
        .groupBy(
            *REGION_KEY,
            index_to_month(month_to_index("month") + 12 * years_ago).alias("month")
        )
        .agg(
            sum_for_year("contribution_margin", 0).alias("margin"),
            sum_for_year("contribution_margin", 1).alias("old_margin"),
            sum_for_year(UNITS, 0).cast("decimal(18,0)").alias("homes"),
            sum_for_year(UNITS, 1).cast("decimal(18,0)").alias("old_homes"),
        )
    )
    margin, prior_margin, units, prior_units, total_units, prior_total_units = map(
        F.col,
        ("margin", "old_margin", "homes", "old_homes", "all_homes", "all_old_homes"),
    )
    # One row per view and calendar month, so small enough to broadcast.
    totals = year_on_year.where(
        F.col("is_total") & (units > 0) & (prior_units > 0)
    ).select(
        "view", "month", units.alias("all_homes"), prior_units.alias("all_old_homes")
    )
    volume_effect = ratio(
        prior_margin * (total_units - prior_total_units), prior_total_units
    )
    mix_shift = units * prior_total_units - prior_units * total_units
    mix_effect = ratio(prior_margin * mix_shift, prior_units * prior_total_units)
    rate_effect = ratio(margin * prior_units - prior_margin * units, prior_units)
    return (
        year_on_year.where(~F.col("is_total"))
        .join(F.broadcast(totals), ["view", "month"])
        .select(
            "view",
            "region",
            "month",
            (margin - prior_margin).alias("margin_change"),
            volume_effect.alias("volume_effect"),
            F.coalesce(mix_effect, margin.cast("double")).alias("mix_effect"),
            or_zero(rate_effect).alias("rate_effect"),
        )
    )
