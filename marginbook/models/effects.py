"""Decompose margin into additive region and month effects."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marginbook.functions.literals import array_literal
from marginbook.functions.money import or_zero
from marginbook.sources.scratch import materialize

_NEGLIGIBLE_EFFECT = 0.001


def fit_additive_effects(
    facts: DataFrame, line: str = "contribution_margin", n_iterations: int = 20
) -> DataFrame:
    """Fit ``value = overall_mean + region effect + month effect`` per view, by backfitting.

    Each iteration sets every region's effect to its mean residual, then does the same for months.
    Substituting the region update into the month update gives a recurrence in the month effects
    alone. Spark therefore scans the regions twice, regardless of the number of regions or
    iterations, and the iterations run on the driver with one vector per calendar month.
    """
    cells = materialize(
        facts.groupBy("view", "region", "month").agg(
            F.count("*").alias("deals"), F.sum(line).cast("double").alias("total")
        )
    )
    month_stats = _month_statistics(cells)
    month_effect_rows = [
        result
        for view in sorted({row.view for row in month_stats})
        for result in _backfit_month_effects(
            [row for row in month_stats if row.view == view], n_iterations
        )
    ]
    month_effects = facts.sparkSession.createDataFrame(
        month_effect_rows,
        "view string, month string, month_deals bigint, overall_mean double, "
        "before_last_sweep double, effect double",
    )
    expected = F.col("deals") * (F.col("overall_mean") + F.col("before_last_sweep"))
    residual = F.col("total") - expected
    region_effects = (
        cells.join(F.broadcast(month_effects), ["view", "month"])
        .groupBy("view", "region", "overall_mean")
        .agg(
            F.sum("deals").alias("deals"),
            (F.sum(residual) / F.sum("deals")).alias("effect"),
        )
    )
    by_month = month_effects.withColumnRenamed("month_deals", "deals")
    return region_effects.select(_output_columns("region")).union(
        by_month.select(_output_columns("month"))
    )


def _month_statistics(cells: DataFrame) -> list[Row]:
    """Collect the deal count, total and amount explained by region means, per view and month.

    ``overlap`` holds the weight of each month's effect on this month through shared regions.
    """
    months = sorted(row.month for row in cells.select("month").distinct().collect())
    region_stats = cells.groupBy("view", "region").agg(
        F.collect_list(F.struct("month", "deals", "total")).alias("cells"),
        F.sum("deals").alias("region_deals"),
        F.sum("total").alias("region_total"),
    )
    monthly_counts = F.transform(
        array_literal(months), lambda month: or_zero(F.col("deals_by_month")[month])
    )
    weight = F.col("deals") / F.col("region_deals")
    month_stats = (
        region_stats.withColumn(
            "deals_by_month", F.map_from_arrays("cells.month", "cells.deals")
        )
        .withColumn("profile", array_to_vector(monthly_counts))
        .select("view", "region_deals", "region_total", "profile", F.inline("cells"))
        .groupBy("view", "month")
        .agg(
            F.sum("deals").alias("deals"),
            F.sum("total").alias("total"),
            F.sum(weight * F.col("region_total")).alias("explained"),
            Summarizer.sum(F.col("profile"), weight).alias("overlap"),
        )
    )
    return sorted(month_stats.collect(), key=lambda row: row.month)


def _backfit_month_effects(month_stats: list[Row], n_iterations: int) -> list[tuple]:
    deal_counts = np.array([row.deals for row in month_stats])
    residuals = np.array([row.total - row.explained for row in month_stats])
    overlap = np.array([row.overlap.toArray() for row in month_stats])
    prev_effects = effects = np.zeros(len(month_stats))
    for _ in range(n_iterations):
        prev_effects, effects = effects, (residuals + overlap @ effects) / deal_counts
    overall_mean = sum(row.total for row in month_stats) / int(deal_counts.sum())
    return [
        (row.view, row.month, row.deals, overall_mean, prev_effect, effect)
        for row, prev_effect, effect in zip(
            month_stats, prev_effects.tolist(), effects.tolist(), strict=True
        )
    ]


def _output_columns(factor: str) -> list[Column | str]:
    effect = F.when(F.abs("effect") < _NEGLIGIBLE_EFFECT, 0.0).otherwise(
        F.col("effect")
    )
    labels = F.lit(factor).alias("factor"), F.col(factor).alias("level")
    return ["view", *labels, "deals", "overall_mean", effect.alias("effect")]
