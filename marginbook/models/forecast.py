"""Forecast the statement with a trend per region and line and shared multiplicative seasonality."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.chart import UNITS
from marginbook.functions.literals import array_literal
from marginbook.functions.money import or_zero
from marginbook.functions.months import month_to_index, index_to_month, month_of
from marginbook.operators.lines import unpivot_lines
from marginbook.operators.statement import (
    CELL_KEY,
    MONTH_KEY,
    REGION_KEY,
    statement_cells,
)
from marginbook.sources.scratch import materialize

_HALF_LIFE_MONTHS = 12
_Z_CRITICAL_95 = 1.96
#: Weight of the no-seasonality prior, in years of observations.
_PRIOR_YEARS = 0.5
_CENTRED_MOVING_AVERAGE_WEIGHTS = (0.5, *[1] * 11, 0.5)
_NON_NEGATIVE_LINES = (UNITS, "revenue")


def complete_months(deals: DataFrame, months: Sequence[str]) -> list[str]:
    """Return ``months``, excluding the last invoiced month if invoices stop before its end."""
    incomplete_month = deals.agg(
        month_of(F.date_add(F.max("invoice_date"), 1))
    ).first()[0]
    return [month for month in months if month != incomplete_month]


def forecast(
    statement: DataFrame, history: Sequence[str], horizon: int = 6
) -> DataFrame:
    """Forecast every line and region for the ``horizon`` calendar months after ``history``.

    Returns the ``forecast`` and the ``lower`` and ``upper`` bounds of a 95% prediction interval,
    which are null with fewer than three months of history. The trend is a linear fit to the
    seasonally adjusted series, exponentially weighted with a one-year half-life. A month with no
    sales in one region counts as zero, but one with no sales in any region is treated as missing
    data. Monthly values are sums over homes, so their variance is assumed to grow with sales
    volume. Seasonality is phased in as history grows: it is estimated only from months with six
    months of history on both sides.
    """
    history_df = materialize(statement.where(F.col("month").isin(list(history))))
    month_indices, homes_sold = _monthly_homes_sold(history_df)
    factors = _seasonal_factors(month_indices, homes_sold)
    growth_rate = _growth_rate(month_indices, homes_sold / factors[month_indices % 12])
    seasonality = F.lit(factors.tolist())
    origin = month_to_index(F.array_max(array_literal(history)))

    spine = (
        history_df.select(*REGION_KEY)
        .distinct()
        .withColumn("month", F.explode(array_literal(history)))
    )
    series = unpivot_lines(
        spine.join(history_df, list(MONTH_KEY), "left"), MONTH_KEY
    ).select(
        *REGION_KEY,
        "line",
        (month_to_index("month") - origin).alias("time"),
        (or_zero("value") / F.get(seasonality, month_to_index("month") % 12)).alias(
            "adjusted"
        ),
    )
    months_ahead = F.col("months_ahead")
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    future_df = _fit_trends(series).withColumn("months_ahead", steps)

    centred_time = months_ahead - F.col("mean_time")
    trend = F.col("level") + F.col("slope") * centred_time
    leverage = (
        1 + F.try_divide(centred_time * centred_time, F.col("time_variance"))
    ) / F.col("months")
    growth = F.greatest(1 + centred_time * growth_rate, F.lit(1.0))
    half_width = F.sqrt(F.col("noise") * growth * (1 + leverage)) * _t_critical_95(
        F.col("months") - 2
    )

    def apply_seasonality(adjusted: Column) -> Column:
        value = F.round(adjusted * F.get(seasonality, (origin + months_ahead) % 12), 2)
        return F.when(
            F.col("line").isin(*_NON_NEGATIVE_LINES) & (value < 0), 0.0
        ).otherwise(value)

    return future_df.select(
        *REGION_KEY,
        index_to_month(origin + months_ahead).alias("month"),
        "line",
        months_ahead,
        apply_seasonality(trend).alias("forecast"),
        apply_seasonality(trend - half_width).alias("lower"),
        apply_seasonality(trend + half_width).alias("upper"),
    )


def backtest(
    statement: DataFrame, history: Sequence[str], horizon: int = 6
) -> DataFrame:
    """Hold out and forecast the last ``horizon`` months of history, adding the ``actual`` value."""
    actuals = materialize(statement)
    forecasts = forecast(actuals, history[:-horizon], horizon)
    return (
        forecasts.where(F.col("month").isin(list(history)))
        .join(statement_cells(actuals), list(CELL_KEY), "left")
        .withColumn("actual", or_zero("value"))
        .withColumn(
            "within_interval", F.col("actual").between(F.col("lower"), F.col("upper"))
        )
        .drop("value")
    )


def _monthly_homes_sold(statement: DataFrame) -> np.ndarray:
    """Return the sorted month indices and the homes sold in each month across all regions."""
    totals = (
        statement.where("is_total")
        .select(month_to_index("month"), UNITS)
        .distinct()
        .collect()
    )
    return np.array(sorted(totals), dtype=int).reshape(-1, 2).T


def _seasonal_factors(month_indices: np.ndarray, homes_sold: np.ndarray) -> np.ndarray:
    """Estimate January-December factors as homes sold over their centred 12-month moving average.

    Each factor is shrunk towards 1, more strongly when it is based on fewer years.
    """
    ratios_by_month: dict[int, list[float]] = {
        month_of_year: [] for month_of_year in range(12)
    }
    for month, units in zip(month_indices, homes_sold):
        if month_indices[0] + 6 <= month <= month_indices[-1] - 6:
            window = np.interp(
                np.arange(month - 6, month + 7), month_indices, homes_sold
            )
            ratios_by_month[month % 12].append(
                units / np.average(window, weights=_CENTRED_MOVING_AVERAGE_WEIGHTS)
            )
    median_ratios = np.array(
        [np.median(ratios or [1]) for ratios in ratios_by_month.values()]
    )
    n_years = np.array([len(ratios) for ratios in ratios_by_month.values()])
    factors = 1 + (median_ratios - 1) * n_years / (n_years + _PRIOR_YEARS)
    return factors / factors.mean()


def _growth_rate(month_indices: np.ndarray, homes_sold: np.ndarray) -> float:
    """Return the monthly slope of homes sold relative to their mean, using the trend weights."""
    if len(month_indices) < 2:
        return 0.0
    time = month_indices - month_indices[-1]
    weights = 2.0 ** (time / _HALF_LIFE_MONTHS)
    variance, covariance = np.cov(time, homes_sold, aweights=weights, bias=True)[0]
    return (
        float(covariance / variance / np.average(homes_sold, weights=weights))
        if variance
        else 0.0
    )


def _t_critical_95(dof: Column) -> Column:
    """Approximate the two-sided 95% critical value of Student's t to first order in ``1 / dof``."""
    return _Z_CRITICAL_95 + F.try_divide(
        F.lit((_Z_CRITICAL_95**3 + _Z_CRITICAL_95) / 4), dof
    )


def _fit_trends(series: DataFrame) -> DataFrame:
    """Fit each series by weighted least squares. ``months`` is the effective sample size."""
    time, adjusted = F.col("time"), F.col("adjusted")
    weight = F.pow(2.0, time / _HALF_LIFE_MONTHS)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    moments = series.groupBy(*REGION_KEY, "line").agg(
        (F.sum(weight) / weighted_mean(weight)).alias("months"),
        weighted_mean(time).alias("mean_time"),
        weighted_mean(adjusted).alias("level"),
        (weighted_mean(time**2) - weighted_mean(time) ** 2).alias("time_variance"),
        (weighted_mean(adjusted**2) - weighted_mean(adjusted) ** 2).alias("variance"),
        (
            weighted_mean(time * adjusted)
            - weighted_mean(time) * weighted_mean(adjusted)
        ).alias("covariance"),
    )
    return moments.selectExpr(
        "*",
        "coalesce(try_divide(covariance, time_variance), 0) AS slope",
        "greatest(variance - slope * covariance, 0) AS residual",
        "IF(months > 2, residual * months / (months - 2), NULL) AS noise",
    )
