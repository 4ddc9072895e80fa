"""Least-squares regression models for costs and margins."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marginbook.chart import VIEWS
from marginbook.functions.money import or_zero, ratio
from marginbook.operators.extract import is_vat_exempt
from marginbook.operators.lines import deal_lines
from marginbook.operators.quality import unpivot_cost_pairs
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.schemas import PAIRED_COSTS

MARGIN_TERMS = ("purchase_cost", "remodeling", "holding_days", "has_fee", "vat_exempt")

_COLLINEARITY_TOLERANCE = 1e-12


def calibrate_estimates(sold_deals: DataFrame) -> DataFrame:
    """Fit ``booked = intercept + slope * estimate`` and compute ``overrun`` for each paired cost.

    Only deals where both amounts are positive are included. The fit is null if there are fewer
    than two distinct estimates.
    """
    estimates_vary = F.min("estimate") < F.max("estimate")
    both_vary = estimates_vary & (F.min("booked") < F.max("booked"))
    fits = (
        unpivot_cost_pairs(sold_deals)
        .where("estimate > 0 AND booked > 0")
        .groupBy("line")
        .agg(
            F.count("*").alias("pairs"),
            F.when(estimates_vary, F.regr_slope("booked", "estimate")).alias("slope"),
            F.when(estimates_vary, F.regr_intercept("booked", "estimate")).alias(
                "intercept"
            ),
            F.when(both_vary, F.regr_r2("booked", "estimate")).alias("r_squared"),
            ratio(F.sum("booked"), F.sum("estimate")).alias("overrun"),
        )
    )
    cost_lines = sold_deals.sparkSession.tvf.explode(F.lit(list(PAIRED_COSTS))).toDF(
        "line"
    )
    return cost_lines.join(fits, "line", "left").withColumn("pairs", or_zero("pairs"))


def explain_margin(sold_deals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Regress the contribution margin of priced deals on :data:`MARGIN_TERMS` for each view.

    The fit is derived from means and covariances computed in a single pass. Coefficients are null
    if a term is constant or collinear with the others, because there is no unique solution.
    """
    variables = [*MARGIN_TERMS, "contribution_margin"]
    lines = ["revenue", "fee", "purchase_cost", "remodeling", "contribution_margin"]
    deals = sold_deals.withColumn("vat_exempt", is_vat_exempt(policy).cast("int"))
    variable_pairs = combinations_with_replacement(variables, 2)
    moments = (
        deal_lines(deals, ["holding_days", "vat_exempt"], lines)
        .where("revenue > 0 AND purchase_cost < 0 AND holding_days IS NOT NULL")
        .withColumn("has_fee", (F.col("fee") > 0).cast("int"))
        .groupBy("view")
        .agg(
            F.count("*").alias("deals"),
            F.array(*(F.avg(F.col(name).cast("double")) for name in variables)).alias(
                "means"
            ),
            F.array(*(F.covar_pop(*pair) for pair in variable_pairs)).alias(
                "covariances"
            ),
        )
    )
    moments_by_view = {row.view: row for row in moments.collect()}

    rows = []
    for view in VIEWS:
        view_moments = moments_by_view.get(view)
        coefficients, r_squared = (
            _solve_least_squares(view_moments) if view_moments else ({}, None)
        )
        n_deals = view_moments.deals if view_moments else 0
        for term in ("intercept", *MARGIN_TERMS):
            rows.append((view, term, n_deals, coefficients.get(term), r_squared))
    schema = (
        "view string, term string, deals bigint, coefficient double, r_squared double"
    )
    return sold_deals.sparkSession.createDataFrame(rows, schema)


def symmetric_matrix(upper_triangle: list[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _solve_least_squares(moments: Row) -> tuple[dict[str, float], float | None]:
    """Regress the last variable on the others and return the coefficients and R squared."""
    means = np.array(moments.means)
    covariances = symmetric_matrix(moments.covariances, len(means))
    feature_cov = covariances[:-1, :-1]
    target_cov = covariances[:-1, -1]
    target_variance = covariances[-1, -1]

    # Prices and flags differ by six orders of magnitude, so solve using the correlation matrix.
    std_devs = np.sqrt(np.diag(feature_cov))
    if not std_devs.all():
        return {}, None
    correlations = feature_cov / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return {}, None
    slopes = np.linalg.solve(correlations, target_cov / std_devs) / std_devs

    coefficients = dict(zip(MARGIN_TERMS, slopes.tolist(), strict=True))
    coefficients["intercept"] = float(means[-1] - slopes @ means[:-1])
    return coefficients, (
        float(slopes @ target_cov / target_variance) if target_variance else None
    )
