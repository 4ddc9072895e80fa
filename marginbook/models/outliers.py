"""Outlier detection for deals: univariate per cost, and multivariate across prices and costs."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.chart import COST_CATEGORIES
from marginbook.functions.money import ratio
from marginbook.models.regression import symmetric_matrix
from marginbook.operators.joins import LookupTable
from marginbook.operators.lines import FACT_KEY, unpivot_lines
from marginbook.operators.ranking import with_row_numbers
from marginbook.sources.scratch import materialize

_SHARE_LINES = ("gross_profit", "fee", *COST_CATEGORIES, "financing_costs")
#: The lines required by :func:`score_unusual_deals`.
MIX_LINES = ("revenue", "purchase_cost", *_SHARE_LINES)

# Prevents floating-point error from clipping a row that lies exactly on a bound.
_TOLERANCE = 1e-9
# Variance added to every feature, so that a constant one cannot make the covariance singular.
_RIDGE = 1e-4


def find_cost_outliers(
    facts: DataFrame,
    lines: Sequence[str] = COST_CATEGORIES,
    n_sigma: float = 3.0,
    max_iterations: int = 10,
) -> DataFrame:
    """Find costs whose share of revenue is far from their region's mean, using sigma clipping.

    Extreme values inflate the standard deviation and mask smaller outliers, so the test is repeated
    on the inliers; ``removed_in_round`` is the iteration that clipped a row. A group's inliers are
    always defined by an interval, so each iteration is a single aggregation and no input rows are
    rewritten or shuffled.
    """
    group_keys = ["view", "region", "line"]
    share = F.col("cost_share")
    shares = materialize(
        unpivot_lines(facts.where("revenue > 0"), ["view", *FACT_KEY, "revenue"], lines)
        .where("value != 0")
        .withColumn("cost_share", ratio(F.col("value"), F.col("revenue")))
        .drop("revenue")
    )

    threshold = F.stddev_pop(share) * n_sigma + _TOLERANCE
    aggregates = [
        F.greatest(F.avg(share) - threshold, F.max("low")).alias("low"),
        F.least(F.avg(share) + threshold, F.min("high")).alias("high"),
        F.min(share).alias("least"),
        F.max(share).alias("greatest"),
    ]
    inliers = shares.withColumns({"low": F.lit(-np.inf), "high": F.lit(np.inf)})
    intervals = []
    for iteration in range(1, max_iterations + 1):
        clipped_groups = (
            inliers.groupBy(*group_keys)
            .agg(*aggregates)
            .where("least < low OR greatest > high")
        )
        bounds = LookupTable(clipped_groups.select(*group_keys, "low", "high"))
        intervals.append(bounds.table.withColumn("number", F.lit(iteration)))
        if bounds.is_empty:
            break
        inliers = bounds.join_to(shares, group_keys).where(
            "cost_share BETWEEN low AND high"
        )

    passes = F.collect_list(F.struct("number", "low", "high")).alias("passes")
    bounds_history = LookupTable(
        reduce(DataFrame.union, intervals).groupBy(*group_keys).agg(passes)
    )
    violated_bounds = F.filter(
        "passes", lambda interval: ~share.between(interval.low, interval.high)
    )
    return (
        bounds_history.join_to(shares, group_keys)
        .withColumn("removed_in_round", F.array_min(violated_bounds["number"]))
        .where(F.col("removed_in_round").isNotNull())
        .drop("passes")
    )


def score_unusual_deals(
    facts: DataFrame, n_refits: int = 2, cutoff: float = 6.0
) -> DataFrame:
    """Rank all deals in one view by their multivariate distance from their region's mean.

    The features are the deal's size and each margin and cost as a share of that size. ``score`` is
    their Mahalanobis distance from the region's mean, so a rare combination of ordinary values also
    scores high. The covariance is refitted without the deals above ``cutoff`` so that outliers do
    not mask one another. ``main_cause`` is the feature that contributes most to the score.
    """
    size = F.greatest(F.abs("revenue"), F.abs("purchase_cost"), F.lit(1))
    features = {"size": F.log(size)}
    for line in _SHARE_LINES:
        # Signed log transform: linear near zero and logarithmic for large data entry errors.
        features[line] = F.signum(line) * F.log1p(
            F.abs(line).cast("double") / size * 100
        )
    feature_cols = list(features)
    features_df = materialize(
        facts.withColumns(features).select(*FACT_KEY, "revenue", *feature_cols)
    )

    region_means = features_df.groupBy("region").agg(
        *(F.avg(name).alias(f"usual_{name}") for name in feature_cols)
    )
    centred_features = {
        name: F.col(name) - F.col(f"usual_{name}") for name in feature_cols
    }
    deals = (
        LookupTable(region_means)
        .join_to(features_df, ["region"])
        .withColumns(centred_features)
    )

    scored = _with_outlier_score(deals, deals, feature_cols)
    for _ in range(n_refits):
        scored = _with_outlier_score(
            deals, scored.where(F.col("score") <= cutoff), feature_cols
        )

    result = scored.select(
        *FACT_KEY, "revenue", F.round("score", 6).alias("score"), "main_cause"
    )
    order_by = [F.desc("score"), F.asc_nulls_last("entity_id"), "month", "region"]
    return with_row_numbers(result, [], order_by).select("rank", *result.columns)


def _with_outlier_score(
    deals: DataFrame, inliers: DataFrame, feature_cols: list[str]
) -> DataFrame:
    """Add ``score`` and ``main_cause``, using the mean and covariance of ``inliers``."""
    pairs = combinations_with_replacement(feature_cols, 2)
    means, second_moments = inliers.selectExpr(
        f"array({', '.join(f'coalesce(sum({name}) / count(*), 0)' for name in feature_cols)})",
        f"array({', '.join(f'coalesce(sum({a} * {b}) / count(*), 0)' for a, b in pairs)})",
    ).first()
    # The features are already centred, so using raw second moments is numerically stable.
    covariances = symmetric_matrix(second_moments, len(feature_cols)) - np.outer(
        means, means
    )
    precision = np.linalg.inv(covariances + _RIDGE * np.eye(len(feature_cols)))

    def build_contribution_sql(index: int) -> str:
        weights = precision[index]
        weighted_sum = " + ".join(
            f"{name} * {weights[j]}D" for j, name in enumerate(feature_cols)
        )
        return f"({feature_cols[index]} - {means[index]}D) * ({weighted_sum} - {weights @ means}D)"

    terms = F.col("parts")
    squared_distance = sum(terms[index] for index in range(len(feature_cols)))
    max_position = F.array_position(terms, F.array_max(terms)).cast("int")
    contributions = F.expr(
        f"array({', '.join(map(build_contribution_sql, range(len(feature_cols))))})"
    )
    return deals.withColumn("parts", contributions).withColumns(
        {
            "score": F.sqrt(F.greatest(squared_distance, F.lit(0.0))),
            "main_cause": F.element_at(F.lit(feature_cols), max_position),
        }
    )
