"""Cluster deals by their direct cost composition."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.chart import COST_CATEGORIES
from marginbook.functions.money import ratio
from marginbook.sources.scratch import materialize


def cluster_cost_profiles(
    facts: DataFrame, n_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return the profile (``<category>_share``) and k-means ``cluster`` of deals with direct costs.

    A profile is each category's absolute value as a share of all five, so it is scale-invariant.
    """
    total_cost = sum(F.abs(line) for line in COST_CATEGORIES)
    shares = {
        f"{line}_share": ratio(F.abs(line), total_cost) for line in COST_CATEGORIES
    }
    profiles = materialize(
        facts.withColumns(shares).select("entity_id", "month", *shares)
    )
    profiles = profiles.dropna(subset=list(shares))
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))

    features_df = profiles.withColumn("features", array_to_vector(F.array(*shares)))
    # One initialisation step per additional centroid finds even a profile unique to a single deal.
    k_means = KMeans(
        k=n_clusters,
        initSteps=n_clusters - 1,
        tol=2e-3,
        maxIter=60,
        seed=seed,
        predictionCol="cluster",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
