"""K-means clustering of embeddings in exact integer arithmetic.

::

    points = materialize(quantise(embeddings, dimensions=64))
    centroids = refine_centroids(points, seed_centroids(points, n_clusters=40), n_rounds=5)
    clustered = assign(points, centroids)

Sums and distances are exact, so results are deterministic regardless of partitioning or task
retries. Each iteration scans the points once and shuffles only per-task partial sums, so skewed
cluster sizes are not a problem. Only the centroids are sent to and from the driver.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.literals import literal_dataframe
from marginbook.functions.names import unique_column_name
from marginbook.llm.arrays import runs
from marginbook.llm.centroid_search import CentroidSearch

_SEARCH_BATCH_SIZE = 2**11


def quantise(vectors: DataFrame, dimensions: int, scale: float = 256) -> DataFrame:
    """Keep rows with a valid ``embedding`` and add ``point``, its elementwise ``floor(scale * x)``.

    A vector is invalid if it is null, has the wrong length, or contains a null, NaN or infinity.
    Zero vectors, duplicate rows and rows without an id are kept.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda value: F.abs(value) < math.inf)
    point = F.transform(components, lambda value: F.floor(value * float(scale)))
    return vectors.where((F.size(components) == dimensions) & is_finite).withColumn(
        "point", point
    )


def seed_centroids(points: DataFrame, n_clusters: int, seed: int = 0) -> np.ndarray:
    """Return the points with the lowest SHA-256 of ``<seed>:<vec_id>``, one per row in hash order.

    A null id is treated as an empty string, and ties between equal ids go to the smaller point. If
    there are fewer points than clusters, all are returned; an empty input gives an empty array.
    """
    if n_clusters < 1:
        raise ValueError("there must be at least one cluster")
    sort_key = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    sample = (
        points.select(sort_key.alias("draw"), "point")
        .orderBy("draw", "point")
        .take(n_clusters)
    )
    return np.array([row.point for row in sample] or np.empty((0, 0)), np.int64)


def refine_centroids(
    points: DataFrame, centroids: np.ndarray, n_rounds: int
) -> np.ndarray:
    """Run up to ``n_rounds`` iterations of Lloyd's algorithm and return the updated centroids.

    Each centroid moves to the mean of its assigned points, rounded down. Centroids of empty
    clusters are left unchanged. Stops early on convergence, when an iteration changes no centroid.
    """
    for _ in range(n_rounds if len(centroids) else 0):
        schema = "cluster int, component int, total long, count long"
        partial_sums = points.select("point").mapInArrow(
            partial(_partial_cluster_sums, centroids), schema
        )
        aggs = F.sum(F.col("total").cast("decimal(28,0)")), F.sum("count")
        new_centroids = centroids.copy()
        for *index, total, count in (
            partial_sums.groupBy("cluster", "component").agg(*aggs).collect()
        ):
            new_centroids[tuple(index)] = int(total) // count
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest ``cluster`` (lowest id on ties) and the squared ``distance`` to its centroid.

    If points are large enough that a distance could overflow 64 bits, the job fails, here and in
    :func:`refine_centroids`, instead of returning wrong clusters; quantise with a smaller scale.
    """

    @F.arrow_udf("cluster int, distance long")
    def find_nearest(column: pa.Array) -> pa.Array:
        _, clusters, distances = zip(*_iter_assignments(centroids, column))
        fields = [np.concatenate(clusters).astype(np.int32), np.concatenate(distances)]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    nearest_col = unique_column_name("nearest", points)
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for filters on its result.
    assigned = points.withColumn(
        nearest_col, find_nearest.asNondeterministic()("point")
    )
    fields = {field: F.col(nearest_col)[field] for field in ("cluster", "distance")}
    return assigned.withColumns(fields).drop(nearest_col)


def describe_clusters(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``centroid``, ``n_points`` and ``cluster_inertia`` per ``cluster``, even if empty.

    Inertia is the within-cluster sum of squared distances, stored as a decimal to avoid overflow.
    """
    rows = (
        {"cluster": i, "centroid": centroid}
        for i, centroid in enumerate(centroids.tolist())
    )
    clusters = literal_dataframe(
        assigned.sparkSession, rows, "cluster int, centroid array<long>"
    )
    inertia = F.sum(F.col("distance").cast("decimal(28,0)")).alias("cluster_inertia")
    stats = assigned.groupBy("cluster").agg(F.count("*").alias("n_points"), inertia)
    return clusters.join(stats, "cluster", "left").fillna(0)


def _iter_assignments(
    centroids: np.ndarray, column: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of points from ``column`` with their nearest clusters and squared distances."""
    search = CentroidSearch(centroids)
    dimensions = centroids.shape[1]
    points = column.flatten().to_numpy().reshape(len(column), dimensions)
    limit = math.isqrt(np.iinfo(np.int64).max // dimensions) // 2
    if any(
        ((values < -limit) | (values > limit)).any() for values in (points, centroids)
    ):
        raise ValueError(
            f"components beyond ±{limit} have no exact distance; use a smaller scale"
        )
    for batch in np.array_split(points, len(points) // _SEARCH_BATCH_SIZE + 1):
        clusters, distances, _ = search.nearest(batch)
        yield batch, clusters, distances


def _partial_cluster_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the per-cluster component sums and point counts for one partition."""
    totals = np.zeros_like(centroids)
    counts = np.zeros_like(centroids)
    for batch in batches:
        for points, clusters, _ in _iter_assignments(centroids, batch["point"]):
            order = np.argsort(clusters)
            starts, sizes = runs(clusters[order])
            cluster_ids = clusters[order[starts]]
            totals[cluster_ids] += np.add.reduceat(points[order], starts)
            counts[cluster_ids] += sizes[:, None]
    indices = np.nonzero(counts)
    columns = [
        *(index.astype(np.int32) for index in indices),
        totals[indices],
        counts[indices],
    ]
    yield pa.record_batch(columns, ["cluster", "component", "total", "count"])
