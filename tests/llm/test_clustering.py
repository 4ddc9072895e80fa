"""Tests for k-means clustering against an exhaustive search using exact Python integers."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from marginbook.llm import clustering
from marginbook.llm.centroid_search import CentroidSearch
from tests.building import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import sort_rows, with_clashing_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)


def cluster(vectors_df, dimensions, n_clusters, n_rounds=4):
    points_df = clustering.quantise(vectors_df, dimensions)
    initial_centroids = clustering.seed_centroids(points_df, n_clusters, seed=2)
    centroids = clustering.refine_centroids(points_df, initial_centroids, n_rounds)
    return centroids, clustering.assign(points_df, centroids)


def assert_matches_exhaustive_search(centroids, points):
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    clusters, min_distances, n_distances = CentroidSearch(centroids).nearest(points)
    assert clusters.tolist() == distances.argmin(axis=1).tolist()
    assert min_distances.tolist() == distances.min(axis=1).tolist()
    return n_distances / distances.size


@given(
    st.integers(0, 999),
    st.integers(1, 5),
    st.integers(1, 30),
    st.sampled_from([0, 10**8]),
)
@settings(deadline=None, max_examples=300)
def test_search_is_exact_with_tight_bounds_and_many_ties(
    seed, dimensions, n_centroids, offset
):
    grid = np.random.default_rng(seed).integers(-3, 4, (n_centroids + 50, dimensions))
    grid[:, 0] += offset
    assert_matches_exhaustive_search(grid[:n_centroids], grid[n_centroids:])


@pytest.mark.parametrize("differing", ["means", "deviations"])
def test_each_bound_prunes_most_distance_computations(differing):
    rng = np.random.default_rng(0)
    direction = np.resize([1, 1] if differing == "means" else [1, -1], 16)
    vectors = rng.integers(0, 1000, (2040, 1)) * direction + rng.integers(
        -5, 6, (2040, 16)
    )
    assert assert_matches_exhaustive_search(vectors[:40], vectors[40:]) < 0.15


@pytest.mark.usefixtures("as_if_large")
def test_k_means_matches_brute_force_on_skewed_input(spark):
    vectors = np.random.default_rng(1).normal(-0.1, 0.2, (600, 6))
    vectors[400:] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -50))
    centroids, assigned_df = cluster(
        make_vectors_df(spark, rows), dimensions=6, n_clusters=12
    )
    expected_centroids, expected_rows = brute_force.k_means(
        rows, 12, seed=2, n_rounds=4
    )
    assert centroids.tolist() == expected_centroids
    assert (
        collect_sorted_rows(assigned_df, "vec_id", "cluster", "distance")
        == expected_rows
    )


def test_skips_invalid_vectors_and_retains_empty_clusters(spark):
    valid = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [-0.001, 0.0]), (None, [0.0, -0.0])]
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = with_clashing_columns(
        make_vectors_df(spark, [*valid, *enumerate(invalid, 5)])
    )
    centroids, assigned_df = cluster(vectors_df, dimensions=2, n_clusters=40)
    expected_centroids, expected_rows = brute_force.k_means(
        valid, 40, seed=2, n_rounds=4
    )
    assert collect_sorted_rows(
        assigned_df, "vec_id", "cluster", "distance"
    ) == sort_rows(expected_rows)
    assert collect_sorted_rows(assigned_df.select("nearest").distinct()) == [("mine",)]

    summaries = collect_sorted_rows(
        clustering.describe_clusters(assigned_df, centroids)
    )
    assert [centroid for _, centroid, _, _ in summaries] == expected_centroids
    assert sorted(row[2:] for row in summaries) == [(0, 0), (1, 0), (1, 0), (2, 0)]


@pytest.mark.parametrize("huge", [1e30, -1e30])
def test_raises_when_point_is_too_large_for_exact_distances(spark, huge):
    with pytest.raises(PythonException, match="use a smaller scale"):
        cluster(
            make_vectors_df(spark, [(1, [0.0]), (2, [huge])]),
            dimensions=1,
            n_clusters=1,
        )


def test_empty_input_returns_no_clusters(spark):
    centroids, assigned_df = cluster(
        make_vectors_df(spark, []), dimensions=2, n_clusters=3
    )
    assert (
        collect_sorted_rows(assigned_df)
        == collect_sorted_rows(clustering.describe_clusters(assigned_df, centroids))
        == []
    )
