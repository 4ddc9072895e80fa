"""Tests for nearest neighbour search, checked against brute-force results."""

import math

import numpy as np
import pytest

from marginbook.llm import neighbours
from marginbook.llm.multi_index import Quantiser
from tests.building import collect_sorted_rows
from tests.llm.corpus import with_clashing_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)


def test_traversal_orders_cells_by_summed_distance():
    points = np.random.default_rng(0).normal(size=(500, 7))
    quantiser = Quantiser.fit(points, n_centroids=9)
    visited = quantiser.traverse(points[0], 1000)
    assert quantiser.depths(points[0], visited).tolist() == list(range(1, 82))
    assert quantiser.traverse(points[0], 10).tolist() == visited[:10].tolist()


@pytest.mark.parametrize("n_centroids", [1, 2, 8, 33])
def test_traversal_matches_full_sort_of_cells(n_centroids):
    rng = np.random.default_rng(n_centroids)
    first_codebook, second_codebook = rng.normal(size=(2, n_centroids, 3))
    for query in rng.normal(size=(20, 6)):
        inner_products = np.add.outer(
            first_codebook @ query[:3], second_codebook @ query[3:]
        ).ravel()
        visited = Quantiser([first_codebook, second_codebook], 1).traverse(
            query, len(inner_products)
        )
        assert visited.tolist() == np.argsort(-inner_products).tolist()


def test_equidistant_cells_are_each_visited_once():
    quantiser = Quantiser([np.ones((4, 2)), np.ones((4, 2))], 1)
    query = np.ones(4)
    assert quantiser.traverse(query, 99).tolist() == list(range(16))
    assert quantiser.depths(query, np.array([0, 5, 15])).tolist() == [1, 6, 16]


def test_sharded_search_meets_target_recall_probing_subset_of_cells(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=3000)]
    points = (points + rng.normal(0, 0.5, points.shape)) * rng.uniform(
        0.5, 2, (3000, 1)
    )
    points[2000:] = points[0]
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    index = neighbours.build_index(vectors)
    queries = vectors.where("vec_id % 7 = 0")
    n_cells = neighbours.estimate_cells_for_recall(index, queries, k=10)
    actual = collect_sorted_rows(
        neighbours.search(index, queries, 10, n_cells, shard_size=250)
    )

    hits = 0
    for query in range(0, 3000, 7):
        scores = np.cumsum(points * points[query], axis=1)[:, -1]
        exact_top_k = [
            row for row in np.argsort(-scores, kind="stable")[:11] if row != query
        ][:10]
        retrieved = [
            (vec_id, score)
            for query_id, _, vec_id, score in actual
            if query_id == query
        ]
        assert retrieved == sorted(
            ((row, scores[row]) for row, _ in retrieved), key=lambda x: (-x[1], x[0])
        )
        assert len(retrieved) == 10
        hits += len({vec_id for vec_id, _ in retrieved} & set(exact_top_k))
    assert hits / len(actual) >= 0.9
    assert n_cells < index.quantiser.n_cells / 3


def test_probing_all_cells_is_exact_despite_float32_ties(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(900, 6))
    points[300:600] = points[0] * (1 + rng.normal(0, 1e-9, (300, 6)))
    points[600:] = points[1]
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    index = neighbours.build_index(vectors)
    expected = []
    for query in (0, 1, 2, 300, 600, 899):
        scores = np.cumsum(points * points[query], axis=1)[:, -1]
        exact_top_k = [
            row for row in np.argsort(-scores, kind="stable") if row != query
        ][:5]
        expected += [
            (query, rank, row, scores[row]) for rank, row in enumerate(exact_top_k, 1)
        ]
    queries = vectors.where("vec_id IN (0, 1, 2, 300, 600, 899)")
    for shard_size in (60, 1000):
        result_df = neighbours.search(
            index, queries, 5, index.quantiser.n_cells, shard_size
        )
        assert collect_sorted_rows(result_df) == expected


def test_splitting_skewed_tile_drops_only_duplicates_outside_top_k(spark):
    embedding_expr = "array(double(IF(id < 1000, id, 5))) AS embedding"
    entries = spark.range(3000).selectExpr("id AS vec_id", embedding_expr, "0L AS tile")
    split_df, _ = neighbours._split_skewed_tiles(entries, k=3, shard_size=250)
    assert collect_sorted_rows(split_df.where("vec_id >= 999"), "vec_id") == [
        (999,),
        (1000,),
        (1001,),
        (1002,),
    ]
    assert (
        max(size for _, size in collect_sorted_rows(split_df.groupBy("part").count()))
        <= 250
    )


def test_nearest_groups_by_dimension_and_index_rejects_mixed_dimensions(spark):
    vectors = make_vectors_df(
        spark, [(1, [1.0]), (2, [2.0]), (3, [1.0, 2.0]), (4, [3.0, 1.0])]
    )
    actual = collect_sorted_rows(neighbours.nearest(vectors, vectors, k=5))
    assert actual == [(1, 1, 2, 2.0), (2, 1, 1, 2.0), (3, 1, 4, 5.0), (4, 1, 3, 5.0)]
    with pytest.raises(ValueError, match=r"lengths \[1, 2]"):
        neighbours.build_index(vectors)
    with pytest.raises(ValueError, match=r"queries of \[2]"):
        neighbours.search(
            neighbours.build_index(vectors.where("vec_id < 3")), vectors, k=5
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    edge_case_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors = make_vectors_df(
        spark, [*valid_rows, *enumerate(edge_case_embeddings, 5), (None, [9.0, 9.0])]
    )
    vectors = with_clashing_columns(vectors)
    result_df = neighbours.nearest(vectors, vectors.where("vec_id % 2 = 1"), 20)
    assert collect_sorted_rows(result_df) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 3, 2.0), (1, 4, 4, -1.0)],
        *[(3, 1, 2, 3.0), (3, 2, 1, 2.0), (3, 3, 4, -2.0)],
    ]


def test_search_probes_more_cells_until_k_neighbours_are_found(spark):
    vectors = make_vectors_df(
        spark, enumerate(np.random.default_rng(2).normal(size=(200, 1)).tolist())
    )
    result_df = neighbours.search(
        neighbours.build_index(vectors), vectors.limit(3), k=150, n_cells=1
    )
    assert result_df.count() == 450


def test_saved_and_reloaded_index_returns_same_results(spark, folder):
    vectors = make_vectors_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(300, 5)).tolist())
    )
    original_index = neighbours.build_index(vectors)
    queries = vectors.where("vec_id < 9")
    neighbours.save_index(original_index, folder)
    indexes = original_index, neighbours.load_index(spark, folder)
    before, after = (
        collect_sorted_rows(neighbours.search(index, queries, 5, n_cells=3))
        for index in indexes
    )
    assert len(before) == 45
    assert after == before


def test_empty_input_returns_no_neighbours(spark):
    vectors = make_vectors_df(spark, [])
    assert neighbours.search(neighbours.build_index(vectors), vectors, k=20).isEmpty()
