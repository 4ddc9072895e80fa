"""Tests for source mixing: targets are checked against exact fractions, and sampling against a reference hash."""

import math
import random
from collections import Counter

import pytest

from marginbook.llm import mixing
from tests.building import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.brute_force import little_endian
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    with_clashing_columns,
)


def make_sources_df(spark, sizes, weights):
    rows = [
        (source, size, weight)
        for source, (size, weight) in enumerate(zip(sizes, weights))
    ]
    return spark.createDataFrame(
        rows, "source long, source_size long, weight double"
    ).coalesce(2)


def make_mix_plan(sized_df, weights, **options):
    return mixing.plan_mix(
        mixing.assign_weights(mixing.compute_source_sizes(sized_df), weights), **options
    )


def draw(seed, doc_id, source, size):
    encoded_source = [] if source is None else [source.encode()]
    hash_inputs = (
        little_endian(seed, 4),
        little_endian(doc_id),
        *encoded_source,
        little_endian(size),
    )
    return brute_force.spark_hash(*hash_inputs) / 2**64 + 0.5


@pytest.fixture
def lopsided(spark):
    """Return documents skewed by source: 50% web, 40% books and 10% null."""
    source_expr = (
        "CASE WHEN id % 2 = 0 THEN 'web' WHEN id % 10 != 1 THEN 'books' END AS source"
    )
    return spark.range(0, 20_000, 1, 4).selectExpr(
        "id AS doc_id", source_expr, "id % 97 AS size"
    )


@pytest.mark.parametrize(
    ("sizes", "weights", "share", "targets"),
    [
        ([60, 40], [1, 3], 1, [25, 75]),
        # Redistributing the first source's excess pushes the second source to its own cap.
        ([1, 12, 87], [1, 1, 1], 1, [3, 36, 61]),
        ([0, 10, 10], [5, 1, 0], 1, [0, 20, 0]),
        ([10, 30], [1, None], 1, [30, 0]),
        ([10, 30], [1, 1], 4, [30, 90]),
        ([0, 0], [1, 2], 1, [0, 0]),
    ],
)
def test_targets_match_hand_computed_values(spark, sizes, weights, share, targets):
    weights = [None if weight is None else float(weight) for weight in weights]
    plan = mixing.plan_mix(make_sources_df(spark, sizes, weights), share)
    expected = [
        (source, target, target / (sizes[source] or 1))
        for source, target in enumerate(targets)
    ]
    assert collect_sorted_rows(plan, "source", "target", "rate") == expected


def test_targets_for_many_sources_match_exact_fractions(spark):
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(4, 3)) for _ in range(500)]
    weights = [rng.randint(0, 5) for _ in sizes]
    plan = mixing.plan_mix(
        make_sources_df(spark, sizes, map(float, weights)), share=2, max_rate=4
    )
    targets = [target for _, target in collect_sorted_rows(plan, "source", "target")]
    assert targets == pytest.approx(
        brute_force.compute_mix_targets(sizes, weights, 2, 4), rel=1e-12
    )


@pytest.mark.parametrize("weight", [-1.0, math.inf, math.nan])
def test_rejects_negative_or_non_finite_weight(spark, weight):
    with pytest.raises(ValueError, match="1 sources"):
        mixing.plan_mix(make_sources_df(spark, [1, 1], [1.0, weight]))


def test_resampling_matches_reference_hash_and_approximates_targets(lopsided):
    plan = make_mix_plan(lopsided, {"web": 1, "books": 4, None: 5})
    targets = dict(collect_sorted_rows(plan, "source", "target"))
    rates = dict(collect_sorted_rows(plan, "source", "rate"))
    assert rates == pytest.approx({"web": 0.28, "books": 1.4, None: 3}, rel=0.01)

    expected, sampled_sizes = [], Counter()
    for doc_id, source, size in lopsided.collect():
        base_copies, extra_copy_probability = divmod(rates[source], 1)
        n_copies = int(base_copies) + (
            draw(7, doc_id, source, size) < extra_copy_probability
        )
        expected += [(doc_id, copy) for copy in range(n_copies)]
        sampled_sizes[source] += n_copies * size
    assert (
        collect_sorted_rows(
            mixing.resample_documents(lopsided.repartition(3), plan, seed=7),
            "doc_id",
            "copy",
        )
        == expected
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.05)


def test_smaller_mix_is_subset_of_larger_mix(lopsided):
    weights = {"web": 1, "books": 1}
    smaller_df, larger_df = (
        mixing.resample_documents(lopsided, make_mix_plan(lopsided, weights, share=s))
        for s in (0.7, 1)
    )
    assert set(collect_sorted_rows(smaller_df, "doc_id", "copy")) < set(
        collect_sorted_rows(larger_df, "doc_id", "copy")
    )


def test_mix_is_unchanged_when_plan_is_too_large_to_broadcast(lopsided, request):
    plan = make_mix_plan(lopsided, {"web": 1, "books": 4, None: 5})
    expected = collect_sorted_rows(mixing.resample_documents(lopsided, plan))
    request.getfixturevalue("as_if_large")
    assert collect_sorted_rows(mixing.resample_documents(lopsided, plan)) == expected


def test_counts_words_and_upsamples_edge_case_rows_preserving_columns(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "string(NULL) AS source"
    )
    sized_df = mixing.add_word_counts(with_clashing_columns(docs))
    mixed_df = mixing.resample_documents(
        sized_df, make_mix_plan(sized_df, {None: 1}, share=2)
    )
    word_counts = [
        (doc_id, len(brute_force.split_words(text)))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    expected = [(*row, copy, "mine") for row in word_counts for copy in (0, 1)]
    assert collect_sorted_rows(
        mixed_df, "doc_id", "size", "copy", "source_key"
    ) == sort_rows(expected)


def test_keep_unused_retains_unsampled_documents(lopsided):
    plan = make_mix_plan(lopsided.where("source = 'web'"), {})
    assert mixing.resample_documents(lopsided, plan).isEmpty()
    assert (
        mixing.resample_documents(lopsided, plan, keep_unused=True)
        .where("copy IS NULL")
        .count()
        == 20_000
    )


def test_empty_input_returns_empty_mix(lopsided):
    assert mixing.resample_documents(
        lopsided.limit(0), make_mix_plan(lopsided.limit(0), {"web": 1})
    ).isEmpty()
