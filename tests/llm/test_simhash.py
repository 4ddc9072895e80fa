"""Tests for SimHash fingerprints and their connected components, checked against brute force."""

import random

import pytest

from marginbook.llm import hamming, simhash
from tests.building import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
)

NEAR_DUPLICATES = [
    (100 + n, f"{generate_text('original', 900)} {generate_text(n, n % 5)}")
    for n in range(12)
]
SHORT_TEXTS = [
    (20, "One"),
    (21, "one two\x0bthree"),
    (22, "one two three four"),
    (23, "É é a b c"),
]


def signed(fingerprint):
    return fingerprint - 2**64 * (fingerprint >> 63)


def flip_random_bits(rng, fingerprint, n_bits, candidate_bits=range(64)):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(candidate_bits, n_bits))


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    rows = EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES + SHORT_TEXTS
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    expected = []
    for group in brute_force.hamming_groups((value for _, value in fingerprints), 4):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(doc_id, signed(value), min_doc_id) for doc_id, value in members]

    result_df = simhash.find_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)
    assert {
        min_doc_id
        for doc_id, _, min_doc_id in expected
        if doc_id in dict(NEAR_DUPLICATES)
    } == {100}


@pytest.mark.parametrize("max_distance", [4, 6])
def test_components_match_brute_force_for_chains_and_skewed_shards(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(
        hamming, "_LINKS_PER_GROUP", 300 if max_distance == 4 else 10**6
    )
    rng = random.Random(max_distance)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(
            flip_random_bits(rng, chain[-1], max_distance + (rng.random() < 0.1))
        )
    centre = rng.getrandbits(64)
    variable_bits = range(24, 64)
    cluster = [
        flip_random_bits(rng, centre, rng.randint(2, 7), variable_bits)
        for _ in range(300)
    ]
    unrelated = [rng.getrandbits(64) for _ in range(200)]
    one_bit_per_byte = [
        flip_random_bits(rng, value, max_distance, range(7, 64, 8))
        for value in unrelated
    ]
    fingerprints = {*chain, *cluster, *unrelated, *one_bit_per_byte}

    df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    roots_df = hamming.hamming_components(df, max_distance, block_size=40)
    groups = [
        sorted(map(signed, g))
        for g in brute_force.hamming_groups(fingerprints, max_distance)
    ]
    assert dict(collect_sorted_rows(roots_df)) == {
        value: group[0] for group in groups for value in group[1:]
    }


@pytest.mark.parametrize("max_distance", [1, 4])
def test_isolated_pairs_are_linked_across_block_boundaries(spark, max_distance):
    rng = random.Random(max_distance)
    originals = [rng.getrandbits(40) << 24 | rng.getrandbits(8) for _ in range(300)]
    variable_bits = [*range(8), *range(24, 64)]
    fingerprints = {
        *originals,
        *(
            flip_random_bits(rng, value, max_distance, variable_bits)
            for value in originals
        ),
    }

    df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    roots_df = hamming.hamming_components(df, max_distance, block_size=100)
    groups = [
        sorted(map(signed, g))
        for g in brute_force.hamming_groups(fingerprints, max_distance)
    ]
    assert dict(collect_sorted_rows(roots_df)) == {
        value: group[0] for group in groups for value in group[1:]
    }


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    unrelated_row = (100, generate_text("other", 50))
    rows = [
        *NEAR_DUPLICATES,
        NEAR_DUPLICATES[0],
        (None, NEAR_DUPLICATES[0][1]),
        unrelated_row,
        (3, " "),
        (2, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        [(2, None), NEAR_DUPLICATES[0], unrelated_row]
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
