"""Tests for suffix arrays and their use in removing repeated passages."""

import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm import repeats
from marginbook.llm.excerpts import route_excerpts
from marginbook.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.building import collect_sorted_rows
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
)

BYTES = st.binary() | st.lists(st.sampled_from([0, 1, 255]), max_size=300).map(bytes)


def assert_removal_matches_brute_force(docs, rows, min_bytes, **size_options):
    result_df = repeats.cut_repeats(
        docs, repeats.find_repeats(docs, min_bytes, **size_options)
    )
    assert collect_sorted_rows(result_df, "doc_id", "spans", "kept") == sort_rows(
        remove_repeated_spans(rows, min_bytes)
    )


@settings(deadline=None, max_examples=300)
@given(BYTES, st.integers(1, 3))
def test_full_suffix_array_sorts_all_suffixes(pattern, n_repeats):
    text = pattern * n_repeats
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), depth=len(text))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, max_examples=300)
@given(BYTES, st.integers(1, 20))
def test_depth_limited_suffix_and_lcp_arrays_match_sorted_prefixes(pattern, depth):
    text = pattern * 2
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(text[start : start + depth] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_edge_case_rows_match_brute_force(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    assert_removal_matches_brute_force(docs, EDGE_CASE_DOCUMENTS, 50)


def test_repeat_detection_boundary_conditions(spark):
    first, second, third = (generate_text(seed, 30)[:60] for seed in "abc")
    rows = [
        (1, first),
        (2, second + second),
        (3, f"<{first[:49]}>{first[5:55]}>"),
        (4, first[30:] + second[:30]),
        (5, first + third[:20]),
        (6, first[25:] + third[:20]),
        (7, first + second),
    ]
    docs = documents(spark, rows)
    result_df = repeats.cut_repeats(docs, repeats.find_repeats(docs))
    expected_spans = [[], [], [(51, 101)], [], [(0, 60)], [(0, 55)], [(0, 120)]]
    assert collect_sorted_rows(result_df, "doc_id", "spans") == list(
        enumerate(expected_spans, 1)
    )


@pytest.mark.parametrize("min_bytes", [9, 50])
def test_matches_brute_force_with_small_chunk_block_and_array_sizes(spark, min_bytes):
    rng = random.Random(min_bytes)
    boilerplate = generate_text("everywhere", 60, "de")
    fragments = [generate_text(seed, rng.randint(1, 25)) for seed in range(60)] + [
        "a" * 130,
        "ab" * 70,
    ]
    rows = []
    for doc_id in rng.sample(range(1000), 200):
        edit_position = rng.randrange(len(boilerplate))
        edited = (
            boilerplate[:edit_position]
            + rng.choice("xyz")
            + boilerplate[edit_position + 1 :]
        )
        prefix = "".join(rng.choices(fragments, k=3))
        rows.append((doc_id, prefix + edited + generate_text(doc_id, 9, "ru")))
    size_options = {"chunk_bytes": 200, "block_bytes": 20_000, "array_bytes": 6000}
    assert_removal_matches_brute_force(
        documents(spark, rows), rows, min_bytes, **size_options
    )


def test_long_self_repeating_text_drops_only_spans_seen_in_earlier_documents(spark):
    rows = [
        (1, "on and " * 8),
        (2, "on and " * 9000 + "ever " * 9000),
        (3, "for " + "ever " * 20),
    ]
    assert_removal_matches_brute_force(
        documents(spark, rows), rows, 50, chunk_bytes=999, array_bytes=9999
    )


def test_routes_only_shared_text_and_keeps_each_duplicate_in_one_excerpt(spark):
    duplicate_text = generate_text("copied", 300)
    rows = [
        (1, duplicate_text),
        (2, duplicate_text),
        (3, generate_text("unique", 300, "de")),
    ]
    excerpts = collect_sorted_rows(
        route_excerpts(documents(spark, rows), 50, 2**15, 1000), "home", "data"
    )
    assert excerpts == [(excerpts[0][0], duplicate_text.encode())] * 2


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared_text = generate_text("shared", 30)
    rows = [
        (1, f"é{shared_text}世"),
        (2, f"a©{shared_text}丈b"),
        (3, shared_text),
        (4, None),
        (5, ""),
        (6, "x"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = repeats.remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, "ab"),
        *rows[3:],
    ]


def test_empty_input_returns_empty_output(spark):
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()
