"""Tests for periodic run detection, checked against brute-force results. All repetitions are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm import lcp_intervals, periodic
from tests.building import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
)

PHRASES = st.lists(st.integers(0, 2), min_size=1, max_size=6)
REPETITIVE_SEQUENCES = st.lists(st.tuples(PHRASES, st.integers(1, 5)), max_size=6).map(
    lambda parts: [
        symbol for phrase, n_repeats in parts for symbol in phrase * n_repeats
    ]
)


def add_sentinels(sequence):
    return np.array([-1, *sequence, 9])


def find_sequence_runs(sequence):
    starts, lengths, periods = periodic.find_maximal_runs(
        add_sentinels(sequence)
    ).tolist()
    return [(start - 1, *rest) for start, *rest in zip(starts, lengths, periods)]


def fibonacci_word(min_length):
    previous, word = [0], [0, 1]
    while len(word) < min_length:
        previous, word = word, word + previous
    return word


@given(REPETITIVE_SEQUENCES)
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_naive_sort(sequence):
    symbols = add_sentinels(sequence)
    suffixes = sorted(symbols[start:].tolist() for start in range(len(symbols)))
    suffix_array, ranks = lcp_intervals.build_suffix_array(symbols)
    assert [symbols[start:].tolist() for start in suffix_array] == suffixes
    assert ranks[suffix_array].tolist() == list(range(len(symbols)))

    expected_lcp = [
        [a == b for a, b in zip(*pair)].index(False)
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp_intervals.build_lcp_array(symbols, suffix_array, ranks).tolist() == [
        0,
        *expected_lcp,
        0,
    ]


@given(REPETITIVE_SEQUENCES, st.integers(1, 3))
@settings(deadline=None, max_examples=400)
def test_finds_all_nested_and_overlapping_runs(sequence, n_repeats):
    assert find_sequence_runs(sequence * n_repeats) == brute_force.find_periodic_runs(
        sequence * n_repeats, 0
    )


def test_finds_all_fibonacci_word_runs_with_small_batches(monkeypatch):
    monkeypatch.setattr(periodic, "_TESTED_AT_ONCE", 100)
    monkeypatch.setattr(lcp_intervals, "_COMPARED_AT_ONCE", 8)
    assert find_sequence_runs(fibonacci_word(900)) == brute_force.find_periodic_runs(
        fibonacci_word(900), 0
    )


@pytest.mark.parametrize("period", [1, 3])
def test_long_run_is_not_rescanned_for_each_multiple_of_its_period(monkeypatch, period):
    recorded_lengths = []

    def spy_match_lengths(*args, **kwargs):
        recorded_lengths.append(lcp_intervals.match_lengths(*args, **kwargs))
        return recorded_lengths[-1]

    monkeypatch.setattr(periodic, "match_lengths", spy_match_lengths)
    assert find_sequence_runs([i % period for i in range(100_000)]) == [
        (0, 100_000, period)
    ]
    assert np.concatenate(recorded_lengths).sum() < 100_000


def test_runs_are_detected_per_document_and_match_brute_force(spark):
    texts = [
        "la " * 11,
        "la " * 12,
        "la LA " * 6,
        "a b\x1c \x0b\x0c\r\n\t" * 12,
        f"{generate_text(1, 9)} {generate_text(2, 20)} {generate_text(2, 20)}\n{generate_text(2, 7)} {generate_text(3, 9)}",
        ("世界 😀 " * 7 + "stop ") * 3,
        *[generate_text(4, 20)] * 3,
    ]
    rows = [*EDGE_CASE_DOCUMENTS[:-1], *enumerate(texts)]
    expected = []
    for doc_id, text in rows:
        words = brute_force.split_words(text)
        runs = brute_force.find_periodic_runs(words, 12)
        expected.append((doc_id, text, runs, brute_force.collapsed(words, runs)))
    result_df = periodic.find_runs(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "runs", "collapsed"
    ) == sort_rows(expected)
    assert collect_sorted_rows(result_df.select("findings").distinct()) == [("mine",)]


def test_finds_run_at_end_of_long_text(spark):
    unique_text = " ".join(f"w{i}" for i in range(150_000))
    docs = documents(
        spark,
        [
            (1, "short"),
            (2, f"{unique_text} {unique_text} {'ha ' * 12}"),
            (3, "ho " * 13),
        ],
    )
    assert collect_sorted_rows(
        periodic.find_runs(docs.coalesce(1)), "doc_id", "runs", "collapsed"
    ) == [
        (1, [], "short"),
        (2, [(0, 300_000, 150_000), (300_000, 12, 1)], f"{unique_text} ha"),
        (3, [(0, 13, 1)], "ho"),
    ]


def test_collapse_runs_changes_only_texts_with_runs(spark):
    unchanged_rows = [*EDGE_CASE_DOCUMENTS[:-3], (8, " uneven\t spacing\n")]
    docs = with_clashing_columns(
        documents(spark, [*unchanged_rows, (9, "so\nno " + "no " * 20)])
    )
    expected_df = with_clashing_columns(
        documents(spark, [*unchanged_rows, (9, "so no")])
    )
    collapsed_df = periodic.collapse_runs(docs)
    assert collapsed_df.columns == docs.columns
    assert collect_sorted_rows(collapsed_df, "*") == collect_sorted_rows(
        expected_df, "*"
    )


def test_plan_evaluates_udf_once_and_has_no_shuffle(spark):
    docs = spark.range(9).selectExpr("string(id) AS text")
    docs_with_runs = periodic.find_runs(docs).where("size(runs) > 0")
    plan = docs_with_runs._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, " ")]])
def test_input_without_words_returns_no_runs(spark, rows):
    result_df = periodic.find_runs(documents(spark, rows))
    assert collect_sorted_rows(result_df, "runs", "collapsed") == [([], "")] * len(rows)
