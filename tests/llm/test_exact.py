"""Tests for exact deduplication: composable fingerprints and hash collision handling."""

from collections import defaultdict

import pytest

from marginbook.llm import exact
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
)


def assert_groups_match_brute_force(docs_df, rows, **options):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = []
    for ids in groups.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected += [(doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids]

    marked_df = exact.mark_duplicates(
        docs_df, exact.find_duplicates(docs_df, **options)
    )
    assert collect_sorted_rows(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(expected)


@pytest.mark.parametrize("chunk_bytes", [7, 10_000])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_bytes):
    text = generate_text("whole", 100, "de")
    data = text.encode()
    hashes = [
        sum(byte * pow(base, offset, modulus) for offset, byte in enumerate(data))
        % modulus
        for base, modulus in exact.POLYNOMIALS
    ]
    fingerprints_df = exact.fingerprints(documents(spark, [(1, text)] * 3), chunk_bytes)
    assert collect_sorted_rows(fingerprints_df, "rows", "fingerprint") == [
        (3, [len(data), *hashes])
    ]


def test_edge_case_documents_match_brute_force(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, EDGE_CASE_DOCUMENTS[-1][1].upper()),
        (10, "É"),
        (11, "é"),
    ]
    assert_groups_match_brute_force(with_clashing_columns(documents(spark, rows)), rows)


@pytest.mark.usefixtures("as_if_large")
def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    suffixes = ["ab"] * 40 + ["AB", "ba", "BA", "ba", "bb"]
    rows = [
        (doc_id, "the same opening " + suffix) for doc_id, suffix in enumerate(suffixes)
    ]
    colliding_polynomials = [(1, 1)]
    docs_df = documents(spark, rows)
    assert_groups_match_brute_force(
        docs_df, rows, chunk_bytes=8, polynomials=colliding_polynomials
    )


def test_keeps_exactly_one_unmodified_row_per_group(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, ""),
        (4, None),
    ]
    docs_df = with_clashing_columns(documents(spark, [*rows, (5, "tie"), (5, "TIE")]))
    deduped_df = exact.drop_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    *rows_with_id, tied_row, null_id_row = collect_sorted_rows(
        deduped_df, "doc_id", "text"
    )
    assert (rows_with_id, null_id_row) == ([(2, "A"), (2, "b"), (4, None)], (None, "c"))
    assert tied_row in [(5, "tie"), (5, "TIE")]


def test_empty_input_returns_no_rows(spark):
    assert exact.drop_copies(documents(spark, [])).isEmpty()
