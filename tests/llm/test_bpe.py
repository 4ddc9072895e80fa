"""Tests that chunked BPE encoding matches tiktoken's encoding of the full text."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.llm import bpe
from marginbook.llm.vocabulary import Vocabulary
from tests.building import collect_sorted_rows
from tests.llm.brute_force import load_tiktoken_encoding, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    with_clashing_columns,
)

RANKS = "byte_bpe_multi_50k.tiktoken"
VOCABULARY = Vocabulary.load(tokenizer_path(RANKS))
TIKTOKEN = load_tiktoken_encoding(RANKS)
EDGE_CASE_FRAGMENTS = ["'ll", "'re", "  ", *"'ls \n\taé世😀7!\u3000\u0558\ua7ce"]


def expected_ids(rows):
    return sort_rows(
        (doc_id, TIKTOKEN.encode_ordinary(text or "")) for doc_id, text in rows
    )


@settings(deadline=None, max_examples=200)
@given(
    st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    | st.text("ab", min_size=40)
)
def test_bpe_merges_match_tiktoken(text):
    pieces = VOCABULARY.split(text)
    ids = VOCABULARY.encode(pieces, np.array([0, len(pieces)]))
    assert ids.to_pylist() == [TIKTOKEN.encode_ordinary(text)]
    assert b"".join(VOCABULARY.tokens.take(ids.values).to_pylist()) == text.encode()


def test_edge_case_documents_match_tiktoken_and_round_trip(spark):
    encoded_df = bpe.encode(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)), VOCABULARY
    )
    rows = collect_sorted_rows(bpe.decode(encoded_df, VOCABULARY))
    assert [(doc_id, ids) for doc_id, ids, _ in rows] == expected_ids(
        EDGE_CASE_DOCUMENTS
    )
    expected = sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert sort_rows((doc_id, decoded) for doc_id, _, decoded in rows) == expected


def test_encoding_is_independent_of_chunk_boundaries(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=150)) for _ in range(150)]
    no_resync_texts = [
        "a" * 900,
        "x" + " " * 400 + "y",
        "世" * 300 + "'ll",
        "'" * 99 + "s",
    ]
    rows = list(enumerate(texts + no_resync_texts))
    rows += rows[:2]
    encoded_df = bpe.encode(
        documents(spark, rows), VOCABULARY, chunk_bytes=37, overlap=24
    )
    assert collect_sorted_rows(encoded_df) == expected_ids(rows)


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The invalid bytes are synthetic test data.
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted_rows(bpe.encode(invalid_df, VOCABULARY)) == expected_ids(
        [(1, "a\ufffdb")]
    )


def test_decode_returns_raw_bytes_and_skips_unknown_ids(spark):
    partial_char_id = TIKTOKEN.encode_single_token(b"\xe4")
    rows = [(1, None), (2, []), (3, [partial_char_id, None, -1, 10**6])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "n int, ids array<int>"), VOCABULARY
    )
    assert collect_sorted_rows(decoded_df, "n", "decoded") == [
        (1, b""),
        (2, b""),
        (3, b"\xe4"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(
        bpe.encode(documents(spark, []), VOCABULARY), VOCABULARY
    ).isEmpty()
