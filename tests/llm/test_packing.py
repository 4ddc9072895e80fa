"""Tests for splitting documents into pieces and packing the pieces into sequences."""

import random
import struct
import zlib
from itertools import accumulate, groupby

import pyarrow as pa
import pytest

from marginbook.llm import packing
from marginbook.llm.tokenizer import TokenizerFile
from tests.building import collect_sorted_rows
from tests.llm.brute_force import load_reference_tokenizer, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    with_clashing_columns,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKENIZER = TokenizerFile(tokenizer_path(TOKENIZER_FILE))
LIBRARY = load_reference_tokenizer(TOKENIZER_FILE)


def get_validated_sequence_lengths(packed_df, capacity):
    """Return each sequence's length, asserting that it has no gaps and is within capacity."""
    sequence_lengths = []
    for _, rows in groupby(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*rows)
        *expected_offsets, sequence_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets
        assert sequence_length <= capacity
        sequence_lengths.append(sequence_length)
    return sequence_lengths


def make_lengths_df(spark, lengths):
    return spark.createDataFrame([(length,) for length in lengths], "length long")


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    tokenizer = TokenizerFile(tokenizer_path(name))
    reference = load_reference_tokenizer(name)
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("  \n'sa.é1\u00a0\u3000\x1c", k=30)) for _ in range(500)
    ]
    for texts in ([text or "" for _, text in EDGE_CASE_DOCUMENTS], random_texts, [""]):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_encodes_over_a_million_spaces():
    (ids,) = TOKENIZER.encode(pa.array([" " * 1_100_000])).to_pylist()
    assert ids == LIBRARY.encode(" ").ids * 1_100_000


def test_splits_edge_case_rows_with_short_piece_first_and_packs_them(spark):
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -64)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            expected.append(
                (doc_id, piece_index, start, end - start, checksum, ids[start:end])
            )

    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    pieces = packing.tokenise_and_split(docs, TOKENIZER, capacity=64, end_id=2)
    packed_df = packing.pack(with_clashing_columns(pieces), capacity=64)
    assert collect_sorted_rows(packed_df, *pieces.columns) == sort_rows(expected)
    assert collect_sorted_rows(packed_df.select("item", "bin").distinct()) == [
        ("mine", "mine")
    ]

    sequences = packing.assemble_sequences(packed_df).collect()
    assert sorted(len(row.ids) for row in sequences) == sorted(
        get_validated_sequence_lengths(packed_df, 64)
    )
    unpacked_pieces = [
        (doc_id, row.ids[start:end])
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    ]
    assert sort_rows(unpacked_pieces) == sort_rows(
        (piece[0], piece[-1]) for piece in expected
    )


def test_best_fit_picks_fullest_bin_with_enough_capacity():
    bin_ids, offsets = packing.best_fit([6, 7, 3, 4, 1], capacity=10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])


def test_merges_underfilled_bins_hierarchically_across_groups(spark):
    packed_df = packing.pack(
        make_lengths_df(spark, [3] * 60), capacity=200, group_size=4
    )
    assert get_validated_sequence_lengths(packed_df, 200) == [180]


def test_grouped_packing_is_near_optimal(spark):
    rng = random.Random(2)
    lengths = [min(int(rng.expovariate(1 / 250)) + 1, 1024) for _ in range(6000)]
    sequence_lengths = get_validated_sequence_lengths(
        packing.pack(make_lengths_df(spark, lengths), 1024, group_size=500), 1024
    )
    assert sum(sequence_lengths) == sum(lengths)
    assert len(sequence_lengths) <= 1.005 * sum(lengths) / 1024


@pytest.mark.parametrize("longest", [519, 700])
def test_no_mergeable_sequences_remain(spark, longest):
    rng = random.Random(3)
    lengths = [rng.randint(340, longest) for _ in range(3000)]
    sequence_lengths = get_validated_sequence_lengths(
        packing.pack(make_lengths_df(spark, lengths), 1024, group_size=31), 1024
    )
    assert sum(sequence_lengths) == sum(lengths)
    assert sum(sorted(sequence_lengths)[:2]) > 1024


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(Exception, match="length must be from 0 to 10"):
        packing.pack(make_lengths_df(spark, [11]), capacity=10)


def test_null_length_piece_uses_no_capacity(spark):
    packed_df = packing.pack(make_lengths_df(spark, [10, None]), capacity=10)
    assert collect_sorted_rows(packed_df, "length", "offset") == [(10, 0), (None, 10)]


def test_empty_input_returns_no_sequences(spark):
    packed_df = packing.pack(
        packing.tokenise_and_split(documents(spark, []), TOKENIZER, 64, 2), 64
    )
    assert (
        collect_sorted_rows(packed_df)
        == collect_sorted_rows(packing.assemble_sequences(packed_df))
        == []
    )
