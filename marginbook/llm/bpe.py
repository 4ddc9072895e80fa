"""Byte-level BPE encoding in overlapping chunks, and decoding.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk starts at
an arbitrary byte, so its first piece boundaries may be wrong. From the first boundary it shares
with the previous chunk onward, however, the two scans are synchronised. That boundary is used as
the split point, and the pieces between consecutive split points are encoded.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.literals import array_literal
from marginbook.llm.arrays import binary_array, to_bytes_and_offsets, lengths_to_offsets
from marginbook.llm.batches import map_batches
from marginbook.llm.documents import split_byte_chunks, text_bytes, valid_text
from marginbook.llm.vocabulary import Vocabulary
from marginbook.sources.layout import repartition_if_small
from marginbook.sources.scratch import materialize

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
#: A chunk's last piece may be truncated, and the piece before it may be split incorrectly.
_UNSTABLE_PIECES = 2
_OVERLAP_GROWTH = 16


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = 2**16,
    overlap: int = 2**9,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row, including duplicates.

    Null or empty texts produce no ids. Special tokens are treated as plain text, and invalid UTF-8
    is replaced with U+FFFD. The result is independent of the chunk size: if a piece is so long that
    adjacent chunks share no boundary, the text is retried with a larger overlap.
    """
    if not 0 < overlap <= chunk_bytes:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    data = valid_text().cast("binary").alias("data")
    fits_one_chunk = F.length(text_bytes()) <= chunk_bytes + overlap

    short_texts = repartition_if_small(texts.where(fits_one_chunk)).select(
        "doc_id", data
    )
    results = [
        map_batches(
            short_texts,
            partial(_encode_texts, vocabulary),
            "doc_id long, ids array<int>",
        )
    ]

    row_id = F.monotonically_increasing_id().alias("row")
    pending = materialize(texts.where(~fits_one_chunk).select(row_id, "doc_id", data))
    while not pending.isEmpty():
        chunks = materialize(_pretokenise(pending, vocabulary, chunk_bytes, overlap))
        split_points = materialize(_find_split_points(chunks, chunk_bytes))
        results.append(
            _encode_and_concat_chunks(
                chunks, split_points.where("is_settled"), vocabulary
            )
        )
        pending = materialize(
            pending.join(split_points.where("NOT is_settled"), "row", "semi")
        )
        overlap *= _OVERLAP_GROWTH
        chunk_bytes = max(chunk_bytes, overlap)
    return reduce(DataFrame.union, results)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated raw bytes of the tokens in ``ids``.

    The result may not be valid UTF-8, since a token can contain a partial character. Null arrays,
    null ids and out-of-vocabulary ids produce no bytes.
    """
    hex_tokens = array_literal(
        token and token.hex() for token in vocabulary.tokens.to_pylist()
    )
    hex_string = F.concat_ws(
        "", F.transform("ids", lambda token_id: F.get(hex_tokens, token_id))
    )
    return encoded.withColumn("decoded", F.unhex(hex_string))


def _pretokenise(
    texts: DataFrame, vocabulary: Vocabulary, chunk_bytes: int, overlap: int
) -> DataFrame:
    """Return chunks with their piece ``bounds``, plus those in the ``head``/``tail`` overlaps."""
    chunk_cols = F.posexplode(
        split_byte_chunks(F.col("data"), chunk_bytes, overlap)
    ).alias("chunk", "data")
    is_last = (F.col("chunk").cast("long") + 1) * chunk_bytes + overlap >= F.col(
        "n_bytes"
    )
    chunks = (
        texts.select("row", "doc_id", F.length("data").alias("n_bytes"), chunk_cols)
        .select("row", "doc_id", "chunk", is_last.alias("is_last"), "data")
        .repartition("row", "chunk")
    )
    schema = "row long, doc_id long, chunk int, data binary, bounds array<int>"
    return map_batches(
        chunks, partial(_find_piece_boundaries, vocabulary), schema
    ).select(
        "*",
        F.filter("bounds", lambda bound: bound <= overlap).alias("head"),
        F.filter("bounds", lambda bound: bound >= chunk_bytes).alias("tail"),
    )


def _find_split_points(chunks: DataFrame, chunk_bytes: int) -> DataFrame:
    """Find each chunk's ``start`` and ``end``, and flag texts whose split points were all found."""
    text_window = Window.partitionBy("row")
    ordered_window = text_window.orderBy("chunk")
    prev_tail = F.transform(
        F.lag("tail").over(ordered_window), lambda bound: bound - chunk_bytes
    )
    first_shared_bound = F.array_min(F.array_intersect("head", prev_tail))
    start = F.when(F.col("chunk") == 0, 0).otherwise(first_shared_bound)
    return chunks.select("row", "chunk", start.alias("start")).select(
        "*",
        (F.lead("start").over(ordered_window) + chunk_bytes).alias("end"),
        F.every(F.col("start").isNotNull()).over(text_window).alias("is_settled"),
    )


def _encode_and_concat_chunks(
    chunks: DataFrame, split_points: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Encode the pieces between each chunk's split points and concatenate the ids per text."""
    end = F.coalesce("end", F.element_at("bounds", -1))
    bounds = F.filter("bounds", lambda bound: bound.between(F.col("start"), end)).alias(
        "bounds"
    )
    trimmed = chunks.join(split_points, ["row", "chunk"]).select(
        "row", "doc_id", "chunk", "data", bounds
    )
    schema = "row long, doc_id long, chunk int, ids array<int>"
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    return (
        map_batches(trimmed, partial(_encode_chunks, vocabulary), schema)
        .groupBy("row", "doc_id")
        .agg(F.flatten(sorted_chunks["ids"]).alias("ids"))
        .drop("row")
    )


def _encode_texts(vocabulary: Vocabulary, texts: pa.RecordBatch) -> pa.RecordBatch:
    pieces = [vocabulary.split(data.decode()) for data in texts["data"].to_pylist()]
    return texts.select(["doc_id"]).append_column(
        "ids", _encode_rows(vocabulary, pieces)
    )


def _encode_chunks(vocabulary: Vocabulary, chunks: pa.RecordBatch) -> pa.RecordBatch:
    pieces = [
        binary_array(np.frombuffer(data.as_py(), np.uint8), bounds.values.to_numpy())
        for data, bounds in zip(chunks["data"], chunks["bounds"])
    ]
    chunk_keys = chunks.select(["row", "doc_id", "chunk"])
    return chunk_keys.append_column("ids", _encode_rows(vocabulary, pieces))


def _encode_rows(vocabulary: Vocabulary, pieces: list[pa.BinaryArray]) -> pa.ListArray:
    return vocabulary.encode(
        pa.concat_arrays(pieces), lengths_to_offsets(list(map(len, pieces)))
    )


def _find_piece_boundaries(
    vocabulary: Vocabulary, chunks: pa.RecordBatch
) -> pa.RecordBatch:
    """Pre-tokenise each chunk's complete characters and keep bounds unaffected by truncation."""
    chunk_bounds = []
    for data, is_last in zip(chunks["data"].to_pylist(), chunks["is_last"].to_pylist()):
        aligned = data.lstrip(_CONTINUATION_BYTES)
        _, offsets = to_bytes_and_offsets(
            vocabulary.split(aligned.decode(errors="ignore"))
        )
        bounds = (offsets + len(data) - len(aligned)).astype(np.int32)
        chunk_bounds.append(bounds if is_last else bounds[:-_UNSTABLE_PIECES])
    bounds_array = pa.array(chunk_bounds, pa.list_(pa.int32()))
    return chunks.drop_columns("is_last").append_column("bounds", bounds_array)
