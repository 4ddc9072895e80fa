"""Exact deduplication by polynomial fingerprints (Karp and Rabin, 1987), verified byte for byte.

A text's fingerprint is the sum of ``byte * base ** position`` modulo a prime. A chunk's hash only
needs to be shifted by its byte offset, so the chunks of a large text are hashed in parallel and
summed. Texts with equal fingerprints are then compared chunk by chunk with a group representative.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.llm.batches import map_batches
from marginbook.llm.documents import (
    join_on_row_key,
    split_byte_chunks,
    filter_and_deduplicate,
    row_key,
    split_by_id,
    text_bytes,
)
from marginbook.operators.joins import salted_join
from marginbook.sources.scratch import materialize

#: The (base, modulus) of each hash in a fingerprint. Moduli are the two largest primes below 2^31.
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (1_664_525_013, 2_147_483_629))


def normalised_bytes() -> Column:
    """Return the bytes used to compare texts: ASCII-lowercased UTF-8, treating null as empty."""
    return F.arrow_udf(_lower_case, "binary")(text_bytes())


def fingerprints(
    docs: DataFrame,
    chunk_bytes: int = 2**16,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return the ``doc_id``, row count (``rows``) and text ``fingerprint`` for each ``row_key``.

    A fingerprint is the normalised text's length followed by its hashes, independent of chunk size.
    """
    is_large = F.length(text_bytes()) > chunk_bytes
    rebalanced_chunks = _split_into_chunks(docs.where(is_large), chunk_bytes).hint(
        "rebalance"
    )
    chunks = _split_into_chunks(docs.where(~is_large), chunk_bytes).union(
        rebalanced_chunks
    )
    schema = "row_key binary, doc_id long, chunk int, terms array<long>"
    hashed = map_batches(
        chunks, partial(_hash_chunks, chunk_bytes, polynomials), schema
    )

    # Duplicate rows each contribute the same terms, so divide the sums by the row count.
    row_count = F.count_if(F.col("chunk") == 0)
    length, *sums = (
        F.call_function("div", F.sum(F.col("terms")[i].cast("decimal(18)")), row_count)
        for i in range(len(polynomials) + 1)
    )
    hashes = (total % modulus for total, (_, modulus) in zip(sums, polynomials))
    return hashed.groupBy("row_key", "doc_id").agg(
        row_count.alias("rows"), F.array(length, *hashes).alias("fingerprint")
    )


def find_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 2**16,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return one row for each ``row_key`` whose text occurs more than once.

    The other columns are ``doc_id``, ``rows``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are compared by :func:`normalised_bytes`, so null equals empty. The row with the largest
    ``doc_id`` is kept; null ids rank last, and ``row_key`` breaks ties. Texts that differ from
    their representative are regrouped under a new one, so a hash collision only costs another pass.
    """
    pending = materialize(fingerprints(docs, chunk_bytes, polynomials))
    confirmed = []
    while True:
        candidates = materialize(_assign_representatives(pending))
        collisions = materialize(_find_hash_collisions(docs, candidates, chunk_bytes))
        confirmed.append(candidates.join(collisions, "row_key", "anti"))
        if collisions.isEmpty():
            break
        pending = materialize(pending.join(collisions, "row_key", "semi"))

    members = reduce(DataFrame.union, confirmed)
    sizes = (
        members.groupBy("leader")
        .agg(F.sum("rows").alias("group_size"))
        .where("group_size > 1")
    )
    is_kept = (F.col("row_key") == F.col("leader")).alias("kept")
    duplicates = salted_join(members, sizes, ["leader"], "inner")
    return duplicates.select(
        "row_key", "doc_id", "rows", "keep_id", "group_size", is_kept
    )


def mark_duplicates(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` from :func:`find_duplicates` to every row.

    Identical rows all count towards the group size and receive the same values.
    """
    is_unique = F.col("kept").isNull()
    return join_on_row_key(docs, duplicates.drop("doc_id", "rows")).withColumns(
        {
            "keep_id": F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")),
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": is_unique | F.col("kept"),
        }
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one unmodified row per group: the one with the largest id."""
    return filter_and_deduplicate(docs, find_duplicates(docs))


def _lower_case(data: pa.Array) -> pa.Array:
    return pc.ascii_lower(data.cast(pa.binary()).view(pa.string())).view(pa.binary())


def _split_into_chunks(docs: DataFrame, size: int) -> DataFrame:
    keyed_docs = docs.select(row_key(), F.col("doc_id").cast("long"), "text")
    chunk_cols = F.posexplode(split_byte_chunks(text_bytes(), size)).alias(
        "chunk", "data"
    )
    return keyed_docs.select("row_key", "doc_id", chunk_cols)


def _hash_chunks(
    size: int, polynomials: Sequence[tuple[int, int]], chunks: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute each chunk's fingerprint ``terms``: its length, then its offset-shifted hashes."""
    powers = np.stack([_powers(base, modulus, size) for base, modulus in polynomials])
    terms = []
    for chunk, data in zip(
        chunks["chunk"].to_pylist(), _lower_case(chunks["data"]).to_pylist()
    ):
        sums = (powers[:, : len(data)] @ np.frombuffer(data, np.uint8)).tolist()
        shifted_hashes = (
            total * pow(base, chunk * size, modulus) % modulus
            for total, (base, modulus) in zip(sums, polynomials)
        )
        terms.append([len(data), *shifted_hashes])
    return chunks.drop_columns("data").append_column("terms", pa.array(terms))


def _powers(base: int, modulus: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), modulus) % modulus)
    return powers[:count]


def _assign_representatives(texts: DataFrame) -> DataFrame:
    """Return texts that share a fingerprint, with their representative's key and id."""
    groups = texts.groupBy("fingerprint").agg(
        F.max(F.struct("doc_id", "row_key")).alias("last"), F.sum("rows").alias("size")
    )
    representatives = groups.where("size > 1").select(
        "fingerprint",
        F.col("last.row_key").alias("leader"),
        F.col("last.doc_id").alias("keep_id"),
    )
    candidates = salted_join(texts, representatives, ["fingerprint"], "inner")
    return candidates.select("row_key", "doc_id", "rows", "leader", "keep_id")


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, size: int
) -> DataFrame:
    """Return the ``row_key`` of each candidate with a chunk that differs from its representative's.

    Each comparison needs only two chunks, and the join is salted to spread large groups over tasks.
    """
    candidate_docs, _ = split_by_id(docs, candidates)
    assignments = candidates.select("row_key", "leader").hint("merge")
    chunks = materialize(
        _split_into_chunks(candidate_docs, size).join(assignments, "row_key")
    )
    is_representative = F.col("row_key") == F.col("leader")
    originals = chunks.where(is_representative).select(
        "leader", "chunk", F.col("data").alias("original")
    )
    pairs = salted_join(
        chunks.where(~is_representative), originals, ["leader", "chunk"], "inner"
    )
    raw_mismatches = pairs.where("data != original").select(
        "row_key", "data", "original"
    )
    return map_batches(raw_mismatches, _filter_mismatched_chunks, "row_key binary")


def _filter_mismatched_chunks(pairs: pa.RecordBatch) -> pa.RecordBatch:
    is_mismatch = pc.not_equal(
        _lower_case(pairs["data"]), _lower_case(pairs["original"])
    )
    return pairs.select(["row_key"]).filter(is_mismatch)
