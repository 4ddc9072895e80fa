"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.batches import map_batches
from marginbook.llm.documents import filter_and_deduplicate, row_key, text_bytes
from marginbook.llm.hamming import hamming_components
from marginbook.operators.joins import salted_join
from marginbook.sources.layout import repartition_if_small
from marginbook.sources.scratch import materialize

HASH_SEED = 42

#: Matches up to 256 KiB of text, extended to the end of the current word.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``row_key``, ``doc_id`` and the 64-bit ``fingerprint`` of each row's full text.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, counting duplicate shingles. A text with too few words is
    treated as one shingle, and a null, empty or blank text has the fingerprint 0.
    """

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = [
            _fingerprint(data, shingle_words) for data in batch["data"].to_pylist()
        ]
        return batch.drop_columns("data").append_column(
            "fingerprint", pa.array(hashes, pa.int64())
        )

    texts = docs.select(
        row_key(), F.col("doc_id").cast("long"), text_bytes().alias("data")
    )
    schema = "row_key binary, doc_id long, fingerprint long"
    return map_batches(repartition_if_small(texts), hash_batch, schema)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the :func:`fingerprints` with each row's ``component_id`` and ``kept`` flag.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is identified by its smallest ``doc_id``, nulls last, and that row is kept.
    Ties between different texts with that id are broken by ``row_key``. Identical rows get the same
    result.
    """
    hashed = materialize(fingerprints(docs, shingle_words))
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_nameless"), "doc_id", "row_key"
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )

    roots = hamming_components(distinct.select("fingerprint"), max_distance)
    root = F.coalesce("root", "fingerprint")
    with_roots = materialize(
        distinct.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    leaders = with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
    with_leaders = salted_join(with_roots.drop("leader"), leaders, ["root"], "inner")
    return salted_join(hashed, with_leaders, ["fingerprint"], "inner").select(
        *hashed.columns,
        F.col("leader.doc_id").alias("component_id"),
        (F.col("row_key") == F.col("leader.row_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component of :func:`find_near_duplicates`."""
    by_row = find_near_duplicates(docs, shingle_words, max_distance).groupBy(
        "row_key", "doc_id", "kept"
    )
    return filter_and_deduplicate(docs, by_row.agg(F.count("*").alias("rows")))


def _fingerprint(data: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_chunks(data, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return (
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8").item()
    )


def _iter_shingle_chunks(data: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles one chunk at a time, to limit memory use on very large texts."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(data):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        is_short &= len(words) < shingle_words
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
    if is_short and words:
        yield iter([b" ".join(words)])
