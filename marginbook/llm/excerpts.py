"""Partition a corpus across small suffix arrays so that equal substrings are always co-located.

The *anchor* of a byte window is its minimiser: the minimum hash of its shorter substrings. Equal
windows have equal anchors, and adjacent windows usually share one. An anchor's partition (``home``)
is the first chunk that contains it. Routing each window to its anchor's partition co-locates equal
windows and keeps a duplicated passage in one excerpt. A window whose anchor occurs in only one
chunk cannot repeat elsewhere and is skipped. Hash collisions can only add extra excerpts.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.llm.arrays import (
    binary_array,
    sliding_uint64_words,
    to_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    runs,
    hash_uint64,
    spans,
)
from marginbook.llm.documents import split_byte_chunks, row_key, text_bytes

#: Longer substrings match by chance less often, but produce more anchors.
_ANCHOR_WINDOW_RATIO = 0.56
_HASH_BATCH_SIZE = 2**15
_BLOCKS_PER_BUCKET = 3
#: An occurrence packs the anchor (48 bits), its first chunk in a block (15) and a multi-chunk flag.
_ANCHOR_SHIFT = 16
_CHUNK_BITS = 15
_CHUNK_MASK = 2**_CHUNK_BITS - 1


def route_excerpts(
    docs: DataFrame, window_size: int, chunk_bytes: int, block_bytes: int
) -> DataFrame:
    """Return the excerpts whose windows may be duplicated, each with its partition (``home``).

    Also returns ``row_key``, ``doc_id``, the ``start`` offset in the text and the ``data``. Each
    block emits an anchor once and gets one assignment, so frequent passages do not create hot keys.
    """
    n_bytes = docs.agg(F.sum(F.length(text_bytes()))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    chunk_cols = F.posexplode(
        split_byte_chunks(text_bytes(), chunk_bytes, window_size - 1)
    ).alias("chunk", "data")
    blocks = (
        docs.select(row_key(), F.col("doc_id").cast("long"), "text")
        .select("row_key", "doc_id", chunk_cols)
        .select(
            F.pmod(F.xxhash64("row_key", "chunk"), n_blocks).alias("block"),
            "row_key",
            "doc_id",
            (F.col("chunk").cast("long") * chunk_bytes).alias("start"),
            "data",
        )
        .repartition("block")
        .dropDuplicates(["block", "row_key", "start"])
        .groupBy("block")
    )
    reports = blocks.applyInArrow(
        lambda block: _emit_anchors(
            block, window_size, math.ceil(n_blocks / _BLOCKS_PER_BUCKET)
        ),
        "bucket long, sender long, sightings array<long>",
    )
    anchor_partitions = reports.groupBy("bucket").applyInArrow(
        _assign_anchor_partitions, "sender long, anchors array<long>, homes array<long>"
    )
    return blocks.cogroup(anchor_partitions.groupBy("sender")).applyInArrow(
        lambda block, assignments: _extract_excerpts(block, assignments, window_size),
        "home long, row_key binary, doc_id long, start long, data binary",
    )


class _Block:
    """A block's concatenated chunks and its runs of consecutive windows that share an anchor."""

    def __init__(self, chunks: pa.Table, window_size: int):
        # Partition assignment depends on this order, so it must be stable across task retries.
        self.chunks = chunks.sort_by([("row_key", "ascending"), ("start", "ascending")])
        self.data, self.offsets = to_bytes_and_offsets(self.chunks["data"])
        run_starts, hashes = _find_minimisers(self.data, window_size)
        insert_at = np.searchsorted(run_starts, self.offsets[1:], "right")
        bounds = np.insert(run_starts, insert_at, self.offsets[1:])
        minimisers = np.insert(hashes, insert_at, hashes[insert_at - 1])[:-1]

        chunk_ids = np.searchsorted(self.offsets, bounds[:-1], "right") - 1
        starts = bounds[:-1]
        ends = np.minimum(bounds[1:], self.offsets[chunk_ids + 1] - window_size + 1)
        has_windows = ends > starts
        self.starts = starts[has_windows]
        self.ends = ends[has_windows]
        self.chunk = chunk_ids[has_windows]
        self.anchors = (
            hash_uint64(minimisers[has_windows]).view(np.int64) >> _ANCHOR_SHIFT
        )


def _find_minimisers(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each run of windows with the same minimiser."""
    ngram_size = max(round(window_size * _ANCHOR_WINDOW_RATIO), 8)
    ngrams_per_window = window_size - ngram_size + 1
    positions, minimisers = [], []
    for batch_start in range(0, len(data) - window_size + 1, _HASH_BATCH_SIZE):
        words = sliding_uint64_words(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + window_size - 1]
        )
        n_ngrams = len(words) - ngram_size + 1
        hashes = hash_uint64(words[ngram_size - 8 :][:n_ngrams])
        for offset in range(0, ngram_size - 8, 8):
            hashes = hash_uint64(hashes + words[offset:][:n_ngrams])
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        run_starts, _ = runs(hashes)
        positions.append(batch_start + run_starts)
        minimisers.append(hashes[run_starts])
    return np.concatenate(positions), np.concatenate(minimisers)


def _emit_anchors(chunks: pa.Table, window_size: int, n_buckets: int) -> pa.Table:
    """Emit one packed occurrence per distinct anchor in a block, bucketed by anchor range."""
    block = _Block(chunks, window_size)
    order = np.argsort(block.anchors)
    run_starts, _ = runs(block.anchors[order])
    anchors = block.anchors[order[run_starts]]
    chunk_ids = block.chunk[order]
    min_chunk = np.minimum.reduceat(chunk_ids, run_starts)
    max_chunk = np.maximum.reduceat(chunk_ids, run_starts)
    occurrences = (
        anchors << _ANCHOR_SHIFT
        | (min_chunk & _CHUNK_MASK) << 1
        | (min_chunk != max_chunk)
    )

    buckets = anchors // math.ceil(2 ** (64 - _ANCHOR_SHIFT) / n_buckets)
    starts, lengths = runs(buckets)
    block_ids = pa.repeat(chunks["block"][0], len(starts))
    occurrence_lists = list_array(occurrences, lengths_to_offsets(lengths))
    return pa.table(
        {"bucket": buckets[starts], "sender": block_ids, "sightings": occurrence_lists}
    )


def _assign_anchor_partitions(reports: pa.Table) -> pa.Table:
    """Assign a partition to each anchor found in multiple chunks, grouping the results by block."""
    occurrence_lists = reports["sightings"].combine_chunks()
    occurrences = occurrence_lists.flatten().to_numpy()
    parent_rows = occurrence_lists.value_parent_indices().to_numpy()
    order = np.argsort(occurrences)
    run_starts, counts = runs(occurrences[order] >> _ANCHOR_SHIFT)
    is_shared = (counts > 1) | (occurrences[order[run_starts]] & 1 == 1)
    order = order[np.repeat(is_shared, counts)]
    counts = counts[is_shared]

    block_ids = reports["sender"].to_numpy()
    global_chunk_ids = (
        block_ids[parent_rows[order]] << _CHUNK_BITS
        | occurrences[order] >> 1 & _CHUNK_MASK
    )
    partitions = np.repeat(
        np.minimum.reduceat(global_chunk_ids, lengths_to_offsets(counts)[:-1]), counts
    )
    input_order = np.argsort(order)
    order = order[input_order]
    partitions = partitions[input_order]
    starts, lengths = runs(parent_rows[order])
    return pa.table(
        {
            "sender": block_ids[parent_rows[order[starts]]],
            "anchors": list_array(
                occurrences[order] >> _ANCHOR_SHIFT, lengths_to_offsets(lengths)
            ),
            "homes": list_array(partitions, lengths_to_offsets(lengths)),
        }
    )


def _extract_excerpts(
    chunks: pa.Table, assignments: pa.Table, window_size: int
) -> pa.Table:
    """Extract each maximal run of a block's windows that is assigned to a single partition."""
    block = _Block(chunks, window_size)
    shared_anchors, anchor_partitions = (
        assignments[name].combine_chunks().flatten() for name in ("anchors", "homes")
    )
    indices = pc.index_in(block.anchors, shared_anchors).fill_null(-1).to_numpy()
    is_shared = indices >= 0
    partitions = anchor_partitions.to_numpy()[indices[is_shared]]
    chunk_ids = block.chunk[is_shared]
    starts = block.starts[is_shared]
    ends = block.ends[is_shared]

    cumulative_gaps = starts - lengths_to_offsets(ends - starts)[:-1]
    run_starts, counts = runs(partitions, chunk_ids, cumulative_gaps)
    partitions = partitions[run_starts]
    chunk_ids = chunk_ids[run_starts]
    starts = starts[run_starts]
    lengths = ends[run_starts + counts - 1] - starts + window_size - 1
    source_chunks = block.chunks.select(["row_key", "doc_id", "start"]).take(chunk_ids)
    return pa.table(
        {
            "home": partitions,
            "row_key": source_chunks["row_key"],
            "doc_id": source_chunks["doc_id"],
            "start": source_chunks["start"].to_numpy()
            + starts
            - block.offsets[chunk_ids],
            "data": binary_array(
                block.data[spans(starts, lengths)], lengths_to_offsets(lengths)
            ),
        }
    )
