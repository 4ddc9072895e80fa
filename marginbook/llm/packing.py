"""Hierarchical best-fit bin packing of tokenised documents into training sequences.

Pieces are hash-partitioned into groups of bounded size, and each group is packed using best-fit
decreasing. Nearly full bins are final. Underfull bins become the items of the next level, where
they are repacked across groups until no two can be merged.
"""

import math
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.names import unique_column_name
from marginbook.llm.arrays import list_array, lengths_to_offsets, spans
from marginbook.llm.batches import map_batches
from marginbook.llm.documents import valid_text
from marginbook.llm.tokenizer import TokenizerFile
from marginbook.sources.layout import repartition_if_small
from marginbook.sources.scratch import materialize

_PLACEMENT_SCHEMA = "item long, bin long, offset long, residue long"


def tokenise_and_split(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers) and ``ids``.
    Only a row's first piece can be shorter than ``capacity``. Null or empty text produces one piece
    containing only ``end_id``, and duplicate rows produce duplicate pieces.
    """
    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), valid_text().alias("text"))
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    return map_batches(
        texts, partial(_tokenise_and_split_batch, tokenizer, capacity, end_id), schema
    )


def pack(
    pieces: DataFrame, capacity: int, nearly_full: float = 0.99, group_size: int = 2**16
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Every row is assigned exactly once, including duplicates. ``length`` must be between 0 and
    ``capacity``; null counts as 0. Pieces of equal length are processed in input order. Each level
    uses enough groups that no task packs much more than ``group_size`` items.
    """
    pieces = pieces.drop("sequence_id", "offset")
    id_column = unique_column_name("item", pieces)
    pieces_with_id = materialize(
        pieces.withColumn(id_column, F.monotonically_increasing_id())
    )
    pack_group = partial(_pack_group, capacity, nearly_full)

    length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    items = pieces_with_id.select(id_column, length)
    n_items = pieces_with_id.count()
    placements = None
    for depth in count():
        n_groups = max(math.ceil(n_items / group_size), 1)
        group_id = F.pmod(F.xxhash64("item", F.lit(depth)), n_groups)
        groups = (
            items.toDF("item", "size").withColumn("group", group_id).groupBy("group")
        )
        packed = materialize(
            groups.applyInArrow(lambda group: pack_group(group), _PLACEMENT_SCHEMA)
        )
        placements = (
            _apply_bin_merges(placements, packed)
            if depth
            else packed.select("item", "bin", "offset")
        )
        items = _find_mergeable_bins(packed, capacity)
        if n_groups == 1 or (n_items := items.count()) < 2:
            break
    return pieces_with_id.join(
        placements.toDF(id_column, "sequence_id", "offset"), id_column
    ).drop(id_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    for item, size in enumerate(sizes):
        best_index = bisect_left(free_sizes, size)
        if best_index == len(free_sizes):
            bin_id, free_size = item, capacity
        else:
            free_size = free_sizes[best_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_index]
        bin_ids[item], offsets[item] = bin_id, capacity - free_size
        if not bins_by_free_size[free_size - size]:
            insort(free_sizes, free_size - size)
        bins_by_free_size[free_size - size].append(bin_id)
    return bin_ids, offsets


def _pack_group(capacity: int, nearly_full: float, items: pa.Table) -> pa.Table:
    """Pack one group using best-fit decreasing. Each bin takes the id of its first item.

    For an underfull bin, the first item's row stores the bin's total size in ``residue``.
    """
    items = items.sort_by([("size", "descending"), ("item", "ascending")])
    sizes = items["size"].to_numpy()
    item_ids = items["item"].to_numpy()
    if sizes[0] > capacity or sizes[-1] < 0:
        raise ValueError(f"a piece's length must be from 0 to {capacity}")
    bin_indices, offsets = best_fit(sizes.tolist(), capacity)

    bin_sizes = np.bincount(bin_indices, sizes, len(sizes)).astype(np.int64)
    is_underfull = (bin_indices == np.arange(len(sizes))) & (
        bin_sizes < nearly_full * capacity
    )
    columns = [
        item_ids,
        item_ids[bin_indices],
        offsets,
        pa.array(bin_sizes, mask=~is_underfull),
    ]
    return pa.table(columns, ["item", "bin", "offset", "residue"])


def _find_mergeable_bins(packed: DataFrame, capacity: int) -> DataFrame:
    """Return underfull bins with room for the smallest one. Bins only grow, so no others can merge."""
    min_bin_size = packed.agg(F.min("residue")).scalar()
    return packed.where(F.col("residue") + min_bin_size <= capacity).select(
        "bin", "residue"
    )


def _apply_bin_merges(placements: DataFrame, packed: DataFrame) -> DataFrame:
    """Update the bin and offset of pieces whose bin was merged into another at a later level."""
    merges = (
        packed.where("item != bin")
        .select("item", "bin", "offset")
        .toDF("bin", "host", "shift")
    )
    return placements.join(merges, "bin", "left").select(
        "item",
        F.coalesce("host", "bin").alias("bin"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def _tokenise_and_split_batch(
    tokenizer: TokenizerFile, capacity: int, end_id: int, texts: pa.RecordBatch
) -> pa.RecordBatch:
    encoded = tokenizer.encode(texts["text"])
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    token_ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts - 1), end_id
    ).astype("<i4")

    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(encoded)), piece_counts)
    piece_indices = spans(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    offsets = lengths_to_offsets(ends - starts)
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(token_ids, offsets[1:-1])
            ],
            "ids": list_array(token_ids, offsets),
        }
    )
