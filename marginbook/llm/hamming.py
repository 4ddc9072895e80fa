"""Cluster 64-bit fingerprints by Hamming distance, using an inverted index with a count filter.

Fingerprints within distance ``d`` match in at least ``8 - d`` of their eight byte positions. The
index has a posting list for each position and byte value. A pair's match count is the number of
lists it shares, and the distance is computed only for pairs that reach that threshold.

A single list holds one in 256 fingerprints, too many to compare pairwise. The index is therefore
sharded by the first few positions at which a pair can match, and each shard counts matches in the
later positions. Near-duplicates produce dense shards whose members share most lists. These shards
keep match counts in a matrix, two blocks of members at a time, instead of in a list of pairs.
"""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from marginbook.functions.literals import array_literal
from marginbook.llm.arrays import lengths_to_offsets, runs, spans
from marginbook.operators.components import connected_components
from marginbook.operators.joins import LookupTable
from marginbook.sources.scratch import materialize

_POSITIONS = 8
_POSTINGS_PER_GROUP = 2**12
_LINKS_PER_GROUP = 2**20
_PAIRS_AT_ONCE = 2**18
_LINKS = "fingerprint long, root long"


def hamming_components(
    fingerprints: DataFrame, max_distance: int, block_size: int = 2048
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the minimum (``root``) of its connected component.

    Roots are omitted. No match is missed: shards larger than a quarter of a block are split into
    blocks, and every pair of blocks is compared. Tasks return spanning trees rather than all pairs.
    """
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError(
            "fingerprints must share a byte, so the distance is from 0 to 7"
        )
    min_matches = _POSITIONS - max_distance
    n_fingerprints = max(fingerprints.count(), 1)
    masks = _build_shard_masks(min_matches, n_fingerprints)
    postings = fingerprints.select(
        "fingerprint", F.explode(array_literal(masks, "long")).alias("mask")
    )
    shard = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    postings = postings.withColumn("shard", shard)
    sizes = postings.groupBy("shard").agg((F.count("*") / block_size).alias("blocks"))
    dense_shards = LookupTable(
        sizes.where("blocks > 0.25").withColumn("blocks", F.ceil("blocks"))
    )

    n_groups = math.ceil(n_fingerprints * len(masks) / _POSTINGS_PER_GROUP)
    sparse_groups = dense_shards.join_to(postings, ["shard"], "anti").groupBy(
        F.pmod("shard", n_groups)
    )
    dense_groups = _group_block_pairs(dense_shards.join_to(postings, ["shard"]))
    edges = materialize(
        sparse_groups.applyInArrow(
            lambda members: _link_shards(members, max_distance), _LINKS
        )
        .union(
            dense_groups.applyInArrow(
                lambda blocks: _link_blocks(blocks, max_distance), _LINKS
            )
        )
        .distinct()
    )
    return connected_components(_contract_edges(edges)).toDF("fingerprint", "root")


def _build_shard_masks(min_matches: int, n_fingerprints: int) -> list[int]:
    """Return a bit mask for each possible combination of a pair's first matching byte positions.

    Larger inputs use more positions per mask, keeping the average shard within about 256 members.
    """
    n_positions = min(max(math.ceil(math.log(n_fingerprints, 256)) - 1, 2), min_matches)
    subsets = combinations(range(_POSITIONS - min_matches + n_positions), n_positions)
    masks = (
        bytes(255 * (i in subset) for i in range(_POSITIONS)) for subset in subsets
    )
    return [int.from_bytes(mask, "little", signed=True) for mask in masks]


def _group_block_pairs(postings: DataFrame) -> GroupedData:
    """Group each shard by block pair, including self-pairs. A block is one row of ``members``."""
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).alias("block")
    return (
        postings.groupBy("shard", "mask", "blocks", block)
        .agg(F.collect_list("fingerprint").alias("members"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy(
            "shard", "mask", F.least("block", "other"), F.greatest("block", "other")
        )
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract bounded edge groups into star graphs to skip most connected-components steps."""
    n_groups = math.ceil(max(edges.count(), 1) / _LINKS_PER_GROUP)
    return edges.groupBy(F.pmod(F.xxhash64("fingerprint"), n_groups)).applyInArrow(
        lambda group: _build_star_edges(
            group["fingerprint"].to_numpy(), group["root"].to_numpy()
        ),
        _LINKS,
    )


def _link_shards(postings: pa.Table, max_distance: int) -> pa.Table:
    """Return star edges connecting near-duplicates in each shard, processing shards in batches."""
    postings = postings.sort_by([("shard", "ascending"), ("mask", "ascending")])
    fingerprints, masks = (
        postings[name].to_numpy() for name in ("fingerprint", "mask")
    )
    starts, sizes = runs(postings["shard"].to_numpy(), masks)
    shards = np.repeat(np.arange(len(sizes)), sizes)
    pair_offsets = lengths_to_offsets(sizes * (sizes - 1) // 2)[:-1]
    batch_starts, _ = runs(pair_offsets // _PAIRS_AT_ONCE)

    edge_tables = []
    for batch in np.split(np.arange(len(shards)), starts[batch_starts[1:]]):
        left, right = _count_filter(
            fingerprints[batch], masks[batch], shards[batch], max_distance
        )
        is_close = _hamming_distances(left, right) <= max_distance
        edge_tables.append(_build_star_edges(left[is_close], right[is_close]))
    return pa.concat_tables(edge_tables)


def _link_blocks(blocks: pa.Table, max_distance: int) -> pa.Table:
    """Return star edges connecting near-duplicates across two blocks or within a single block."""
    left, right = (blocks["members"][side].values.to_numpy() for side in (0, -1))
    nodes, node_indices = np.unique(np.append(left, right), return_inverse=True)
    rows, columns = np.split(node_indices, [len(left)])
    byte_matrix = _to_byte_matrix(nodes).T
    roots = np.arange(len(nodes))
    # Pairs that match at a position this shard skips are verified in an earlier shard.
    mask_positions = np.flatnonzero(_to_byte_matrix(blocks["mask"].to_numpy())[0])
    skipped = np.setdiff1d(np.arange(mask_positions[-1]), mask_positions)

    for batch in np.array_split(
        rows, math.ceil(len(rows) * len(columns) / _PAIRS_AT_ONCE)
    ):
        matches = (
            byte_matrix.take(batch, axis=1)[:, :, None]
            == byte_matrix.take(columns, axis=1)[:, None]
        )
        match_counts = matches.view(np.uint8).sum(axis=0, dtype=np.uint8)
        is_candidate = (match_counts >= _POSITIONS - max_distance) & ~matches[
            skipped
        ].any(axis=0)
        row_indices, column_indices = np.divmod(
            np.flatnonzero(is_candidate), len(columns)
        )
        edges = np.stack((batch[row_indices], columns[column_indices]))
        roots = _union_components(
            roots,
            edges.compress(_hamming_distances(*nodes[edges]) <= max_distance, axis=1),
        )
    return _build_leaf_edges(nodes, roots)


def _count_filter(
    fingerprints: np.ndarray, masks: np.ndarray, shards: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs in each shard that have the minimum number of matching bytes."""
    byte_matrix = _to_byte_matrix(fingerprints)
    is_shard_key = _to_byte_matrix(masks) > 0
    min_extra_matches = _POSITIONS - max_distance - is_shard_key[0].sum()
    pairs = (
        [] if min_extra_matches else [_pairs_in_lists(np.arange(len(shards)), shards)]
    )
    for position in range(_POSITIONS):
        members = np.flatnonzero(~is_shard_key[:, position:].any(axis=1))
        pairs.append(
            _pairs_in_lists(
                members, shards[members] << 8 | byte_matrix[members, position]
            )
        )

    unique_pairs, match_counts = np.unique(np.concatenate(pairs), return_counts=True)
    left, right = np.divmod(unique_pairs[match_counts >= min_extra_matches], 2**32)
    return fingerprints[left], fingerprints[right]


def _pairs_in_lists(members: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
    """Return all pairs within each posting list as packed integers. ``members`` must be sorted."""
    order = np.argsort(list_ids, kind="stable")
    starts, sizes = runs(list_ids[order])
    next_indices = np.arange(1, len(order) + 1)
    n_following = np.repeat(starts + sizes, sizes) - next_indices
    return (
        np.repeat(members[order], n_following) << 32
        | members[order][spans(next_indices, n_following)]
    )


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, _POSITIONS)


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Convert an edge list into star graphs centred on the minimum node of each component."""
    nodes, edges = np.unique(np.stack((left, right)), return_inverse=True)
    return _build_leaf_edges(nodes, _union_components(np.arange(len(nodes)), edges))


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each node's root after adding ``edges``, using hooking and pointer jumping."""
    edges = roots[edges]
    while (edges := edges.compress(edges[0] != edges[1], axis=1)).size:
        np.minimum.at(roots, np.maximum(*edges), np.minimum(*edges))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        edges = roots[edges]
    return roots


def _build_leaf_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    is_leaf = nodes[roots] != nodes
    return pa.table({"fingerprint": nodes[is_leaf], "root": nodes[roots][is_leaf]})
