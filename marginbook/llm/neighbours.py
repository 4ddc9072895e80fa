"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

The cell grid is partitioned into square *tiles* of cells that are close in both vector halves. Each
query is routed to the tiles it probes, with a bitmask of the probed cells. Entries in those cells
are reranked by exact inner product, and only the top matches are returned. Skewed tiles are split
into multiple shards. Only the codebooks are held outside DataFrames.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginbook.llm.arrays import binary_array, to_bytes_and_offsets, runs
from marginbook.llm.batches import map_batches
from marginbook.llm.documents import hash_fraction
from marginbook.llm.multi_index import Quantiser
from marginbook.llm.reranking import MATCH_SCHEMA, Shard, to_matrix
from marginbook.operators.joins import LookupTable
from marginbook.operators.ranking import top_n_per_group
from marginbook.sources.releases import Release
from marginbook.sources.scratch import materialize

_MAX_MEAN_CELL_SIZE = 64
_SAMPLES_PER_CENTROID = 16
_QUERIES_PER_TASK = 2**13
_QUERY_BATCH_SIZE = 2**12
_PROBE_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class Index:
    """The valid vectors with their ``cell``, their count, and the quantiser that assigned them."""

    entries: DataFrame
    n_entries: int
    quantiser: Quantiser


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for valid rows, without widening floats to doubles.

    Drops rows with a null id and vectors that are null, zero, or contain a null, NaN or infinity.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    typed_vectors = vectors.select(F.col("vec_id").cast("long"), embedding)
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return typed_vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Build an index and :func:`search` it in one call, allowing mixed vector dimensions.

    Inner products require equal dimensions, so each dimension is indexed separately. A query with
    no other vector of the same dimension returns no rows.
    """

    def search_dimension(dimension: int) -> DataFrame:
        has_dimension = F.size("embedding") == dimension
        index = _index_vectors(
            filter_valid_vectors(vectors).where(has_dimension),
            dimension,
            counts[dimension],
        )
        return search(index, queries.where(has_dimension), k)

    counts = _count_by_dimension(filter_valid_vectors(vectors)) or {1: 0}
    return reduce(DataFrame.union, map(search_dimension, counts))


def build_index(vectors: DataFrame, sample_size: int = 2**14) -> Index:
    """Index all rows that pass :func:`filter_valid_vectors`, including duplicates.

    Codebook size scales with the input so that the mean cell size never exceeds 64 entries. The
    codebooks are fitted on a sample of ``sample_size`` rows or 16 per centroid, whichever is
    larger. Raises ``ValueError`` if the vectors have mixed dimensions.
    """
    counts = _count_by_dimension(filter_valid_vectors(vectors)) or {1: 0}
    if len(counts) > 1:
        raise ValueError(
            f"one index cannot hold vectors of the lengths {sorted(counts)}"
        )
    return _index_vectors(filter_valid_vectors(vectors), *counts.popitem(), sample_size)


def save_index(index: Index, path: str) -> None:
    """Publish an index for later sessions, atomically replacing any existing one at ``path``."""
    draft = Release.latest(index.entries.sparkSession, path).with_table(
        "entries", index.entries
    )
    draft.with_notes(
        n_entries=index.n_entries,
        codebooks=[codebook.tolist() for codebook in index.quantiser.codebooks],
        scale=index.quantiser.scale,
    ).publish()


def load_index(spark: SparkSession, path: str) -> Index:
    """Load the latest index published to ``path`` by :func:`save_index`."""
    release = Release.latest(spark, path)
    entries = release.read("entries")
    metadata = release.notes
    quantiser = Quantiser(list(map(np.array, metadata["codebooks"])), metadata["scale"])
    return Index(entries, metadata["n_entries"], quantiser)


def estimate_cells_for_recall(
    index: Index,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_size: int = 256,
) -> int:
    """Estimate how many cells a query must probe to reach the target recall@k.

    Ground truth comes from a brute-force scan of the index for at most ``sample_size`` queries.
    """
    return _measure_probe_depth(
        index, *_deduplicate_queries(index, queries), k, recall, sample_size
    )


def search(
    index: Index,
    queries: DataFrame,
    k: int,
    n_cells: int | None = None,
    shard_size: int = 2**16,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact inner product, with ties broken by the smaller id. Entries with the
    query's own id are excluded. Each query probes ``n_cells`` cells (by default, the result of
    :func:`estimate_cells_for_recall`), and more if they contain too few entries. Each task holds
    about ``shard_size`` entries in memory at a time.

    Queries rejected by :func:`filter_valid_vectors` return no rows. Queries are deduplicated by id,
    keeping the greatest vector. Raises ``ValueError`` if query and index dimensions differ.
    """
    pending, n_pending = _deduplicate_queries(index, queries)
    n_cells = n_cells or _measure_probe_depth(index, pending, n_pending, k)
    tiles_per_axis = math.ceil(math.sqrt(max(index.n_entries, 1) / shard_size))
    tiling = _Tiling(
        index.quantiser, math.ceil(index.quantiser.n_centroids / tiles_per_axis)
    )
    entries, skewed_tiles = _split_skewed_tiles(
        tiling.place(index.entries), k, shard_size
    )

    results = []
    while True:
        matches = materialize(
            _best(
                _probe_shards(
                    entries, skewed_tiles, tiling, pending, n_pending, n_cells, k
                ),
                k,
            )
        )
        completed_ids = matches.where(F.col("rank") == k).select("query_id")
        pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "anti")
        if n_cells >= index.quantiser.n_cells or not (n_pending := pending.count()):
            break
        results.append(matches.join(completed_ids, "query_id", "semi"))
        n_cells *= 4
    all_matches = reduce(DataFrame.unionByName, results, matches)
    return all_matches.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _Tiling:
    """Tiles of ``side`` by ``side`` cells. A cell's ``slot`` is its index within its ``tile``."""

    quantiser: Quantiser
    side: int

    @property
    def n_tiles(self) -> int:
        return math.ceil(self.quantiser.n_centroids / self.side) ** 2

    def place(self, entries: DataFrame) -> DataFrame:
        width = self.quantiser.n_centroids
        row = F.expr(f"cell div {width} % {self.side}")
        column = F.col("cell") % width % self.side
        tile_origin = F.col("cell") - row * width - column
        return entries.withColumns(
            {"tile": tile_origin, "slot": row * self.side + column}
        )

    def locate(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = self.quantiser.n_centroids
        row = cells // width % self.side
        column = cells % width % self.side
        return cells - row * width - column, row * self.side + column


def _index_vectors(
    vectors: DataFrame, dimensions: int, n_vectors: int, sample_size: int = 2**14
) -> Index:
    n_centroids = (
        int(max(math.cbrt(n_vectors), math.sqrt(n_vectors / _MAX_MEAN_CELL_SIZE))) + 1
    )
    sample = _sample_rows(
        vectors, n_vectors, max(sample_size, _SAMPLES_PER_CENTROID * n_centroids)
    )
    points = to_matrix(sample["embedding"]) if len(sample) else np.ones((1, dimensions))
    quantiser = Quantiser.fit(points, n_centroids)

    def add_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "cell", pa.array(quantiser.cells(to_matrix(batch["embedding"])))
        )

    entries = map_batches(vectors, add_cells, f"{vectors.schema.toDDL()}, cell long")
    return Index(materialize(entries), n_vectors, quantiser)


def _measure_probe_depth(
    index: Index,
    queries: DataFrame,
    n_queries: int,
    k: int,
    recall: float = 0.96,
    sample_size: int = 256,
) -> int:
    quantiser = index.quantiser
    sample = _sample_rows(queries, n_queries, sample_size)
    if not len(sample):
        return quantiser.n_cells
    ids = sample["vec_id"].to_numpy()
    vectors = to_matrix(sample["embedding"])

    def brute_force_search(entries: pa.RecordBatch) -> pa.RecordBatch:
        return Shard(pa.table(entries)).rerank(
            ids, vectors, np.ones((len(ids), 1), bool), k
        )

    single_slot_entries = index.entries.withColumn("slot", F.lit(0))
    ground_truth = _best(
        map_batches(single_slot_entries, brute_force_search, MATCH_SCHEMA), k
    ).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    cells = ground_truth["cell"].to_numpy()
    if not len(cells):
        return quantiser.n_cells
    depths = [
        quantiser.depths(vector, cells[query_ids == query_id])
        for query_id, vector in zip(ids, vectors)
    ]
    return int(np.quantile(np.concatenate(depths), recall, method="higher"))


def _split_skewed_tiles(
    entries: DataFrame, k: int, shard_size: int
) -> tuple[DataFrame, LookupTable]:
    """Return the entries salted with ``part``, and a lookup of each skewed tile's ``parts`` count.

    Among identical vectors, only the smallest ``k + 1`` ids can appear in any result. The rest are
    dropped from skewed tiles to avoid scoring every duplicate against every duplicate's query.
    """
    n_parts = F.floor(F.count("*") / shard_size).alias("parts")
    skewed_tiles = LookupTable(entries.groupBy("tile").agg(n_parts).where("parts > 1"))
    if skewed_tiles.is_empty:
        return entries.withColumn("part", F.lit(0)), skewed_tiles
    joined = skewed_tiles.join_to(entries, ["tile"], "left")
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    capped = (
        joined.where("parts > 1")
        .withColumn("place", duplicate_rank)
        .where(F.col("place") <= k + 1)
    )
    candidates = joined.where("parts IS NULL").unionByName(capped.drop("place"))
    salt = F.pmod(F.xxhash64("vec_id", "embedding"), F.coalesce("parts", F.lit(1)))
    return candidates.withColumn("part", salt).drop("parts"), skewed_tiles


def _probe_shards(
    entries: DataFrame,
    skewed_tiles: LookupTable,
    tiling: _Tiling,
    queries: DataFrame,
    n_queries: int,
    n_cells: int,
    k: int,
) -> DataFrame:
    """Route each query to the shards of its probed cells and return its top matches per shard.

    With few shards and many queries, shards are replicated and the queries are distributed across
    the replicas, which are identified by ``lane``.
    """
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_replicas = max(
        min(n_queries // _QUERIES_PER_TASK, n_partitions // tiling.n_tiles), 1
    )
    schema = f"{queries.schema.toDDL()}, tile long, visits binary"
    partitioned_queries = queries.repartition(
        min(n_queries * n_cells // _PROBE_BATCH_SIZE + 1, n_partitions), "vec_id"
    )
    probes = partitioned_queries.mapInArrow(
        partial(_route_queries, tiling, n_cells), schema
    )
    max_salt = F.coalesce(F.col("parts") - 1, F.lit(0))
    probes = (
        skewed_tiles.join_to(probes, ["tile"], "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0), max_salt)))
        .withColumn("lane", F.pmod(F.xxhash64("vec_id"), n_replicas))
        .drop("parts")
    )
    replicated_entries = entries.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    return (
        replicated_entries.unionByName(probes, allowMissingColumns=True)
        .repartition(n_partitions, "tile", "part", "lane")
        .sortWithinPartitions("tile", "part", "lane", F.col("cell").isNull())
        .mapInArrow(partial(_search_shards, k), MATCH_SCHEMA)
    )


def _route_queries(
    tiling: _Tiling, n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed tile, with a ``visits`` bitmask of the probed slots."""
    quantiser = tiling.quantiser
    n_bytes = math.ceil(tiling.side**2 / 8)
    for batch in _slice_batches(batches, _PROBE_BATCH_SIZE // n_cells + 1):
        cells = np.stack(
            [
                quantiser.traverse(query, n_cells)
                for query in to_matrix(batch["embedding"])
            ]
        )
        tiles, slots = tiling.locate(cells)
        query_indices = np.arange(len(batch))[:, None]
        probe_keys, probe_indices = np.unique(
            (tiles * len(batch) + query_indices).ravel(), return_inverse=True
        )
        bits = np.zeros(len(probe_keys) * n_bytes, np.uint8)
        np.add.at(
            bits,
            probe_indices * n_bytes + slots.ravel() // 8,
            np.uint8(1 << slots.ravel() % 8),
        )
        probes = batch.take(probe_keys % len(batch)).append_column(
            "tile", pa.array(probe_keys // len(batch))
        )
        slot_masks = binary_array(bits, np.arange(len(probe_keys) + 1) * n_bytes)
        yield probes.append_column("visits", slot_masks)


def _search_shards(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer one shard at a time and stream its queries against it. Entries must come first."""
    current_key, entries, shard = None, [], None
    for batch in _slice_batches(batches, _QUERY_BATCH_SIZE):
        shard_keys = np.stack(
            [batch[name].to_numpy() for name in ("tile", "part", "lane")]
        )
        is_query = batch["cell"].is_null().to_numpy(zero_copy_only=False)
        for start, length in zip(*runs(*shard_keys, is_query)):
            chunk = batch.slice(start, length)
            shard_key = shard_keys[:, start].tolist()
            if shard_key != current_key:
                current_key, entries, shard = shard_key, [], None
            if not is_query[start]:
                entries.append(chunk)
            elif entries:
                shard = shard or Shard(pa.Table.from_batches(entries))
                bits = to_bytes_and_offsets(chunk["visits"])[0].reshape(length, -1)
                slot_masks = np.unpackbits(bits, axis=1, bitorder="little").view(bool)
                yield shard.rerank(
                    chunk["vec_id"].to_numpy(),
                    to_matrix(chunk["embedding"]),
                    slot_masks,
                    k,
                )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)


def _count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    return dict(sorted(vectors.groupBy(F.size("embedding")).count().collect()))


def _deduplicate_queries(index: Index, queries: DataFrame) -> tuple[DataFrame, int]:
    max_embedding = F.max("embedding").alias("embedding")
    unique_queries = materialize(
        filter_valid_vectors(queries).groupBy("vec_id").agg(max_embedding)
    )
    counts = _count_by_dimension(unique_queries)
    dimensions = index.quantiser.dimensions
    if not index.n_entries:
        return unique_queries.limit(0), 0
    if mismatched_dimensions := sorted(set(counts) - {dimensions}):
        raise ValueError(
            f"the index has vectors of length {dimensions}, but queries of {mismatched_dimensions}"
        )
    return unique_queries, counts.get(dimensions, 0)


def _sample_rows(vectors: DataFrame, n_vectors: int, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` rows by hash. Filtering first stops each task sending that many."""
    sample_hash = hash_fraction("vec_id", "embedding")
    return (
        vectors.where(sample_hash <= 2 * sample_size / max(n_vectors, 1))
        .orderBy(sample_hash)
        .limit(sample_size)
        .toArrow()
    )
