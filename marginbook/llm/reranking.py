"""Rerank the entries that queries probe in one index shard by exact inner product.

The entries of a cell are scored against all queries that probe it in one single-precision matrix
product. Only entries that could be in a query's top k, allowing for rounding error, are rescored
exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginbook.llm.arrays import runs, spans

MATCH_SCHEMA = "query_id long, vec_id long, cell long, score double"

_ENTRIES_PER_LIST = 128
_SCORING_BATCH_SIZE = 2**16


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )


class Shard:
    """An in-memory index shard. Entries sharing a ``slot`` are probed together, in short lists."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by("slot")
        self._ids = entries["vec_id"].to_numpy()
        self._cells = entries["cell"].to_numpy()
        self._vectors = to_matrix(entries["embedding"])
        self._compact = (self._vectors / np.abs(self._vectors).max()).astype(np.float32)

        slots = entries["slot"].to_numpy()
        _, sizes = runs(slots)
        starts = np.flatnonzero(
            spans(np.zeros_like(sizes), sizes) % _ENTRIES_PER_LIST == 0
        )
        self._list_slots = slots[starts]
        self._list_starts = np.append(starts, len(slots))
        self._most_repeats = np.unique_counts(self._ids).counts.max()
        max_norm = np.linalg.norm(self._compact, axis=1).max()
        self._rounding = (
            2 * (self._compact.shape[1] + 2) * np.finfo(np.float32).eps * max_norm
        )

    def rerank(
        self, query_ids: np.ndarray, queries: np.ndarray, probe_mask: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` entries in its probed slots, excluding self-matches.

        Every list contains an entry with that list's maximum score, so the k-th highest maximum is
        an initial lower bound on the top-k scores. Only the few lists that reach this bound are
        scanned to find the actual k-th highest score.
        """
        queries_f32 = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        margins = self._rounding * np.linalg.norm(queries_f32, axis=1)
        probed = probe_mask.T[self._list_slots]
        max_scores = np.full(probed.shape, -np.inf, np.float32)
        for list_idx, _, query_idx, approx_scores in self._products(
            probed, queries_f32
        ):
            max_scores[list_idx, query_idx] = approx_scores.max(axis=0)
        if len(max_scores) >= (n_needed := k + self._most_repeats):
            probed &= (
                max_scores
                >= np.partition(max_scores.T.copy(), -n_needed)[:, -n_needed] - margins
            )

        top_scores = np.full((len(query_ids), k), -np.inf, np.float32)
        for _, rows, query_idx, approx_scores in self._products(probed, queries_f32):
            approx_scores[self._ids[rows, None] == query_ids[query_idx]] = -np.inf
            top_scores[query_idx] = np.partition(
                np.hstack((top_scores[query_idx], approx_scores.T)), -k
            )[:, -k:]
        thresholds = top_scores.min(axis=1) - margins

        candidates = [np.empty((2, 0), np.int64)]
        n_pending = 0
        for _, rows, query_idx, approx_scores in self._products(
            probed & (max_scores >= thresholds), queries_f32
        ):
            hit_rows, hit_cols = np.nonzero(approx_scores >= thresholds[query_idx])
            candidates.append(np.stack((query_idx[hit_cols], rows[hit_rows])))
            n_pending += len(hit_rows)
            if n_pending > _SCORING_BATCH_SIZE:
                candidates = [self._best(query_ids, queries, candidates, k)[0]]
                n_pending = 0
        (query_idx, rows), scores = self._best(query_ids, queries, candidates, k)
        hit_cols = [query_ids[query_idx], self._ids[rows], self._cells[rows], scores]
        return pa.record_batch(hit_cols, ["query_id", "vec_id", "cell", "score"])

    def _products(
        self, probed: np.ndarray, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each probed list's index, entry rows, query indices and entry-by-query scores."""
        for list_idx in np.flatnonzero(probed.any(axis=1)):
            query_idx, (start, end) = (
                np.flatnonzero(probed[list_idx]),
                self._list_starts[list_idx:][:2],
            )
            approx_scores = self._compact[start:end] @ queries.take(query_idx, axis=0).T
            yield list_idx, np.arange(start, end), query_idx, approx_scores

    def _best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        candidates: list[np.ndarray],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` (query, entry) pairs for each query, and their exact scores."""
        pairs = np.concatenate(candidates, axis=1)
        query_idx, rows = pairs = pairs[:, query_ids[pairs[0]] != self._ids[pairs[1]]]
        batches = np.array_split(pairs, len(rows) // 1024 + 1, axis=1)
        # BLAS rounding depends on row position. Sum left to right so equal vectors score the same.
        cumsums = (
            np.cumsum(queries[query] * self._vectors[row], axis=1)
            for query, row in batches
        )
        scores = np.concatenate([cumsum[:, -1].copy() for cumsum in cumsums])
        order = np.lexsort((self._ids[rows], -scores, query_idx))
        starts, sizes = runs(query_idx[order])
        top_k = order[spans(starts, np.minimum(sizes, k))]
        return pairs[:, top_k], scores[top_k]
