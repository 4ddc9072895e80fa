"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes, those smaller than their successors, are sorted directly. L-type suffixes with
the same first byte sort in the order of their successors, so one bucket scan induces their order.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marginbook.llm.arrays import sliding_uint64_words, runs, spans

_COMPARED_AT_ONCE = 2**13


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the suffixes of ``data`` in lexicographic order.

    Suffixes that share their first ``depth`` bytes are ordered arbitrarily among themselves, which
    keeps the running time linear in the length of repeats.
    """
    if not len(data):
        return np.empty(0, np.int64)
    starts, lengths = runs(data)
    run_is_s_type = np.append(data[starts[:-1]] < data[starts[1:]], False)
    is_s_type = np.repeat(run_is_s_type, lengths)
    s_suffixes = _sort_suffixes_by_prefix(data, np.flatnonzero(is_s_type), depth)
    return _induced_sort(data, s_suffixes, spans(np.ones_like(starts), lengths))


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``depth``."""
    prefixes = sliding_window_view(
        np.append(data, np.zeros(depth + 1, np.uint8)), depth + 1
    )
    lcp = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), _COMPARED_AT_ONCE):
        batch = prefixes[suffixes[start - 1 : start + _COMPARED_AT_ONCE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _COMPARED_AT_ONCE] = mismatches.argmax(axis=1)
    lcp[1:] = np.minimum(lcp[1:], len(data) - np.maximum(suffixes[1:], suffixes[:-1]))
    return lcp


def _sort_suffixes_by_prefix(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes eight bytes at a time, re-sorting only tied groups that differ in those bytes.

    The data is zero-padded, so the final tie-breaker is suffix length, shortest first.
    """
    words = np.append(sliding_uint64_words(data), np.zeros(depth, np.uint64))
    lengths = np.arange(len(data), 0, -1, dtype=np.int32).clip(max=depth + 8)
    order = positions[np.argsort(words[positions])]
    is_tied = np.diff(words[order]) == 0
    for key in (*(words[offset:] for offset in range(8, depth, 8)), lengths):
        key_values = key[order]
        tie_breaks = np.flatnonzero(is_tied & (key_values[1:] != key_values[:-1]))
        if len(tie_breaks):
            group_ids = np.append(0, np.cumsum(~is_tied))
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[tie_breaks]] = True
            targets = np.flatnonzero(needs_sort[group_ids])
            sources = targets[np.lexsort((key_values[targets], group_ids[targets]))]
            order[targets], key_values[targets] = order[sources], key_values[sources]
            is_tied &= key_values[1:] == key_values[:-1]
    return order


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, run_prefix_lengths: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type suffixes by scanning the buckets in ascending order.

    Each suffix enqueues its predecessor if that starts with a greater byte. A queued suffix ends a
    run of equal bytes. The rest of the run belongs in the same bucket, ordered by distance from the
    end of the run, so the whole run is placed at once rather than one suffix per scan.
    """
    s_suffixes_by_byte = np.split(
        s_suffixes, np.searchsorted(data[s_suffixes], np.arange(1, 256))
    )
    queues: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(256)]
    queues[data[-1]].append(np.array([len(data) - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(data)).tolist():
        run_ends = np.concatenate(queues[byte])
        lengths = run_prefix_lengths[run_ends]
        distances = spans(np.zeros_like(run_ends), lengths)
        l_suffixes = np.repeat(run_ends, lengths) - distances
        bucket = np.append(
            l_suffixes[np.argsort(distances, kind="stable")], s_suffixes_by_byte[byte]
        )
        buckets.append(bucket)

        predecessors = bucket[(bucket > 0) & (data[bucket - 1] > byte)] - 1
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        for start, length in zip(*runs(data[predecessors])):
            queues[data[predecessors[start]]].append(
                predecessors[start : start + length]
            )
    return np.concatenate(buckets)
