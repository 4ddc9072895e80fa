"""Enhanced suffix arrays over integer sequences (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes with a common prefix are contiguous in the suffix array. Each such *LCP interval* maps to
an internal suffix tree node, so tree algorithms can run on flat arrays without building the tree.

Every sequence must begin and end with a unique sentinel symbol, which terminates all matches.
"""

from typing import NamedTuple

import numpy as np

from marginbook.llm.arrays import runs

_COMPARED_AT_ONCE = 2**18


class Intervals(NamedTuple):
    """Half-open ``[start, end)`` intervals of a suffix array."""

    start: np.ndarray
    end: np.ndarray

    def take(self, indices: np.ndarray) -> "Intervals":
        """Return the intervals at the given indices."""
        return Intervals(self.start[indices], self.end[indices])

    def hold(self, ranks: np.ndarray) -> np.ndarray:
        """Return whether each interval contains the corresponding rank."""
        return (self.start <= ranks) & (ranks < self.end)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    suffix_array = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    unresolved = suffix_array.copy()
    keys = symbols
    prefix_length = 1
    while len(unresolved):
        sort_order = np.argsort(keys)
        suffix_array[unresolved] = tied_suffixes = suffix_array[unresolved][sort_order]
        starts, sizes = runs(keys[sort_order])
        ranks[tied_suffixes] = np.repeat(unresolved[starts], sizes)
        unresolved = unresolved[np.repeat(sizes > 1, sizes)]
        keys = (
            ranks[suffix_array[unresolved]] * len(symbols)
            + ranks[suffix_array[unresolved] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array, ranks


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, plus a trailing zero.

    If both suffixes are preceded by the same symbol, their match ends at the same position as that
    of the suffixes starting one symbol earlier. Only the remaining (irreducible) pairs are
    compared, and their match lengths sum to O(n log n).
    """
    predecessors = suffix_array[ranks - 1]
    irreducible = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    match_ends = np.zeros(len(symbols), np.int64)
    match_ends[irreducible] = irreducible + match_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return np.append(np.maximum.accumulate(match_ends)[suffix_array] - suffix_array, 0)


def find_child_intervals(
    lcp: np.ndarray,
) -> tuple[np.ndarray, Intervals, np.ndarray, Intervals]:
    """Find all non-root LCP intervals and their child intervals.

    Returns the depths, the intervals, the parent index of each child, and the child intervals.
    An interval is split into children wherever the LCP value equals its depth.
    """
    splits = np.flatnonzero(lcp)
    starts = _last_below(lcp, splits, lcp[splits])
    ends = len(lcp) - 1 - _last_below(lcp[::-1], len(lcp) - 1 - splits, lcp[splits])
    sort_order = np.argsort(starts * len(lcp) + ends, kind="stable")
    splits = splits[sort_order]
    starts = starts[sort_order]
    ends = ends[sort_order]

    run_starts, n_splits = runs(starts, ends)
    parents = Intervals(starts[run_starts], ends[run_starts])
    children = Intervals(
        np.insert(splits, run_starts, parents.start),
        np.insert(splits, run_starts + n_splits, parents.end),
    )
    return (
        lcp[splits[run_starts]],
        parents,
        np.repeat(np.arange(len(run_starts)), n_splits + 1),
        children,
    )


def match_lengths(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray, step: int = 1
) -> np.ndarray:
    """Return the match length at each pair of positions, scanning backwards if ``step`` is -1.

    The comparison window doubles on each pass for pairs that still match.
    """
    lengths = np.zeros(len(first), np.int64)
    active, window_size = np.arange(len(first)), 1
    while len(active):
        offsets = (lengths[active, None] + np.arange(window_size)) * step
        left, right = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (first, second)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), window_size
        )
        active = active[~has_mismatch]
        window_size = min(2 * window_size, _COMPARED_AT_ONCE // max(len(active), 1) + 1)
    return lengths


def _last_below(
    values: np.ndarray, ends: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Find the last index before each end whose value is below the threshold. One must exist.

    If it is not the adjacent index, recurse on pairwise minima, which halves the search distance.
    """
    indices = ends - 1
    unresolved = np.flatnonzero(values[indices] >= thresholds)
    if len(unresolved):
        minima = np.minimum(values[:-1:2], values[1::2])
        right_indices = (
            2 * _last_below(minima, ends[unresolved] // 2, thresholds[unresolved]) + 1
        )
        indices[unresolved] = right_indices - (
            values[right_indices] >= thresholds[unresolved]
        )
    return indices
