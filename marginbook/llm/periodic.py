"""Detect and collapse tandem repeats in text: word sequences that repeat consecutively.

A *run* is a span in which words ``period`` apart are identical. It has no smaller period, covers at
least two periods, and cannot be extended in either direction.

Every run ends in a *branching square*: two copies of its period that are followed by different
words. The suffixes starting at the two copies lie in different children of the LCP interval whose
depth is the period. It is therefore enough to check one period ahead and behind for the suffixes of
all but the largest child (Stoye and Gusfield, 2002). Left-rotating a square then recovers its run.

Documents are independent, so no shuffle is needed. A text of n words takes O(n log n) checks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.names import unique_column_name
from marginbook.llm.arrays import (
    list_array,
    lengths_to_offsets,
    slice_by_size,
    runs,
    spans,
)
from marginbook.llm.documents import valid_text
from marginbook.llm.lcp_intervals import (
    build_lcp_array,
    find_child_intervals,
    match_lengths,
    build_suffix_array,
)
from marginbook.sources.layout import repartition_if_small

_RUN_FIELDS = ("start", "length", "period")
_FINDINGS = "runs array<struct<start long, length long, period long>>, collapsed string"
#: Short texts share a suffix array up to this size, which still fits in the CPU cache.
_BYTES_PER_ARRAY = 2**18
_TESTED_AT_ONCE = 2**18


def find_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add each full text's ``runs`` of at least ``min_words`` words and its ``collapsed`` form.

    Words are split on ASCII whitespace and compared exactly. Each run has a zero-based ``start``
    word index, a ``length`` and a ``period``. Runs may overlap or nest, and are sorted by start,
    then period. The collapsed text drops every word that falls after the first period of a run and
    joins the remaining words with single spaces.

    Null, empty or blank text has no runs and collapses to an empty string. Rows are processed
    independently, including duplicates. A task needs up to 200 bytes per word of its longest text.
    """

    @F.arrow_udf(_FINDINGS)
    def detect_runs(texts: pa.Array) -> pa.Array:
        batches = slice_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_ARRAY)
        return pa.concat_arrays(
            [_find_runs_in_batch(texts[batch], min_words) for batch in batches]
        )

    temp_column = unique_column_name("findings", docs)
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    with_runs = repartition_if_small(docs).withColumn(
        temp_column, detect_runs.asNondeterministic()(valid_text())
    )
    fields = {field: F.col(temp_column)[field] for field in ("runs", "collapsed")}
    return with_runs.withColumns(fields).drop(temp_column)


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Replace each text that contains a run with its collapsed form, keeping all rows and columns.

    All other texts are unchanged, including null and empty ones.
    """
    with_runs = find_runs(docs.select(F.struct("*").alias("row"), "text"), min_words)
    text = F.when(F.size("runs") > 0, F.col("collapsed")).otherwise(F.col("text"))
    return with_runs.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def get_longest_run(runs_column: Column | str) -> Column:
    """Return a text's longest run (the first if tied), or null if it has no runs."""

    def sort_key(run: Column, index: Column) -> Column:
        return F.struct(run["length"], -index, run.alias("run"))

    return F.array_max(F.transform(runs_column, sort_key))["run"]


def find_maximal_runs(symbols: np.ndarray) -> np.ndarray:
    """Return the starts, lengths and periods of all runs in a sequence bounded by unique sentinels.

    Among squares with the same end position, the shortest is rotated first. Squares covered by its
    run only repeat the same period, so they are merged into that run without being rotated.
    """
    ends, periods = np.concatenate(list(_find_branching_squares(symbols)), axis=1)
    sort_order = np.lexsort((periods, ends))
    ends = ends[sort_order]
    periods = periods[sort_order]
    results = [np.empty((3, 0), np.int64)]
    while len(ends):
        shortest, n_squares = runs(ends)
        end, period = ends[shortest], periods[shortest]
        rotations = match_lengths(
            symbols, end - 2 * period - 1, end - period - 1, step=-1
        )
        length = 2 * period + rotations
        results.append(np.stack((end - length, length, period)))
        is_uncovered = 2 * periods > np.repeat(length, n_squares)
        ends = ends[is_uncovered]
        periods = periods[is_uncovered]
    starts, _, periods = all_runs = np.concatenate(results, axis=1)
    return all_runs[:, np.lexsort((periods, starts))]


def _find_branching_squares(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the end positions and periods of all branching squares, without duplicates."""
    suffix_array, ranks = build_suffix_array(symbols)
    depths, parents, parent_indices, children = find_child_intervals(
        build_lcp_array(symbols, suffix_array, ranks)
    )
    sizes = children.end - children.start
    size_keys = sizes * len(sizes) + np.arange(len(sizes))
    largest_child = np.maximum.reduceat(size_keys, runs(parent_indices)[0]) % max(
        len(sizes), 1
    )
    sizes[largest_child] = 0

    for batch in slice_by_size(sizes, _TESTED_AT_ONCE):
        child = np.repeat(np.arange(batch.start, batch.stop), sizes[batch])
        position = suffix_array[spans(children.start[batch], sizes[batch])]
        parent = parent_indices[child]
        depth = depths[parent]
        rank_ahead = ranks[position + depth]
        rank_behind = ranks.take(position - depth, mode="clip")
        is_first_half = parents.take(parent).hold(rank_ahead) & ~children.take(
            child
        ).hold(rank_ahead)
        is_second_half = children.take(largest_child[parent]).hold(rank_behind)
        yield np.stack(
            (position[is_first_half] + 2 * depth[is_first_half], depth[is_first_half])
        )
        yield np.stack(
            (position[is_second_half] + depth[is_second_half], depth[is_second_half])
        )


def _find_runs_in_batch(texts: pa.Array, min_words: int) -> pa.StructArray:
    """Find runs in the concatenated texts, giving each its own symbol range and leading separator."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_word)
    word_text_indices = (
        word_lists.value_parent_indices().filter(is_word).to_numpy().astype(np.int64)
    )
    text_indices = np.arange(len(texts) + 1)
    word_offsets = np.searchsorted(word_text_indices, text_indices)
    codes = (word_text_indices << 32) + words.dictionary_encode().indices.to_numpy() + 1
    symbols = np.insert(codes, word_offsets, text_indices << 32)

    all_runs = find_maximal_runs(symbols)
    positions, lengths, periods = all_runs[:, all_runs[1] >= min_words]
    run_text_indices = symbols[positions] >> 32
    starts = positions - run_text_indices - 1
    fields = [starts - word_offsets[run_text_indices], lengths, periods]
    run_structs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)

    repeat_start_counts = np.bincount(starts + periods, minlength=len(words) + 1)
    repeat_end_counts = np.bincount(starts + lengths, minlength=len(words) + 1)
    keep_mask = np.cumsum(repeat_start_counts - repeat_end_counts)[:-1] == 0
    retained_words = list_array(
        words.filter(keep_mask), lengths_to_offsets(keep_mask)[word_offsets]
    )
    collapsed = pc.binary_join(retained_words, pa.scalar(" ", words.type))
    columns = [
        list_array(run_structs, np.searchsorted(run_text_indices, text_indices)),
        collapsed,
    ]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])
