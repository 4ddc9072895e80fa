"""Substring deduplication: remove passages that occur in an earlier document, using suffix arrays.

:mod:`marginbook.llm.excerpts` routes equal substrings to the same partition key (``home``). Each
task builds a suffix array over a few keys, in which equal substrings are adjacent and share a long
common prefix. A key that is too large for one array is split into slices. Each slice then emits its
first occurrences as claims, and a claim becomes a repeat if another slice has the same substring in
an earlier document.
"""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.names import unique_column_name
from marginbook.llm.arrays import (
    binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    runs,
    spans,
)
from marginbook.llm.documents import join_on_row_key, let, text_bytes
from marginbook.llm.excerpts import route_excerpts
from marginbook.llm.suffix_array import build_lcp_array, build_suffix_array
from marginbook.operators.joins import LookupTable
from marginbook.session import unless_set
from marginbook.sources.scratch import materialize

_EXCERPTS_PER_SLICE = 2**10
_MATCH_SPAN_SCHEMA = (
    "array long, row_key binary, doc_id long, start long, end long, data binary"
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    chunk_bytes: int = 2**15,
    block_bytes: int = 2**22,
    array_bytes: int = 2**19,
) -> DataFrame:
    """Return the ``spans`` of each ``row_key`` that occur in a document with a smaller ``doc_id``.

    A byte belongs to a span if it lies in a substring of ``min_bytes`` bytes shared with such a
    document. Spans are maximal, sorted, half-open ``[start, end)`` byte ranges of the UTF-8 text.
    Rows with the same id are not matched against each other, and rows with a null id are ignored.

    The other size parameters bound task memory and never change the result: texts are split into
    chunks, chunks are scanned in blocks, and excerpts are sorted in suffix arrays.
    """
    if min_bytes < 8:
        raise ValueError("a repeat must have at least 8 bytes")
    is_eligible = F.col("doc_id").isNotNull() & (F.length(text_bytes()) >= min_bytes)
    routed = route_excerpts(
        docs.where(is_eligible), min_bytes, chunk_bytes, block_bytes
    )
    matches = _materialize_with_shuffle_cleanup(
        _assign_suffix_arrays(_materialize_with_shuffle_cleanup(routed), array_bytes)
        .groupBy("array")
        .applyInArrow(
            lambda excerpts: _find_local_repeats(excerpts, min_bytes),
            _MATCH_SPAN_SCHEMA,
        )
    )
    cross_slice = _find_cross_slice_repeats(
        matches.where("data IS NOT NULL"), min_bytes, array_bytes
    )
    return _merge_spans(matches.where("data IS NULL").union(cross_slice))


def cut_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Add the ``spans`` from :func:`find_repeats`, and the bytes outside them as ``kept``.

    A span may end mid-character, so ``kept`` may not be valid UTF-8. A null text has no bytes.
    """
    with_spans = join_on_row_key(docs, repeats).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return with_spans.withColumn(
        "kept",
        let(text_bytes(), lambda data: _bytes_outside_spans(data, F.col("spans"))),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove repeated passages from the documents, dropping documents that become empty.

    A character is removed if any of its bytes is. Rows without repeats are unchanged, including
    those with null or empty text.
    """
    spans_name = unique_column_name("spans", docs)
    with_spans = join_on_row_key(
        docs, find_repeats(docs, min_bytes).withColumnRenamed("spans", spans_name)
    )
    spans_col = F.col(spans_name)
    remaining = let(
        text_bytes(),
        lambda data: _bytes_outside_spans(
            data, _align_to_char_boundaries(data, spans_col)
        ),
    )
    text = F.when(spans_col.isNull(), F.col("text")).otherwise(remaining.cast("string"))
    return (
        with_spans.withColumn("text", text)
        .where(spans_col.isNull() | (F.col("text") != ""))
        .drop(spans_name)
    )


def _materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files afterwards to free disk space."""
    with unless_set(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


def _assign_suffix_arrays(excerpts: DataFrame, array_bytes: int) -> DataFrame:
    """Assign each excerpt to a suffix ``array``, flagging oversized keys with ``is_sliced``."""
    total_bytes = F.sum(F.length("data"))
    n_arrays = math.ceil((excerpts.agg(total_bytes).first()[0] or 1) / array_bytes)
    n_slices = F.ceil(
        F.greatest(total_bytes / array_bytes, F.count("*") / _EXCERPTS_PER_SLICE)
    )
    slice_counts = excerpts.groupBy("home").agg(
        F.when(total_bytes > array_bytes, n_slices).alias("slices")
    )
    salt = F.pmod(F.xxhash64("row_key", "start"), F.col("slices"))
    return (
        LookupTable(slice_counts.dropna())
        .join_to(excerpts, ["home"], "left")
        .withColumn("array", F.pmod(F.xxhash64("home", salt), n_arrays))
        .withColumn("is_sliced", F.col("slices").isNotNull())
        .drop("home", "slices")
    )


def _find_local_repeats(excerpts: pa.Table, window_size: int) -> pa.Table:
    """Return the spans repeated within one array, plus cross-slice candidates with ``data`` set."""
    data, offsets = to_bytes_and_offsets(excerpts["data"])
    suffixes = build_suffix_array(data, window_size)
    string_ids = np.cumsum(build_lcp_array(data, suffixes, window_size) < window_size)

    excerpt_idx = np.repeat(np.arange(len(excerpts), dtype=np.int32), np.diff(offsets))
    is_full_window = suffixes + window_size <= offsets[1:][excerpt_idx[suffixes]]
    suffixes = suffixes[is_full_window]
    string_ids = string_ids[is_full_window]
    doc_ids = excerpts["doc_id"].to_numpy()[excerpt_idx[suffixes]]
    run_starts, counts = runs(string_ids)
    is_repeat = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, run_starts), counts)

    is_candidate = ~is_repeat & excerpts["is_sliced"].to_numpy()[excerpt_idx[suffixes]]
    candidates = _positions_to_spans(
        excerpts, suffixes[is_candidate], window_size, with_data=True
    )
    return pa.concat_tables(
        [_positions_to_spans(excerpts, suffixes[is_repeat], window_size), candidates]
    )


def _positions_to_spans(
    excerpts: pa.Table, positions: np.ndarray, window_size: int, with_data: bool = False
) -> pa.Table:
    """Convert each run of consecutive window positions in the excerpts to a span of its text."""
    data, offsets = to_bytes_and_offsets(excerpts["data"])
    sorted_positions = np.flatnonzero(np.bincount(positions))
    run_starts, counts = runs(sorted_positions - np.arange(len(sorted_positions)))
    buffer_starts = sorted_positions[run_starts]
    lengths = counts + window_size - 1
    excerpt_idx = np.searchsorted(offsets, buffer_starts, "right") - 1
    starts = (
        excerpts["start"].to_numpy()[excerpt_idx] + buffer_starts - offsets[excerpt_idx]
    )
    content = pa.nulls(len(buffer_starts), pa.binary())
    if with_data:
        content = binary_array(
            data[spans(buffer_starts, lengths)], lengths_to_offsets(lengths)
        )
    key_columns = {
        name: excerpts[name].take(excerpt_idx)
        for name in ("array", "row_key", "doc_id")
    }
    return pa.table(
        key_columns | {"start": starts, "end": starts + lengths, "data": content}
    )


def _find_cross_slice_repeats(
    candidates: DataFrame, window_size: int, bucket_bytes: int
) -> DataFrame:
    """Return the spans that are first occurrences within their slice but not across all slices.

    Each array deduplicates its claims before the shuffle, so no substring becomes a hot key.
    """
    n_buckets = math.ceil(
        (candidates.agg(F.sum(F.length("data"))).first()[0] or 1) / bucket_bytes
    )
    by_array = candidates.groupBy("array")
    claims = by_array.applyInArrow(
        lambda candidate_spans: _bucket_distinct_strings(
            candidate_spans, window_size, n_buckets
        ),
        "bucket long, sender long, string_list array<binary>, doc_id_list array<long>",
    )
    duplicates = claims.groupBy("bucket").applyInArrow(
        _find_duplicate_strings, "sender long, string_list array<binary>"
    )

    def locate_duplicates(
        candidate_spans: pa.Table, duplicate_strings: pa.Table
    ) -> pa.Table:
        windows = _extract_windows(candidate_spans, window_size)
        is_duplicate = pc.is_in(
            windows["string"],
            duplicate_strings["string_list"].combine_chunks().flatten(),
        )
        return _positions_to_spans(
            candidate_spans,
            windows["position"].filter(is_duplicate).to_numpy(),
            window_size,
        )

    return by_array.cogroup(duplicates.groupBy("sender")).applyInArrow(
        locate_duplicates, _MATCH_SPAN_SCHEMA
    )


def _extract_windows(candidate_spans: pa.Table, window_size: int) -> pa.Table:
    """Return the ``position``, ``string`` and ``doc_id`` of every sliding window in the spans."""
    data, offsets = to_bytes_and_offsets(candidate_spans["data"])
    counts = np.diff(offsets) - window_size + 1
    positions = spans(offsets[:-1], counts)
    windows = sliding_window_view(data, window_size)[positions]
    strings = binary_array(windows.ravel(), np.arange(len(windows) + 1) * window_size)
    doc_ids = np.repeat(candidate_spans["doc_id"].to_numpy(), counts)
    return pa.table({"position": positions, "string": strings, "doc_id": doc_ids})


def _bucket_distinct_strings(
    candidate_spans: pa.Table, window_size: int, n_buckets: int
) -> pa.Table:
    """Bucket an array's distinct (string, doc_id) pairs by string hash, as two parallel lists."""
    claims = _listed(
        _extract_windows(candidate_spans, window_size), ["string", "doc_id"]
    )
    buckets = [
        zlib.crc32(string) % n_buckets for string in claims["string"].to_pylist()
    ]
    claims = claims.append_column("bucket", pa.array(buckets))
    claims = claims.append_column(
        "sender", pa.repeat(candidate_spans["array"][0], len(claims))
    )
    return _listed(claims, ["bucket", "sender"], "string", "doc_id")


def _find_duplicate_strings(claims: pa.Table) -> pa.Table:
    """Return, per ``sender`` array, the strings that another array has with a smaller ``doc_id``."""
    string_lists = claims["string_list"].combine_chunks()
    strings = string_lists.flatten()
    senders = claims["sender"].take(string_lists.value_parent_indices())
    doc_ids = claims["doc_id_list"].combine_chunks().flatten().to_numpy()
    string_ids = strings.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(strings), doc_ids.max())
    np.minimum.at(min_doc_ids, string_ids, doc_ids)
    duplicates = pa.table({"sender": senders, "string": strings}).filter(
        doc_ids > min_doc_ids[string_ids]
    )
    return _listed(duplicates, ["sender"], "string")


def _listed(table: pa.Table, keys: list[str], *columns: str) -> pa.Table:
    """Group by ``keys`` and collect the values of each given column into ``<name>_list``."""
    return table.group_by(keys, use_threads=False).aggregate(
        [(name, "list") for name in columns]
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent spans and collect them into a sorted array."""
    window = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("is_apart").over(window))
        .groupBy("row_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _bytes_outside_spans(data: Column, spans_col: Column) -> Column:
    """Concatenate the bytes outside the spans.

    Segments are cast to string because ``array_join`` requires it. Spark strings can hold any bytes.
    """
    starts = F.concat(F.array(F.lit(0)), spans_col["end"])
    ends = F.concat(spans_col["start"], F.array(F.length(data)))

    def extract_segment(start: Column, end: Column) -> Column:
        return F.substring(
            data, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    return F.array_join(F.zip_with(starts, ends, extract_segment), "").cast("binary")


def _align_to_char_boundaries(data: Column, spans_col: Column) -> Column:
    """Widen each span so that both ends fall on UTF-8 character boundaries."""

    def find_boundary(position: Column, step: int) -> Column:
        def skip_continuation_byte(offset: Column, _: Column) -> Column:
            is_continuation = F.substring(data, (offset + 1).cast("int"), 1).between(
                b"\x80", b"\xbf"
            )
            return F.when(is_continuation & (offset > 0), offset + step).otherwise(
                offset
            )

        return F.aggregate(
            F.array_repeat(F.lit(0), 3), position, skip_continuation_byte
        )

    def widen(span: Column) -> Column:
        return F.struct(
            find_boundary(span.start, -1).alias("start"),
            find_boundary(span.end, 1).alias("end"),
        )

    return F.transform(spans_col, widen)
