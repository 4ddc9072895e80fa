"""Helpers for processing rows with NumPy in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_MAX_SLICE_BYTES = 4 * 2**20


def iter_bounded_slices[Rows: (pa.Array, pa.RecordBatch)](rows: Rows) -> Iterator[Rows]:
    """Yield all rows in order as zero-copy slices, each at most 4 MiB or a single row.

    Intermediate arrays use many times more memory than the input text, so Spark's default Arrow
    batches are too large to process at once.
    """
    if len(rows) <= 1 or rows.nbytes <= _MAX_SLICE_BYTES:
        yield rows
    else:
        yield from iter_bounded_slices(rows[: len(rows) // 2])
        yield from iter_bounded_slices(rows[len(rows) // 2 :])


def map_batches(
    df: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``transform`` to each slice from :func:`iter_bounded_slices`. No slice is empty."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            transform(batch_slice)
            for batch in batches
            if batch.num_rows
            for batch_slice in iter_bounded_slices(batch)
        )

    return df.mapInArrow(transform_partition, schema)
