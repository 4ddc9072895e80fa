"""Partitioning helpers that maintain parallelism for both small and very large inputs."""

import math
import sys
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.literals import array_literal

BROADCAST_SETTING = "spark.marginbook.maxBroadcastBytes"
TASK = "_task"

_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_ROWS_PER_FILE = 1_000_000
_SIZED_SOURCES = ("LogicalRelation", "LocalRelation", "Range")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum table size, in bytes, to broadcast or process in a single task."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is within :func:`get_broadcast_limit`."""
    return estimate_input_bytes(df) <= get_broadcast_limit(df.sparkSession)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the DataFrame's sources before filtering, without running a job.

    Sources without size statistics, such as database tables, are treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    return sum(
        (
            source.stats().sizeInBytes()
            if source.nodeName() in _SIZED_SOURCES
            else sys.maxsize
        )
        for source in sources
    )


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Partitioning by ``partition_cols`` avoids later shuffles on those columns. Large inputs already
    have a split for every core and are returned unchanged.
    """
    return (
        df.repartition(_get_default_parallelism(df), *partition_cols)
        if _has_few_splits(df)
        else df
    )


def repartition_by_month(df: DataFrame, row_counts: Mapping[str, int]) -> DataFrame:
    """Repartition so that a write partitioned by month produces few, well-sized files.

    ``row_counts`` maps each month to its row count. Large months get multiple files, and files are
    assigned to tasks round-robin. The result is partitioned by a new :data:`TASK` column.
    """
    file_counts = [math.ceil(n_rows / _ROWS_PER_FILE) for n_rows in row_counts.values()]
    month_index = (
        F.array_position(array_literal(row_counts), F.col("month")) - 1
    ).cast("int")
    file_offset = array_literal(accumulate(file_counts, initial=0), "int")[month_index]
    file_index = (
        file_offset
        + F.spark_partition_id() % array_literal(file_counts, "int")[month_index]
    )
    n_tasks = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        sum(file_counts) or 1,
    )
    return df.withColumn(TASK, file_index % n_tasks).repartitionById(n_tasks, TASK)


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _has_few_splits(df: DataFrame) -> bool:
    return fits_one_task(df) and 0 < len(df.inputFiles()) < _get_default_parallelism(df)
