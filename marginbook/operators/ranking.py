"""Ranks and running totals within groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from marginbook.functions.money import or_zero
from marginbook.functions.names import unique_column_name
from marginbook.operators.joins import LookupTable
from marginbook.sources.scratch import materialize

#: Low bits of ``monotonically_increasing_id`` used for the row index, below the partition ID.
_ROW_BITS = 33


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    into: str = "rank",
    **totals: Column,
) -> DataFrame:
    """Add 1-based row numbers within each group, and the group sum of each of ``totals``.

    Intended for a few very large groups. Rows are shuffled once into balanced range partitions and
    numbered within each. An offset per partition and group converts these to group-wide numbers.
    Tied rows may land in different partitions, which limits skew from duplicates.
    """
    id_col = unique_column_name("_place", df)
    key_col = unique_column_name("_piece", df)
    partitioned = materialize(
        df.withColumn(id_col, F.spark_partition_id())
        .repartitionByRange(*group_cols, *order_by, id_col)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumn(id_col, F.monotonically_increasing_id())
    ).withColumn(
        key_col, F.struct(F.shiftright(id_col, _ROW_BITS).alias("slice"), *group_cols)
    )

    partition_stats = partitioned.groupBy(key_col).agg(
        F.count("*").alias("_rows"),
        F.max(id_col).alias("_last"),
        *(F.sum(weight).alias(name) for name, weight in totals.items()),
    )
    group_window = Window.partitionBy(*(F.col(key_col)[name] for name in group_cols))
    running_window = group_window.orderBy(F.col(key_col)["slice"])
    offsets = partition_stats.select(
        key_col,
        (F.sum("_rows").over(running_window) - F.col("_last")).alias(into),
        *(F.sum(name).over(group_window).alias(name) for name in totals),
    )
    joined = LookupTable(offsets).join_to(partitioned.drop(into, *totals), [key_col])
    return joined.withColumn(into, F.col(into) + F.col(id_col)).drop(id_col, key_col)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    **weights: Column,
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each non-null weight.

    These are the group's cumulative sum, including the current row, and its total. A window
    partitioned by group would sort each group in one task. Instead, rows are split into balanced
    range partitions, windows run within each, and the group's sums from other partitions are added
    as offsets. Tied rows may land in different partitions, which limits skew from duplicates.
    """
    observation = Observation()
    partitioned = materialize(
        df.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(*group_cols, *order_by, "_slice")
        .withColumn("_slice", F.spark_partition_id())
        .observe(observation, F.max("_slice").alias("last"))
    )
    partition_window = Window.partitionBy("_slice", *group_cols)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sums = {}
    for name, weight in weights.items():
        sums[f"running_{name}"] = F.sum(weight).over(running_window)
        sums[f"total_{name}"] = F.sum(weight).over(partition_window)

    if observation.get["last"]:
        offsets = F.broadcast(_cross_partition_sums(partitioned, group_cols, weights))
        partitioned = partitioned.withColumn("_piece", F.struct("_slice", *group_cols))
        partitioned = partitioned.join(offsets, "_piece", "left")
        sums = {
            name: local_sum + or_zero(f"_{name}") for name, local_sum in sums.items()
        }
    return partitioned.select(
        *df.columns, *(total.alias(name) for name, total in sums.items())
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so only candidate rows are shuffled.
    Putting a hash of the group key first lets those sorts mostly compare a single number.
    """
    window = Window.partitionBy(F.xxhash64(*group_cols), *group_cols).orderBy(*order_by)
    return df.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= limit
    )


def smallest_values(value: Column, limit: int) -> Column:
    """Aggregate to the ``limit`` smallest non-null values, in ascending order.

    The buffer is a heap of that size, so it supports partial aggregation before the shuffle.
    Spark 4.1 provides this aggregate internally but not yet as a public SQL function.
    """
    return InternalFunction.collect_top_k(value, limit, reverse=True)


def _cross_partition_sums(
    partitioned: DataFrame, group_cols: Sequence[str], weights: dict[str, Column]
) -> DataFrame:
    """Return the sums over preceding and all other partitions for groups that span partitions.

    Only a partition's first and last groups can extend into another partition, so the result has
    at most two rows per shuffle partition.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned.groupBy("_slice", *group_cols)
        .agg(*(F.sum(weight).alias(f"_{name}") for name, weight in weights.items()))
        .select(
            F.struct("_slice", *group_cols).alias("_piece"),
            F.count("*").over(group_window).alias("_pieces"),
            *(
                F.sum(f"_{name}").over(preceding_window).alias(f"_running_{name}")
                for name in weights
            ),
            *(
                (F.sum(f"_{name}").over(group_window) - F.col(f"_{name}")).alias(
                    f"_total_{name}"
                )
                for name in weights
            ),
        )
        .where(F.col("_pieces") > 1)
    )
