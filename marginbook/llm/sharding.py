"""Deterministically shuffle rows into shards using a Feistel permutation of the row numbers.

The permutation's domain is the smallest perfect square that covers the row count. An out-of-range
index is permuted again until it is back in range: cycle walking (Black and Rogaway, 2002).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.names import unique_column_name
from marginbook.llm.documents import let
from marginbook.operators.ranking import with_row_numbers

_FEISTEL_ROUNDS = 6


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map an index in ``[0, count)`` to its position in the permutation determined by ``seed``."""
    radix = math.isqrt(max(count, 1) - 1) + 1

    def apply_feistel_round(value: Column, round_number: Column) -> Column:
        left = F.call_function("div", value, F.lit(radix))
        right = value % radix
        return (
            right * radix
            + (left + F.pmod(F.xxhash64(F.lit(seed), round_number, right), radix))
            % radix
        )

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), value, apply_feistel_round
        )

    def step(value: Column, _: Column) -> Column:
        return F.when(value < count, value).otherwise(encrypt(value))

    def cycle_walk(value: Column) -> Column:
        # A cycle visits each out-of-range value at most once, so this many steps always suffice.
        steps = F.array_repeat(value, max(radix * radix - count, 0))
        return F.when(value < count, value).otherwise(F.aggregate(steps, value, step))

    return let(encrypt(index.cast("long")), cycle_walk)


def assign_shards(
    df: DataFrame, order_by: Sequence[Column | str], n_shards: int, seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and consecutive ``slot`` in it. Shard sizes differ by at most one row.

    Rows are numbered by ``order_by``, nulls first, so the result does not depend on how the input
    is partitioned. Tied rows, such as duplicates, get distinct positions in arbitrary order.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    position_col = unique_column_name("place", df)
    numbered = with_row_numbers(df, [], order_by, into=position_col)
    shuffled = numbered.withColumn(
        position_col, permute_index(F.col(position_col) - 1, numbered.count(), seed)
    )
    shard = (F.col(position_col) % n_shards).cast("int")
    slot = F.call_function("div", F.col(position_col), F.lit(n_shards))
    return shuffled.withColumns({"shard": shard, "slot": slot}).drop(position_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order gives slot order.

    Multiple tasks can write one shard, so its size is not limited by what a single task can sort.
    """
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)
