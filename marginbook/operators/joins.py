"""Skew-tolerant joins between a large DataFrame and a lookup table of unknown size."""

import math
from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marginbook.functions.literals import array_literal
from marginbook.functions.names import quote_identifier, unique_column_name
from marginbook.sources.layout import get_broadcast_limit
from marginbook.sources.scratch import materialize

_BINS_PER_PARTITION = 8


class LookupTable:
    """A materialized lookup table whose estimated size determines the join strategy.

    It is broadcast if it fits within ``spark.marginbook.maxBroadcastBytes``, which avoids shuffling
    the large side. Otherwise it uses a shuffle join with hot keys salted.
    """

    def __init__(self, table: DataFrame):
        observation = Observation()
        metrics = F.count("*").alias("rows"), F.sum(_estimate_row_bytes(table)).alias(
            "bytes"
        )
        self.table = materialize(table.observe(observation, *metrics))
        self.n_rows: int = observation.get["rows"]
        self.n_bytes: int = observation.get["bytes"] or 0

    def select(self, *columns: str) -> Self:
        """Return a copy projected to ``columns``, keeping the original size estimate."""
        projected = copy(self)
        projected.table = self.table.select(*columns)
        return projected

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not self.n_bytes

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to be broadcast."""
        return self.n_bytes <= get_broadcast_limit(self.table.sparkSession)

    def join_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join as in ``df.join(table, on, how)``. Supports inner, left, semi and anti joins."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(on), how)
        return salted_join(df, self.table, on, how)


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting each join key of ``df`` in proportion to its frequency.

    One pass counts rows in a fixed number of bins by join key hash. Only keys in oversized bins
    are salted, and only their rows in ``table`` are replicated.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*(F.col(name).cast(df.schema[name].dataType) for name in on))
    n_bins = _BINS_PER_PARTITION * n_partitions
    key_bin = F.pmod(key_hash, n_bins).cast("int")
    bin_counts = dict(df.groupBy(key_bin).count().collect())
    rows_per_partition = max(sum(bin_counts.values()) / n_partitions, 1)
    n_salts_by_bin = (
        math.ceil(bin_counts.get(bin_id, 1) / rows_per_partition)
        for bin_id in range(n_bins)
    )
    n_salts = array_literal(n_salts_by_bin, "int")[key_bin]

    # Unlike a random salt, this is deterministic across task retries. The row hash spreads a key
    # concentrated in one partition, and the partition id spreads identical rows.
    hashable_columns = [
        quote_identifier(name) for name, dtype in df.dtypes if "map<" not in dtype
    ]
    salt_hash = F.hash(*hashable_columns).cast("long") + F.spark_partition_id()
    salt_column = unique_column_name("_salt", df, table)
    left = df.withColumn(salt_column, F.pmod(salt_hash, n_salts).cast("int"))
    right = table.withColumn(salt_column, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right.hint("merge"), [*on, salt_column], how).drop(salt_column)


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in a hash table: a fixed slot per field plus variable-length data."""
    size_exprs = [f"{16 * len(table.columns)}L"]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(to_json({name})), 0)")
    return F.expr(" + ".join(size_exprs))
