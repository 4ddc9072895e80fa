"""Tests for shuffling rows into shards."""

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marginbook.llm import sharding
from tests.building import collect_sorted_rows
from tests.llm.brute_force import little_endian, spark_hash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    with_clashing_columns,
)


def collect_permutation(spark, count, seed=0):
    positions_df = spark.range(count).select(
        sharding.permute_index(F.col("id"), count, seed)
    )
    return [position for (position,) in positions_df.collect()]


def reference_cycle_walk(index, count, seed):
    """Apply a six-round Feistel network to the index repeatedly until the result is in range."""
    radix = math.ceil(math.sqrt(count))
    while True:
        left, right = divmod(index, radix)
        for round_no in range(1, 7):
            key = (
                little_endian(seed, 4),
                little_endian(round_no, 4),
                little_endian(right),
            )
            left, right = right, (left + spark_hash(*key)) % radix
        if (index := left * radix + right) < count:
            return index


@pytest.mark.parametrize("count", [1, 2, 5, 16, 17, 1025])
def test_permutation_is_bijective_and_matches_reference(spark, count):
    positions = collect_permutation(spark, count, seed=3)
    assert sorted(positions) == list(range(count))
    assert positions == [
        reference_cycle_walk(index, count, seed=3) for index in range(count)
    ]


def test_permutation_is_uncorrelated_with_input_order_neighbours_and_other_seeds(spark):
    first, second = (collect_permutation(spark, 5000, seed) for seed in (0, 1))
    for left, right in [(range(5000), first), (first, second), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.05


def test_edge_case_rows_are_sharded_evenly_with_contiguous_slots(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    sharded_df = sharding.assign_shards(docs_df, ["doc_id", "text"], n_shards=4)
    expected = [
        (position % 4, position // 4) for position in range(len(EDGE_CASE_DOCUMENTS))
    ]
    assert collect_sorted_rows(sharded_df, "shard", "slot") == sorted(expected)
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == sort_rows(
        EDGE_CASE_DOCUMENTS
    )
    assert collect_sorted_rows(
        sharded_df.select("place", "_place", "_piece").distinct()
    ) == [("mine",) * 3]


@pytest.mark.usefixtures("as_if_large")
def test_position_derives_from_row_number_and_files_are_sorted_by_slot(spark, folder):
    sharded_df = sharding.assign_shards(
        spark.range(300).repartition(7), ["id"], n_shards=3, seed=9
    )
    positions = [reference_cycle_walk(index, 300, seed=9) for index in range(300)]
    assert collect_sorted_rows(sharded_df) == [
        (index, pos % 3, pos // 3) for index, pos in enumerate(positions)
    ]

    sharding.write_shards(sharded_df, f"{folder}/shards")
    files = sorted(Path(folder, "shards/shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1
    assert slots == list(range(100))


def test_empty_input_writes_no_shards(spark, folder):
    sharded_df = sharding.assign_shards(documents(spark, []), ["doc_id"], n_shards=4)
    sharding.write_shards(sharded_df, f"{folder}/shards")
    assert sharded_df.isEmpty()
    assert not list(Path(folder).glob("shards/shard=*"))
