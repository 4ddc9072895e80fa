"""Tests that results are unchanged when part of every shuffle's output is lost, simulating executor loss."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from marginbook.llm import exact, packing, repeats, sharding, simhash
from marginbook.sources.scratch import materialize
from tests.building import collect_sorted_rows
from tests.llm.corpus import documents, generate_text

TEXTS = [
    f"{generate_text(n % 9, 300)} {generate_text(n % 4, 1)} {generate_text('footer', 20)}"
    for n in range(60)
]

OPERATORS = {
    "exact": exact.drop_copies,
    "simhash": simhash.drop_near_duplicates,
    "repeats": repeats.remove_repeats,
    "sharding": lambda docs: sharding.assign_shards(
        docs.select("text"), ["text"], n_shards=4
    ),
    "packing": lambda docs: packing.pack(
        docs.selectExpr("doc_id AS length"), 64, group_size=16
    ),
}


@pytest.fixture
def several_tasks(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def run_and_drop_first_shuffle_outputs(df):
    """Compute a DataFrame, then unregister the first map output of each of its shuffles."""
    sc = df.sparkSession.sparkContext._jsc.sc()
    start_shuffle_id = sc.newShuffleId()
    df.toArrow()
    tracker = sc.env().mapOutputTracker()
    block_manager = sc.env().blockManager()
    shuffle_ids = list(
        filter(
            tracker.getNumAvailableOutputs, range(start_shuffle_id, sc.newShuffleId())
        )
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager.shuffleServerId())
    return sum(
        tracker.findMissingPartitions(shuffle_id).get().size()
        for shuffle_id in shuffle_ids
    )


@pytest.mark.usefixtures("several_tasks")
@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_recomputing_lost_shuffle_output(
    spark, monkeypatch, name
):
    lost_output_counts = []

    def write_after_shuffle_loss(writer, path):
        lost_output_counts.append(run_and_drop_first_shuffle_outputs(writer._df))
        table = writer._df.toArrow()
        folder = Path(path.removeprefix("file:"))
        folder.mkdir(parents=True)
        for part_number, row_indices in enumerate(
            np.array_split(np.arange(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices), folder / f"part-{part_number}.parquet"
            )

    docs = documents(spark, enumerate(TEXTS))
    expected = collect_sorted_rows(OPERATORS[name](docs))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_shuffle_loss)
    assert collect_sorted_rows(materialize(OPERATORS[name](docs))) == expected
    assert sum(lost_output_counts) > 0
