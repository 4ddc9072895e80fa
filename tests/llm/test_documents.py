"""Tests that dropping rows from a corpus does not shuffle the text of unaffected rows."""

import pytest

from marginbook.llm import documents as shared
from marginbook.llm import exact, simhash
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    with_clashing_columns,
)
from tests.measuring import counting_rows


def test_split_by_id_preserves_all_rows_and_has_no_false_negatives(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *((doc_id, "other") for doc_id in range(100, 1100))]
    docs_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS word", "2 AS bits"
    )
    ids_df = spark.createDataFrame([(5,), (-7,), (None,)], "doc_id int")
    candidates, unmatched = (
        collect_sorted_rows(df, "doc_id", "text")
        for df in shared.split_by_id(docs_df, ids_df)
    )
    assert candidates == sort_rows(row for row in rows if row[0] in (5, -7, None))
    assert sort_rows(candidates + unmatched) == sort_rows(rows)


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(shared, "_FILTER_WORDS", 1)
    rows = [(doc_id, f"text {doc_id % 700}") for doc_id in range(1000)]
    assert (
        collect_sorted_rows(exact.drop_copies(documents(spark, rows + rows[-5:])))
        == rows[300:]
    )


@pytest.mark.parametrize("drop", [exact.drop_copies, simhash.drop_near_duplicates])
def test_unique_texts_are_not_shuffled(spark, folder, drop):
    rows = [(doc_id, generate_text(doc_id % 380, 1500)) for doc_id in range(400)]
    n_files = spark.sparkContext.defaultParallelism
    documents(spark, rows).repartition(n_files).write.parquet(f"{folder}/docs")
    docs_df = spark.read.parquet(f"{folder}/docs")
    with counting_rows(spark) as full_shuffle_metrics:
        docs_df.repartition(2).collect()
    with counting_rows(spark) as dedup_metrics:
        assert len(drop(docs_df).collect()) == 380
    assert (
        dedup_metrics["shuffled_bytes"] < 0.5 * full_shuffle_metrics["shuffled_bytes"]
    )
