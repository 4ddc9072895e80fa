"""Tests for the corpus pipeline, using a corpus seeded with one test case per stage."""

from itertools import groupby

import pytest

import corpus_pipeline
from marginbook.sources import files
from marginbook.sources.scratch import materialize
from tests.building import collect_sorted_rows
from tests.llm.brute_force import load_reference_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_clashing_columns,
)

PASSAGE = f"<{generate_text('passage', 60)}>"
CLEAN = {100 + seed: generate_text(seed, 120) for seed in range(10)}
PLANTED = {
    20: "こんにちは 世界",
    21: generate_text("copied", 80).upper(),
    22: generate_text("copied", 80),
    23: generate_text("edited", 2000),
    24: generate_text("edited", 2000) + " again",
    25: f"{generate_text(25, 90)} A{PASSAGE}",
    26: f"{generate_text(26, 90)} B{PASSAGE}{generate_text(27, 90)}",
}


def labelled(spark, rows):
    columns = (
        "IF(doc_id >= 100, 'en', NULL) AS lang",
        "bigint(length(text)) AS n_chars",
    )
    return documents(spark, rows).selectExpr("*", *columns)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("stages")
    edge_case_rows = [
        row for row in EDGE_CASE_DOCUMENTS if "世界" not in (row[1] or "")
    ]
    stage_dfs = [
        with_clashing_columns(
            labelled(spark, [*CLEAN.items(), *PLANTED.items(), *edge_case_rows])
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], str(folder)).write.parquet(str(folder / name))
        stage_dfs.append(spark.read.parquet(str(folder / name)))
    return stage_dfs


def test_each_stage_drops_expected_documents_and_preserves_schema(results):
    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")} for df in results
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{1, 2, 3, 4, 20}, {21}, {24}, set(), set()]
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_removes_repeated_passage_from_later_document_only(results):
    rows = collect_sorted_rows(results[-2], "doc_id", "text", "n_chars")
    texts = {doc_id: text for doc_id, text, _ in rows}
    assert texts[26] == PLANTED[26].replace(PASSAGE, "")
    assert {**CLEAN, 25: PLANTED[25]}.items() <= texts.items()
    assert all(n_chars == len(text) for _, text, n_chars in rows)


def test_packed_tokens_match_retained_documents(results):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    pieces_by_doc = groupby(
        collect_sorted_rows(results[-1], "doc_id", "piece", "ids"), lambda row: row[0]
    )
    packed_tokens = [
        (doc_id, [token for *_, ids in pieces for token in ids])
        for doc_id, pieces in pieces_by_doc
    ]
    retained_rows = collect_sorted_rows(results[-2], "doc_id", "text")
    assert packed_tokens == [
        (doc_id, [*tokenizer.encode(text).ids, 2]) for doc_id, text in retained_rows
    ]


def test_empty_corpus_returns_empty_output(spark, folder):
    labelled(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_interrupted_run_resumes_unless_source_changed(spark, folder, monkeypatch):
    scratch_paths = []

    def keep_even_ids(spark, docs, source):
        even_df = materialize(docs.where("doc_id % 2 = 0"))
        scratch_paths.append(even_df.inputFiles()[0])
        return even_df

    def interrupt(spark, docs, source):
        raise InterruptedError

    def run_and_get_row_counts(second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("even", keep_even_ids), ("second", second_stage)],
        )
        return corpus_pipeline.publish_stages(spark, folder, f"{folder}/stages").notes[
            "rows"
        ]

    def keep_high_ids(spark, docs, source):
        return docs.where("doc_id > 104")

    source_writer = documents(spark, CLEAN.items()).write.mode("append")
    source_writer.parquet(f"{folder}/documents.parquet")
    with pytest.raises(InterruptedError):
        run_and_get_row_counts(interrupt)
    assert run_and_get_row_counts(keep_high_ids) == {
        "documents": 10,
        "even": 5,
        "second": 2,
    }
    assert len(scratch_paths) == 1

    source_writer.parquet(f"{folder}/documents.parquet")
    assert run_and_get_row_counts(keep_high_ids) == {
        "documents": 20,
        "even": 10,
        "second": 4,
    }
    assert [files.exists(spark, path) for path in scratch_paths] == [False, False]
