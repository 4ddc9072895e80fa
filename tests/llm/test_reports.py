"""Tests for the built-in corpus reports, run on the sample tables."""

import math
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from marginbook.llm import reports, reports_sql
from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import documents, sort_rows


@pytest.fixture(scope="module")
def table(medium):
    return pq.read_table(f"{medium}/documents.parquet").sort_by("doc_id").to_pydict()


@pytest.fixture(scope="module")
def texts(table):
    return list(zip(table["doc_id"], table["text"]))


def digest(data):
    return sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (reports.url_verdicts, reports_sql.URL_VERDICTS),
        (reports.exact_duplicate_groups, reports_sql.EXACT_DUPLICATE_GROUPS),
        (reports.embedding_clusters, reports_sql.EMBEDDING_CLUSTERS),
    ],
    ids=["urls", "copies", "clusters"],
)
def test_report_matches_sql(spark, medium, report, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{medium}/{name}.parquet'")
        expected = connection.sql(sql)
        result_df = report(spark, medium)
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sort_rows(expected.fetchall())


def test_token_round_trip(spark, medium, texts):
    encoding = brute_force.load_tiktoken_encoding("byte_bpe_multi_50k.tiktoken")
    expected = []
    for doc_id, text in texts:
        ids = encoding.encode_ordinary(text)
        serialised_ids = ",".join(map(str, ids)).encode()
        expected.append(
            (doc_id, len(ids), digest(serialised_ids), digest(text.encode()))
        )
    assert collect_sorted_rows(reports.token_round_trip(spark, medium)) == expected


def test_packed_pieces_use_near_minimum_sequence_count(spark, medium, texts):
    tokenizer = brute_force.load_reference_tokenizer("byte_bpe_50k.json")
    total_tokens = sum(
        len(encoding) + 1
        for encoding in tokenizer.encode_batch([text for _, text in texts])
    )
    sequence_lengths = (
        reports.packed_pieces(spark, medium)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert sum(length for _, length in sequence_lengths) == total_tokens
    assert max(length for _, length in sequence_lengths) == 1024
    assert len(sequence_lengths) <= 1.01 * total_tokens / 1024


def test_language_prediction_accuracy_on_held_out_documents(spark, medium, table):
    _, held_out, predicted, _ = zip(
        *collect_sorted_rows(reports.predicted_languages(spark, medium))
    )
    assert list(held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in table["doc_id"]
    ]
    assert np.mean(np.array(predicted) == table["lang"], where=held_out) >= 0.98


def test_repeated_passages(spark, medium, texts):
    expected = []
    for doc_id, spans, retained_bytes in brute_force.remove_repeated_spans(texts, 50):
        n_removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed_bytes + len(retained_bytes),
                n_removed_bytes,
                len(spans),
                digest(retained_bytes),
            )
        )
    assert collect_sorted_rows(reports.repeated_passages(spark, medium)) == expected


def test_near_duplicate_groups(spark, medium, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts}
    expected = []
    for group in brute_force.hamming_groups(fingerprints.values(), 4):
        members = [
            doc_id
            for doc_id, fingerprint in fingerprints.items()
            if fingerprint in group
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", members[0]) for doc_id in members
        ]
    assert collect_sorted_rows(reports.near_duplicate_groups(spark, medium)) == sorted(
        expected
    )


def test_assigns_licence_family_only_to_documents_with_notices(spark, medium, texts):
    keywords = {
        "MIT": "MIT Li",
        "Apache": "Apache",
        "GPL": "GNU",
        "CC-BY-NC": "CC BY-NC",
    }
    keywords["proprietary"] = "All rights reserved"
    families = dict(
        collect_sorted_rows(
            reports.document_licences(spark, medium), "doc_id", "family"
        )
    )
    for doc_id, text in texts:
        mentioned_families = [
            family for family, keyword in keywords.items() if keyword in text
        ]
        assert families[doc_id] in (mentioned_families or ["unknown"])
    assert set(families.values()) == {*keywords, "unknown"}


def test_shard_assignment(spark, medium, texts):
    rows = collect_sorted_rows(reports.shard_assignment(spark, medium))
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert [row[:3] for row in rows] == expected
    assert sorted(shard + 16 * slot for *_, shard, slot, _ in rows) == list(
        range(len(texts))
    )


def test_nearest_neighbours_meet_target_recall(spark, medium):
    vectors = pq.read_table(f"{medium}/embeddings.parquet").sort_by("vec_id")
    points = np.array(vectors["embedding"].to_pylist())
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    actual = collect_sorted_rows(reports.nearest_neighbours(spark, medium))
    assert Counter(query_id for query_id, *_ in actual) == dict.fromkeys(
        range(0, len(points), 20), 20
    )
    assert (
        np.mean(
            [
                vec_id in np.argsort(-scores[query_id])[:20]
                for query_id, _, vec_id, _ in actual
            ]
        )
        >= 0.9
    )


def test_source_mix(spark, medium):
    mixed_df = reports.source_mix(spark, medium)
    assert_matches_sql(mixed_df.drop("taken"), reports_sql.SOURCE_TARGETS, medium)
    for _, size, source_size, target, sampled_size in collect_sorted_rows(mixed_df):
        rate = target / source_size
        assert sampled_size in (size * math.floor(rate), size * math.ceil(rate))


def test_run_digests(spark):
    # Synthetic data: document 1 has two 12-word runs (the first wins the tie for longest); the others have none.
    docs = documents(
        spark, [(1, f"go {'a b ' * 6}\n{'c ' * 12}"), (2, " no\tloop "), (3, None)]
    )
    assert collect_sorted_rows(reports.run_digests(docs)) == [
        (1, 2, 1, 12, 2, 6000, digest(b"1,12,2\n13,12,1\n"), digest(b"go a b c")),
        (2, 0, None, None, None, None, digest(b""), digest(b"no loop")),
        (3, 0, None, None, None, None, digest(b""), digest(b"")),
    ]


def test_source_mix_and_embedding_clusters_are_empty_for_empty_input(
    spark, medium, folder
):
    for name in ("documents", "embeddings"):
        pq.write_table(
            pq.read_table(f"{medium}/{name}.parquet")[:0], f"{folder}/{name}.parquet"
        )
    assert collect_sorted_rows(reports.source_mix(spark, folder)) == []
    assert collect_sorted_rows(reports.embedding_clusters(spark, folder)) == []
