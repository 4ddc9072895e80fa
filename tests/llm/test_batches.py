"""Tests for batch size limits, which are enforced within the task and need no session config."""

import pyarrow as pa
import pytest

from marginbook.llm import reports
from marginbook.llm.batches import iter_bounded_slices, map_batches
from tests.building import collect_sorted_rows

MEBIBYTE = 2**20


def test_slices_preserve_rows_in_order_and_only_single_rows_exceed_size_limit():
    texts = pa.array(
        ["a" * 300_000] * 30 + ["b" * 5 * MEBIBYTE, None, ""] + ["c"] * 1000
    )
    slices = list(iter_bounded_slices(texts))
    assert pa.concat_arrays(slices).equals(texts)
    assert [len(part) for part in slices if part.nbytes > 4 * MEBIBYTE] == [1]


def test_map_batches_limits_batch_size(spark):
    def measure_batch(batch):
        return pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    df = spark.range(0, 200, 1, 1).selectExpr("repeat(string(id % 10), 100000) AS text")
    n_rows, n_bytes = zip(
        *collect_sorted_rows(
            map_batches(df, measure_batch, "n_rows long, n_bytes long")
        )
    )
    assert sum(n_rows) == 200
    assert max(n_bytes) <= 4 * MEBIBYTE


@pytest.mark.parametrize(
    "report", [reports.predicted_languages, reports.repeated_passages]
)
def test_reports_do_not_modify_session_config(spark, small, report):
    original_conf = spark.conf.getAll
    assert report(spark, small).collect()
    assert spark.conf.getAll == original_conf
