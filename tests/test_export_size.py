"""Tests that the JSON facts export is compact and readable with standard tools."""

import gzip
import json
from pathlib import Path

from marginbook.jobs import refresh
from tests.building import deal, make_ledger, collect_sorted_rows


def test_json_export_is_compressed_and_complete(spark, folder):
    ledger = make_ledger(
        spark, [deal(n, sale_price=n * 7.31, buy_price=n) for n in range(300)]
    )
    publication = refresh.publish_facts(ledger, folder, "json")

    compressed_parts = [
        path.read_bytes() for path in Path(folder).glob("**/month=*/part-*")
    ]
    decompressed = b"".join(map(gzip.decompress, compressed_parts))
    assert sum(map(len, compressed_parts)) < len(decompressed) / 5
    ids = [json.loads(line)["entity_id"] for line in decompressed.splitlines()]
    assert sorted(ids) == sorted([*range(300)] * 2)
    assert collect_sorted_rows(publication.facts()) == collect_sorted_rows(
        ledger.facts()
    )
