"""Tests that chunk packing runs entirely in the JVM and shuffles each deal only once."""

import re

from marginbook.jobs import refresh
from marginbook.operators.columnar import unpack_facts
from marginbook.sources.releases import Release
from tests.building import deal, make_ledger, collect_sorted_rows


def test_chunk_packing_uses_one_shuffle_and_no_python_udfs(spark, folder, monkeypatch):
    plans, original_write = [], Release.write_folder

    def capture_plan(release, name, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(release, name, df, *args)

    monkeypatch.setattr(Release, "write_folder", capture_plan)
    deals = [deal(None if n % 3 else n, sale_price=n) for n in range(40)]
    chunks_df = refresh.export_chunks(
        make_ledger(spark, deals), folder, chunk_rows=4
    ).read("chunks")

    (plan,) = plans
    assert not re.search("Python|InArrow|Pandas|ObjectHashAggregate", plan)
    assert plan.count("Exchange") == 1
    assert "Sort [" not in plan.partition("SortAggregate")[0]
    assert max(len(ids) for (ids,) in chunks_df.select("entity_ids").collect()) == 4
    expected = [(n, None if n % 3 else str(n)) for n in range(40) for _ in range(2)]
    assert (
        collect_sorted_rows(unpack_facts(chunks_df), "revenue", "entity_id") == expected
    )
