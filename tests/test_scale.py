"""Test the properties that let jobs scale to very large and skewed inputs."""

import random
import re
from collections import Counter
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marginbook import Ledger
from marginbook.concurrency import run_concurrently
from marginbook.errors import MarginbookError
from marginbook.operators.components import connected_components
from marginbook.operators.concentration import summarise_months
from marginbook.operators.joins import LookupTable, salted_join
from marginbook.operators.lines import FACT_KEY, deal_lines, sum_blocks
from marginbook.operators.ranking import (
    with_row_numbers,
    with_running_totals,
    top_n_per_group,
)
from marginbook.operators.regions import ReportingRegions
from marginbook.sources import files
from marginbook.sources.layout import fits_one_task
from marginbook.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    short_lived_steps,
)
from tests.building import ONE_ROW_REGION_POLICY, collect_sorted_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_share(df, column):
    counts = Counter(row[0] for row in df.select(column).collect())
    return max(counts.values()) / counts.total()


def with_read_counter(df, accumulator):
    """Return the rows unchanged, incrementing the accumulator for every row read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half the rows are identical and some keys are null."""
    return spark.range(0, 8000, 1, 8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 21 != 1 THEN id % 401 END AS key",
        "IF(id % 2 = 0, 5, id % 13) AS value",
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, lopsided, how):
    lookup_df = spark.range(300).selectExpr("int(id % 200) AS key", "id AS label")
    expected = collect_sorted_rows(lopsided.join(lookup_df, "key", how))
    assert (
        collect_sorted_rows(LookupTable(lookup_df).join_to(lopsided, ["key"], how))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_spreads_hot_key_across_partitions(spark, lopsided):
    joined_df = LookupTable(spark.range(401).toDF("key")).join_to(lopsided, ["key"])
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert largest_share(joined_df, F.spark_partition_id()) < 0.35


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_splits_hot_key_from_single_input_partition(spark):
    hot_key_df = spark.range(0, 4000, 1, 1).selectExpr("0L AS key", "id AS value")
    uniform_df = spark.range(0, 4000, 1, 7).selectExpr(
        "id % 400 + 1 AS key", "id AS value"
    )
    joined_df = salted_join(
        hot_key_df.union(uniform_df), spark.range(401).toDF("key"), ["key"], "inner"
    )
    assert largest_share(joined_df, F.spark_partition_id()) < 0.35


def test_salted_join_counts_rows_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)
    salted_join(
        with_read_counter(spark.range(100), rows_read), spark.range(5), ["id"], "left"
    )
    assert rows_read.value == 100


def test_lookup_table_size_is_measured_in_bytes_not_rows(spark):
    assert LookupTable(spark.range(1000)).is_small
    assert not LookupTable(
        spark.range(40).selectExpr("repeat(string(id), 1000000) AS note")
    ).is_small


@pytest.mark.parametrize(
    ("label", "is_joined"),
    [
        ("string(id % 5)", False),
        ("string(id)", True),
        ("repeat('x', IF(id = 0, 9000, 1))", True),
    ],
)
def test_only_small_region_lists_are_inlined_in_plan(spark, label, is_joined):
    sales_df = spark.range(2500).selectExpr(f"{label} AS raw_region")
    assigned_df = ReportingRegions(sales_df, ONE_ROW_REGION_POLICY).assign(sales_df)
    assert ("Join" in get_executed_plan(assigned_df)) == is_joined
    assert assigned_df.where("region = raw_region").count() == 2500


def test_fits_one_task_rejects_large_or_unknown_size_inputs(spark):
    assert fits_one_task(spark.range(1000))
    assert not fits_one_task(spark.range(1).union(spark.range(10**9).where("id < 5")))
    assert not fits_one_task(spark.sparkContext.parallelize([(1,)]).toDF("id long"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_match_window_function_without_skewed_slices(
    spark, lopsided, group
):
    group_window = Window.partitionBy(*group)
    running_window = group_window.orderBy(F.desc("value"), "key").rowsBetween(
        Window.unboundedPreceding, 0
    )
    expected_df = lopsided.select(
        "*", F.sum("value").over(running_window), F.sum("value").over(group_window)
    )

    result_df = with_running_totals(
        lopsided, group, [F.desc("value"), "key"], value=F.col("value")
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        expected_df.toDF(*result_df.columns)
    )
    assert largest_share(spark.read.parquet(*result_df.inputFiles()), "_slice") < 0.25


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("group", [["key"], []])
def test_row_numbers_match_window_function(lopsided, group):
    group_window = Window.partitionBy(*group)
    order_by = [F.desc("value"), "key"]
    rank = F.row_number().over(group_window.orderBy(*order_by))
    total = F.sum("value").over(group_window)

    result_df = with_row_numbers(lopsided, group, order_by, total=F.col("value"))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        lopsided.withColumns({"rank": rank, "total": total})
    )


def test_row_numbers_need_no_extra_shuffle(lopsided):
    plan = get_executed_plan(with_row_numbers(lopsided, ["key"], ["value"]))
    assert not re.search(r"Exchange \w+partitioning|Sort", plan)


def test_top_n_applies_partial_limit_before_shuffle(lopsided):
    plan = get_executed_plan(top_n_per_group(lopsided, ["key"], ["value"], 5))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_cell_summaries_use_single_scan_in_jvm(spark, small, catalog):
    lines = catalog.only("revenue", "holding")
    plan = get_executed_plan(
        summarise_months(Ledger.open(spark, small).facts(lines.names), lines)
    )
    assert not re.search("Python|Arrow|Pandas|Window|Join|collect_list", plan)
    assert plan.count("FileScan") == 1


def test_regions_and_calendar_are_computed_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)
    deals_df = spark.range(100).selectExpr(
        "'NORTH' AS region", "date'2024-01-05' AS invoice_date"
    )
    ledger = Ledger(with_read_counter(deals_df, rows_read)).profiled()
    assert collect_sorted_rows(ledger.region_entries(), "region") == [
        ("NORTH",),
        ("Total",),
    ]
    assert (ledger.axis, rows_read.value) == (["2024-01"], 100)


def test_connected_components_handles_long_chains(spark):
    nodes = list(range(200))
    random.Random(5).shuffle(nodes)
    chain, star = nodes[:120], nodes[120:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    roots = dict(
        collect_sorted_rows(connected_components(spark.createDataFrame(edges)))
    )
    assert roots == {
        node: min(component)
        for component in (chain, star)
        for node in sorted(component)[1:]
    }


def test_statement_scans_deals_once_and_aggregates_with_codegen(spark, small):
    statement_df = Ledger.open(spark, small).statement()
    statement_df.collect()
    final_plan = get_executed_plan(statement_df).split("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[.*sale_price", final_plan)) == 1
    assert "Python" not in final_plan
    assert "SortMergeJoin" not in final_plan
    assert final_plan.count("Aggregate(") == len(
        re.findall(r"\*\(\d+\) HashAggregate", final_plan)
    )


@pytest.mark.parametrize("work_out", [deal_lines, sum_blocks])
def test_per_deal_generated_code_fits_jit_method_size_limit(
    spark, small, capsys, work_out
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    work_out(Ledger.open(session, small).prepared(), FACT_KEY).explain("codegen")
    method_size_match = re.search(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(method_size_match[1]) <= 8000


def test_selective_query_prunes_columns_and_pushes_down_date_filter(
    spark, small, capsys
):
    Ledger.open(spark, small).statement(["revenue"], months=["2024-02"]).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<region:string,invoice_date:date,sale_price:double>" in plan
    )
    assert "LessThanOrEqual(invoice_date,2024-02-29)" in plan


@pytest.mark.parametrize("lines_of", [Ledger.facts, Ledger.statement])
def test_margin_filter_does_not_duplicate_margin_expression(spark, small, lines_of):
    losses_df = lines_of(Ledger.open(spark, small)).where("contribution_margin < 0")
    assert re.search(
        r"Filter .*\(contribution_margin#\d+ < 0.00\)", get_executed_plan(losses_df)
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, folder)
    assert all(folder in path for path in materialize(session.range(3)).inputFiles())


def test_concurrent_actions_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def set_owner(name):
        inherited = sc.getLocalProperty("test.owner")
        sc.setLocalProperty("test.owner", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("test.owner")

    sc.setLocalProperty("test.owner", "caller")
    results = run_concurrently(
        spark, lambda: set_owner("first"), lambda: set_owner("second")
    )
    assert results == [("caller", "first"), ("caller", "second")]


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def write_intermediate():
        return materialize(spark.range(1)).inputFiles()[0]

    earlier_path = write_intermediate()
    with short_lived_steps():
        scoped_paths = [
            write_intermediate(),
            *run_concurrently(spark, write_intermediate),
        ]
    paths_exist = [
        files.exists(spark, path)
        for path in (earlier_path, *scoped_paths, write_intermediate())
    ]
    assert paths_exist == [True, False, False, True]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MarginbookError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=sc), "step")


def test_scratch_output_is_deleted_on_scope_exit(spark):
    with short_lived_steps():
        path = new_scratch_path(spark, "outbox")
        spark.range(1).write.parquet(path)
    assert not files.exists(spark, path)
