"""Hand-computed tests for tie-breaking, netting and shares in comparisons and drill-downs."""

import pytest

from marginbook.chart import ACCOUNTING
from marginbook.operators import anomalies, compare, concentration, drill
from tests.building import deal, make_ledger, collect_sorted_rows

JANUARY = {"january": ["2024-01"]}


def admin_facts(spark, deals):
    return make_ledger(spark, deals).facts(["revenue", "holding_admin"], [ACCOUNTING])


def test_comparison_table_and_insights_break_ties_in_opposite_order(spark, catalog):
    ledger = make_ledger(
        spark, [deal(region=name, sale_price=100, buy_price=90) for name in "AB"]
    )
    lines = ["units", "revenue", "purchase_cost", "gross_profit"]
    statement_df = ledger.statement(lines, [ACCOUNTING])
    region_entries = ledger.region_entries()

    ranked_df = compare.find_best_and_worst_regions(
        statement_df, region_entries, catalog.only("purchase_cost"), JANUARY
    )
    assert (
        collect_sorted_rows(ranked_df, "best_region", "worst_region")
        == [("B", "A")] * 3
    )
    gaps_df = compare.share_gaps(
        statement_df, region_entries, JANUARY, ["gross_profit"]
    )
    assert collect_sorted_rows(
        gaps_df, "best_region", "worst_region", "gap_points"
    ) == [("A", "B", 0)]


def test_region_without_revenue_is_ranked_by_amount_but_not_by_share(spark):
    ledger = make_ledger(
        spark, [deal(region="A", sale_price=30), deal(region="B", buy_price=10)]
    )
    statement_df = ledger.statement(["units", "revenue", "gross_profit"], [ACCOUNTING])
    inputs = statement_df, ledger.region_entries(), JANUARY, ["gross_profit"]
    assert compare.share_gaps(*inputs).isEmpty()
    assert collect_sorted_rows(
        compare.amount_gaps(*inputs), "best_region", "gap_pct"
    ) == [("A", 400)]


def test_insight_wording_differs_for_income_and_cost_lines(spark, catalog):
    deals = [
        deal(region="A", sale_price=1000, buy_price=800, alarms_acc=30),
        deal(region="B", sale_price=1000, buy_price=812, alarms_acc=18),
    ]
    ledger = make_ledger(spark, deals)
    lines = ["gross_profit", "alarms", "contribution_margin"]
    statement_df = ledger.statement(["units", "revenue", *lines], [ACCOUNTING])
    gaps_df = compare.share_gaps(statement_df, ledger.region_entries(), JANUARY, lines)
    assert collect_sorted_rows(
        compare.format_share_gaps(gaps_df, catalog),
        "headline",
        "best_text",
        "worst_text",
    ) == [
        ("A is ahead of B by +1.2pp", "20.0%", "18.8%"),
        ("A is ahead of B by 0.0pp", "17.0%", "17.0%"),
        ("B is more efficient than A by +1.2pp", "-1.8%", "-3.0%"),
    ]


def test_period_drill_excludes_zero_rows_and_homes_that_net_to_zero(spark):
    deals = [
        deal(1, "SOUTH", "2024-02-01", holding_admin_acc=5, sale_price=100),
        deal(1, "EAST", "2024-01-01", holding_admin_acc=0, sale_price=200),
        deal(1, "NORTH", "2024-03-01", holding_admin_acc=1, sale_price=25),
        deal(1, "NORTH", "2024-03-02", holding_admin_acc=2, sale_price=25),
        deal(2, holding_admin_acc=4),
        deal(2, holding_admin_acc=-4),
    ]
    homes_df = drill.drill_homes(
        admin_facts(spark, deals), "holding_admin", "cost", "Total"
    )
    assert collect_sorted_rows(
        homes_df, "entity_id", "region", "months", "value", "revenue"
    ) == [(1, "SOUTH", [("2024-02", 1), ("2024-03", 2)], -8, 150)]
    formatted_months = homes_df.select(
        drill.format_months_full(), drill.format_months_compact()
    ).first()
    assert formatted_months == ("2024-02,2024-03,2024-03", "2024-02, 2024-03 ×2")


def test_skewed_entity_id_has_one_entry_per_distinct_month(spark):
    constant_columns = (
        "'accounting' AS view",
        "7L AS entity_id",
        "'NORTH' AS region",
        "1.00 AS revenue",
    )
    facts_df = spark.range(200_000).selectExpr(
        *constant_columns, "concat('2024-0', id % 2 + 1) AS month"
    )
    homes_df = drill.drill_homes(facts_df, "revenue", "income", "Total")
    assert homes_df.select(drill.format_months_compact()).first() == (
        "2024-01 ×100000, 2024-02 ×100000",
    )


def test_shares_are_zero_when_cell_nets_to_zero(spark):
    facts_df = admin_facts(
        spark, [deal(None, holding_admin_acc=5), deal(2, holding_admin_acc=-5)]
    )
    items_df = drill.drill_months(facts_df, "holding_admin", "cost", "NORTH")
    columns = ["rank", "entity_id", "pct_of_line", "pct_of_own_revenue", "wrong_sign"]
    assert collect_sorted_rows(items_df, *columns) == [
        (1, 2, 0, None, True),
        (2, None, 0, None, False),
    ]


def test_top_five_share_can_exceed_100_percent(spark, catalog):
    costs = [100, 50, 40, 30, 20, -10, 0]
    facts_df = admin_facts(
        spark, [deal(n, holding_admin_acc=cost) for n, cost in enumerate(costs)]
    )
    summary_df = concentration.summarise_months(facts_df, catalog.only("holding_admin"))
    expected = (6, -230, pytest.approx(100 * 240 / 230), 1, 10)
    assert (
        collect_sorted_rows(summary_df, *concentration.SUMMARY_COLUMNS)
        == [expected] * 2
    )


@pytest.mark.parametrize("regions", ["AAAAAAA", "ABABABA", "AAABBCD", "ABCDEFG"])
def test_top_five_merges_across_regions_and_breaks_ties_by_lowest_id(
    spark, catalog, regions
):
    costs = {1: 90, 2: 80, 3: 70, 4: 60, None: 50, 6: 50, 5: -50}
    deals = [
        deal(entity_id, region, holding_admin_acc=costs[entity_id])
        for entity_id, region in zip(costs, regions)
    ]
    summary_df = concentration.summarise_months(
        admin_facts(spark, deals), catalog.only("holding_admin")
    )
    expected = (7, -350, pytest.approx(100 * 250 / 350), 1, 50)
    assert collect_sorted_rows(
        summary_df.where("is_total"), *concentration.SUMMARY_COLUMNS
    ) == [expected]


def test_empty_catalog_produces_empty_summary(spark, catalog):
    assert concentration.summarise_months(
        admin_facts(spark, [deal()]), catalog.only()
    ).isEmpty()


def test_period_report_lists_top_twenty_homes_with_regions(spark, catalog):
    facts_df = admin_facts(
        spark, [deal(n, holding_admin_acc=-1000.5 * n) for n in range(1, 24)]
    )
    top_anomalies_df = anomalies.largest_period_anomalies(
        facts_df, catalog.only("holding_admin")
    )
    row = anomalies.period_reports(
        top_anomalies_df, catalog, ["2024-01", "2024-02"]
    ).first()
    assert (row.flagged, row.omitted, len(row.listing.splitlines())) == (23, 3, 20)
    assert row.listing.startswith(
        "1. 23 (NORTH) 23,012 MXN\n2. 22 (NORTH) 22,011 MXN\n"
    )
    assert "2024-01 → 2024-02 (2 months)" in row.report
