"""Test reports on small synthetic datasets against hand-calculated results.

A deal with only a sale price has that price as its margin. Under the default policy, datasets
this small map to three regions: the always-shown region, the default for null labels, and Other.
"""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from marginbook.plans import (
    analysis,
    changes,
    drill,
    models,
    quality,
    requests,
    sampling,
    statement,
    tracker,
)
from marginbook.sources.schemas import CHANGES, TRACKER
from tests.building import (
    make_arrow_table,
    make_change,
    deal,
    make_deletion,
    collect_sorted_rows,
)

SHOWN = "GUANAJUATO"
DEFAULT = "EDO MEX"
RARE = "seldom seen"
ACCOUNTING_FILTER = "view = 'accounting'"
REQUESTS = """
    request_id long, kind string, view_name string, region string, regions array<string>,
    period_mode string, period_year int, from_month string, to_month string, changed_bound string,
    metric string, line string, drill_month string"""


@pytest.fixture
def source(spark, folder):
    """Return a function that writes the source tables as Parquet and returns their directory."""

    def write_tables(deals, change_events=(), report_requests=(), terms=()):
        term_schema = StructType.fromDDL(
            "custom_line string, term_line string, factor int"
        )
        tables = {
            "deal_tracker": (deals, TRACKER),
            "tracker_changes": (change_events, CHANGES),
            "report_requests": (report_requests, StructType.fromDDL(REQUESTS)),
            "custom_terms": (
                (dict(zip(term_schema.names, term)) for term in terms),
                term_schema,
            ),
        }
        for name, (rows, schema) in tables.items():
            pq.write_table(make_arrow_table(rows, schema), f"{folder}/{name}.parquet")
        return folder

    return write_tables


def sale(price, month="2024-01", region=SHOWN, home=1, **fields):
    return deal(home, region, f"{month}-15", sale_price=price, **fields)


def comparison(request_id, regions, **options):
    return {
        "request_id": request_id,
        "kind": "comparison",
        "regions": regions,
        **options,
    }


def test_margin_bridge(spark, source):
    prior_year_deals = [
        sale(10, "2023-01"),
        sale(30, "2023-01"),
        *[sale(5, "2023-01", None)] * 2,
    ]
    bridge_df = analysis.margin_bridge(
        spark, source([*prior_year_deals, sale(50), sale(7, region=RARE)])
    )
    assert collect_sorted_rows(
        bridge_df.where(ACCOUNTING_FILTER).drop("view", "month")
    ) == [
        (DEFAULT, -10, -5, -5, 0),
        (SHOWN, 10, -20, 0, 30),
        ("Other", 7, 0, 7, 0),
    ]


def test_statement_trend_uses_calendar_month_windows(spark, source):
    deals = [
        sale(1, "2023-01"),
        sale(2, "2023-02"),
        sale(4, "2023-12"),
        sale(8, "2024-01"),
    ]
    trend_df = analysis.statement_trend(spark, source(deals))
    revenue_df = trend_df.where(
        f"{ACCOUNTING_FILTER} AND is_total AND line = 'revenue'"
    )
    assert collect_sorted_rows(
        revenue_df.drop("view", "region", "is_total", "line")
    ) == [
        ("2023-01", 1, None, None, 1, 1),
        ("2023-02", 2, 1, None, 3, 3),
        ("2023-12", 4, None, None, 7, 7),
        ("2024-01", 8, 4, 1, 8, 14),
    ]


def test_inventory_rollforward(spark, source):
    def make_purchase(price, sale_date):
        return deal(
            1, SHOWN, sale_date, buy_price=price, purchase_deed_date=date(2024, 1, 10)
        )

    deals = [
        make_purchase(100, "2024-03-05"),
        make_purchase(50, None),
        make_purchase(999, "2024-01-09"),
    ]
    assert collect_sorted_rows(
        analysis.inventory_rollforward(spark, source(deals)).drop("region")
    ) == [
        ("2024-01", 0, 2, 0, 2, 150),
        ("2024-02", 2, 0, 0, 2, 150),
        ("2024-03", 2, 0, 1, 1, 50),
    ]


def test_milestone_durations(spark, source):
    promise_date = date(2023, 6, 1)
    deed_dates = (promise_date + timedelta(days) for days in (10, 1, 3, 2, -1))
    deals = [
        sale(1, purchase_promise_date=promise_date, purchase_deed_date=day)
        for day in deed_dates
    ]
    durations_df = analysis.milestone_durations(spark, source(deals))
    assert collect_sorted_rows(durations_df) == [
        (SHOWN, 2024, "buying", 4, 1, 4, 2, 10)
    ]


def test_margin_deciles_with_four_deals(spark, source):
    deciles_df = analysis.margin_deciles(spark, source(map(sale, [5, -4, 10, 5])))
    assert collect_sorted_rows(
        deciles_df.where(ACCOUNTING_FILTER),
        "decile",
        "loss_deals",
        "margin",
        "cumulative_share",
    ) == [
        (1, 0, 10, 10 / 16),
        (3, 0, 5, 15 / 16),
        (6, 0, 5, 20 / 16),
        (8, 1, -4, 1),
    ]


def test_audit_sample_is_weighted_by_cost(spark, source):
    deals = [sale(0, home=None, alarms_acc=-3), sale(0, alarms_acc=1), sale(0, home=2)]
    sampled_rows = collect_sorted_rows(
        sampling.audit_sample(spark, source(deals)), "draw", "entity_id"
    )
    assert sampled_rows == [(draw, 1 if draw <= 25 else None) for draw in range(1, 101)]


def test_statement_as_of_excludes_changes_arriving_after_cutoff(spark, source):
    change_events = [
        make_change(1, 0, sale(20)),
        make_change(2, 1, sale(30, "2024-02"), delay=30),
    ]
    snapshots_df = changes.statement_as_of(
        spark, source([sale(10)], change_events)
    ).where(ACCOUNTING_FILTER)
    assert collect_sorted_rows(snapshots_df, "as_of", "month", "units", "revenue") == [
        ("2026-08", "2024-01", 1, 20),
        ("2026-09", "2024-02", 1, 30),
    ]


def test_restatement_report(spark, source):
    deals = [sale(10), sale(5, "2024-02", home=2)]
    change_events = [
        make_change(1, 0, sale(12)),
        make_change(2, 0, sale(5, "2024-03", home=2)),
    ]
    restatement_df = changes.restatement_report(spark, source(deals, change_events))
    revenue_df = restatement_df.where(
        f"{ACCOUNTING_FILTER} AND is_total AND line = 'revenue'"
    )
    assert collect_sorted_rows(
        revenue_df, "month", "status", "old_value", "new_value", "difference"
    ) == [
        ("2024-01", "changed", 10, 12, 2),
        ("2024-02", "removed", 5, None, -5),
        ("2024-03", "added", None, 5, 5),
    ]


def test_restatement_drill_classifies_every_cause(spark, source):
    deals_at_threshold = [sale(1, region="NORTH", home=None)] * 49 + [
        sale(3, region="NORTH", home=3)
    ]
    other_deals = [
        sale(10),
        sale(5, home=2),
        sale(9, region=RARE, home=None),
        sale(6, home=5),
    ]
    change_events = [
        make_change(1, 0, sale(12)),
        make_change(2, 0, sale(5, "2024-02", home=2)),
        make_deletion(3, 0, 3),
        make_change(4, 0, sale(7, home=4)),
        make_change(5, 0, sale(6, home=5, lender="no effect")),
    ]
    drill_df = changes.restatement_drill(
        spark, source(deals_at_threshold + other_deals, change_events)
    ).where(ACCOUNTING_FILTER)
    assert collect_sorted_rows(
        drill_df.drop("view", "direct_costs_change", "margin_change")
    ) == [
        (SHOWN, "2024-01", 1, "revised", 1, 1, 2),
        (SHOWN, "2024-01", 2, "moved", 1, 0, -5),
        (SHOWN, "2024-01", 4, "added", 0, 1, 7),
        (SHOWN, "2024-02", 2, "moved", 0, 1, 5),
        ("NORTH", "2024-01", 3, "removed", 1, 0, -3),
        ("NORTH", "2024-01", None, "relabelled", 49, 0, -49),
        ("Other", "2024-01", None, "relabelled", 1, 50, 49),
    ]


def test_custom_lines_resolve_nested_definitions_and_flag_invalid_ones(spark, source):
    terms = [
        *[("twice", "net", 1), ("twice", "net", 1), ("twice", "units", -1)],
        *[("net", "revenue", 1), ("net", "alarms", 1), ("revenue", "alarms", -1)],
        *[
            ("loop", "loop", 1),
            ("loop", "loop", -1),
            ("typo", "Revenue", 1),
            ("above", "typo", 1),
        ],
    ]
    lines_df = statement.custom_line_statement(
        spark, source([sale(10, alarms_acc=3)], terms=terms)
    )
    total_df = lines_df.where(f"{ACCOUNTING_FILTER} AND is_total")
    assert collect_sorted_rows(
        total_df, "custom_line", "resolved", "depth", "value"
    ) == [
        ("above", False, None, None),
        ("loop", False, None, None),
        ("net", True, 1, 7),
        ("revenue", True, 1, 3),
        ("twice", True, 2, 13),
        ("typo", False, None, None),
    ]


def test_extreme_outlier_masks_smaller_outlier_in_first_iteration(spark, source):
    costs = [500, 5, *[1] * 20]
    deals = [sale(100, home=home, alarms_acc=cost) for home, cost in enumerate(costs)]
    outliers_df = models.cost_outliers_clipped(spark, source(deals))
    assert collect_sorted_rows(
        outliers_df, "entity_id", "line", "cost_share", "removed_in_round"
    ) == [
        (0, "security", -5, 1),
        (1, "security", -0.05, 2),
    ]


def test_region_month_effects_on_balanced_data(spark, source):
    deals = [
        sale(10),
        sale(14, "2024-02"),
        sale(2, region=None),
        sale(6, "2024-02", None),
    ]
    effects_df = models.region_month_effects(spark, source(deals)).where(
        ACCOUNTING_FILTER
    )
    assert collect_sorted_rows(effects_df, "level", "overall_mean", "effect") == [
        ("2024-01", 8, pytest.approx(-2)),
        ("2024-02", 8, pytest.approx(2)),
        (DEFAULT, 8, pytest.approx(-4)),
        (SHOWN, 8, pytest.approx(4)),
    ]


def test_comparisons_rank_only_selected_regions(spark, source):
    deals = [sale(30), sale(10), sale(25, region=None), sale(1, region=RARE)]
    regions = [DEFAULT, SHOWN, SHOWN, None, "unknown"]
    report_requests = [
        comparison(1, regions),
        comparison(2, regions, metric="per_unit"),
        comparison(3, []),
    ]
    result_df = requests.answer_comparison_requests(
        spark, source(deals, report_requests=report_requests)
    )
    assert collect_sorted_rows(
        result_df.where("line = 'revenue'").drop("is_total", "line")
    ) == [
        *[(1, DEFAULT, 25, "worst"), (1, SHOWN, 40, "best"), (1, "Total", 66, None)],
        *[(2, DEFAULT, 25, "best"), (2, SHOWN, 20, "worst"), (2, "Total", 16.5, None)],
        (3, "Total", 66, None),
    ]


def test_insights_handle_ties_single_region_and_zero_revenue(spark, source):
    deals = [sale(50, buy_price=25)] * 2 + [sale(10, region=None, buy_price=5)]
    deals += [
        sale(8, region=RARE, buy_price=6),
        *[sale(0, region="NORTH", buy_price=1)] * 50,
    ]
    region_filters = [None, [DEFAULT, SHOWN], [SHOWN], [SHOWN, "NORTH"]]
    report_requests = [
        comparison(i, regions) for i, regions in enumerate(region_filters)
    ]
    result_df = requests.answer_insight_requests(
        spark, source(deals, report_requests=report_requests)
    )
    assert collect_sorted_rows(
        result_df.where("line = 'gross_profit'").drop("line")
    ) == [
        (0, SHOWN, 0.5, "Other", 0.25, 25, 3),
        (1, SHOWN, 0.5, DEFAULT, 0.5, 0, 2),
    ]


def test_formatted_drill_list_rounds_half_away_from_zero_and_preserves_signs(
    spark, source
):
    amounts = [(100, 2000.5), (0, -1.5), (1_000_000, 0.4), (1200, 0.6)]
    deals = [
        sale(price, home=i, alarms_acc=cost) for i, (price, cost) in enumerate(amounts)
    ]
    items_df = drill.drill_list_formatted(spark, source(deals))
    costs_df = items_df.where(
        "line = 'direct_costs' AND is_total AND period = 'last_3'"
    )
    assert collect_sorted_rows(costs_df.select("rank", *costs_df.columns[-5:])) == [
        (1, "-2,001", "100", "-2000.5%", "100.0%", False),
        (2, "2", "—", "—", "-0.1%", True),
        (3, "-1", "1,200", "-0.1%", "0.0%", False),
        (4, "0", "1,000,000", "-0.0%", "0.0%", False),
    ]


def test_constant_sales_give_flat_forecast_and_zero_anomaly_scores(spark, source):
    folder = source(
        [sale(10, f"2024-{month:02d}", home=month) for month in range(1, 7)]
    )
    revenue_df = models.statement_forecast(spark, folder, 2).where(
        "is_total AND line = 'revenue'"
    )
    assert collect_sorted_rows(revenue_df, "month", "forecast") == [
        ("2024-06", 10),
        ("2024-07", 10),
    ]
    scores = collect_sorted_rows(
        models.unusual_deal_scores(spark, folder), "rank", "entity_id", "score"
    )
    assert scores == [(home, home, pytest.approx(0, abs=1e-3)) for home in range(1, 7)]


def test_literal_braces_in_sql_are_not_treated_as_table_placeholders(spark, source):
    sql = r"SELECT region FROM {deal_tracker} WHERE region RLIKE '[A-Z]{3}\\p{Lu}' -- {"
    folder = source([sale(1), sale(1, region=RARE)])
    assert collect_sorted_rows(tracker.source_scan(spark, folder, sql)) == [(SHOWN,)]


def test_statement_requests_default_to_total_and_return_null_for_unknown_region(
    spark, source
):
    overrides = [
        {},
        {"region": SHOWN},
        {"region": "nowhere"},
        {"view_name": "Synthetic"},
    ]
    report_requests = [
        {"request_id": i, "kind": "statement", **options}
        for i, options in enumerate(overrides)
    ]
    deals = [sale(100, buy_price=75), sale(300, region=None, buy_price=125)]
    result_df = requests.answer_statement_requests(
        spark, source(deals, report_requests=report_requests)
    )
    assert collect_sorted_rows(
        result_df.where("line = 'gross_profit'").drop("line")
    ) == [
        (0, "2024-01", 200, 0.5),
        (1, "2024-01", 25, 0.25),
        (2, "2024-01", None, None),
    ]


def test_statement_grid_shows_latest_year_and_keeps_regions_without_sales(
    spark, source
):
    deals = [sale(1, "2023-02", None), sale(2, "2024-01"), sale(0, "2024-03")]
    grid_df = statement.statement_grid(spark, source(deals)).where(
        f"{ACCOUNTING_FILTER} AND line = 'revenue'"
    )
    assert collect_sorted_rows(grid_df, "region", "year", "m01", "m02", "m03") == [
        (DEFAULT, 2024, None, None, None),
        (SHOWN, 2024, 2, None, 0),
        ("Total", 2024, 2, None, 0),
    ]


def test_view_variance_reports_estimated_cost_and_dependent_lines(spark, source):
    variance_df = analysis.view_variance(
        spark, source([sale(10, alarms_acc=10, alarms_est=4)])
    )
    assert collect_sorted_rows(
        variance_df.where("is_total"), "line", "difference", "relative_difference"
    ) == [
        ("alarms", 6, 0.6),
        ("contribution_margin", 6, None),
        ("direct_costs", 6, 0.6),
        ("security", 6, 0.6),
        ("unlevered_profit", 6, None),
    ]


def test_view_variance_ranks_deals_by_gap_and_reports_cost_driver(spark, source):
    deals = [
        sale(50, home=1, alarms_est=3, holding_admin_est=3),
        sale(50, home=2, remodel_booked_acc=9, alarms_est=1),
        sale(50, home=3, alarms_acc=2, holding_admin_est=2),
    ]
    top_deals_df = analysis.view_variance_top_deals(spark, source(deals))
    assert collect_sorted_rows(
        top_deals_df, "rank", "entity_id", "accounting_margin", "gap", "driver"
    ) == [
        (1, 2, 41, 8, "remodeling"),
        (2, 1, 50, -6, "holding"),
    ]


def test_calendar_rollup_sums_rounded_monthly_values(spark, source):
    deals = [
        sale(10, month, buy_price=0.995) for month in ("2024-01", "2024-03", "2024-04")
    ]
    rollup_df = analysis.calendar_rollup(spark, source(deals))
    costs_df = rollup_df.where(
        f"{ACCOUNTING_FILTER} AND is_total AND line = 'purchase_cost'"
    )
    assert collect_sorted_rows(costs_df, "period", "amount", "n_months", "share") == [
        ("2024", -3, 3, -0.1),
        ("2024-Q1", -2, 2, -0.1),
        ("2024-Q2", -1, 1, -0.1),
    ]


def test_vat_applies_per_deal_margin_without_offsetting_losses(spark, source):
    deals = [
        sale(1, sale_price_ex_fee=216, buy_price=100),
        sale(1, sale_price_ex_fee=216, buy_price=100, deal_type="compra-venta"),
        *[sale(1, sale_price_ex_fee=216)] * 2,
        *[sale(1, sale_price_ex_fee=price, buy_price=100) for price in (0, 50, 100)],
    ]
    expected = (SHOWN, "2024-01", 1, 2, 3, 1, 116, 16)
    assert collect_sorted_rows(analysis.vat_by_month(spark, source(deals))) == [
        expected
    ]


def test_loans_use_lender_rate_effective_on_funding_date(spark, source):
    def make_loan(lender, month_day, **fields):
        return deal(
            lender=lender,
            funding_date=date(2025, *month_day),
            financing_base=100,
            **fields,
        )

    deals = [
        make_loan("BBVA", (6, 30), financing_costs_acc=20),
        make_loan("BBVA", (7, 1), financing_costs_acc=44),
        make_loan("BBVA", (7, 2), sold=None),
        make_loan(None, (7, 1)),
        deal(lender="IDB", financing_base=100),
    ]
    assert collect_sorted_rows(analysis.financing_by_lender(spark, source(deals))) == [
        ("BBVA", "2025-06", 1, 80, 0, 20, 0.25),
        ("BBVA", "2025-07", 2, 176, 88, 44, 0.25),
        (None, "2025-07", 1, 80, 0, 0, 0),
    ]


def test_overbooked_commission_does_not_offset_shortfall(spark, source):
    expected_commissions = {
        "int_commission_buyer_infra": 7,
        "int_commission_buyer_est": 9,
    }
    deals = [
        sale(1, int_commission_buyer_acc=booked, **expected_commissions)
        for booked in (None, 5, 9, 30)
    ]
    gaps_df = analysis.buyer_commission_gap(spark, source(deals))
    assert collect_sorted_rows(gaps_df) == [(SHOWN, "2024-01", 36, 44, 2, 13)]


def test_inventory_aging_is_computed_as_of_latest_invoice_date(spark, source):
    def make_unsold_deal(age_days, region=SHOWN):
        purchase_date = date(2024, 1, 15) - timedelta(age_days)
        return deal(2, region, None, purchase_deed_date=purchase_date, buy_price=10)

    deals = [
        sale(1),
        *map(make_unsold_deal, (-1, 0, 89, 90, 364, 365)),
        make_unsold_deal(0, None),
    ]
    assert collect_sorted_rows(
        analysis.inventory_aging(spark, source(deals)).drop("financed_amount")
    ) == [
        (SHOWN, "0-89", 2, 20),
        (SHOWN, "180-364", 1, 10),
        (SHOWN, "365+", 1, 10),
        (SHOWN, "90-179", 1, 10),
        (SHOWN, "unknown", 1, 10),
        ("Other", "0-89", 1, 10),
    ]


def test_coercion_audit_counts_null_unparseable_zero_and_signed_amounts(spark, source):
    raw_amounts = [
        None,
        "",
        "1,250.00",
        "1e14",
        "0.00004",
        " -2 ",
        "-0.00005",
        "+1.5E2",
    ]
    audit_df = quality.amount_coercion_audit(
        spark, source([deal(remodel_kit_est=raw) for raw in raw_amounts])
    )
    kit_df = audit_df.where("column_name = 'remodel_kit_est'").drop("column_name")
    assert (audit_df.count(), collect_sorted_rows(kit_df)) == (
        48,
        [(1, 3, 1, 2, 1, 147.9999)],
    )


def test_zero_estimate_is_used_and_invalid_estimate_falls_back_to_booked_amount(
    spark, source
):
    deals = [
        deal(seller_attorney_est="0", seller_attorney_acc=1, alarms_acc=2),
        deal(seller_attorney_est="N/A", seller_attorney_acc=4, alarms_acc=-8),
        deal(),
    ]
    coverage_df = quality.estimate_fallback_coverage(spark, source(deals))
    assert collect_sorted_rows(coverage_df.where("neither_rows < 3").drop("month")) == [
        ("alarms", 0, 2, 1, -6, False),
        ("seller_attorney", 1, 1, 1, 4, True),
    ]


def test_source_subtotal_check_allows_one_cent_tolerance(spark, source):
    components = {"remodel_booked_acc": 7, "remodel_prep_acc": 3}
    deals = [
        deal(acc_total_remodel=total, **components) for total in (None, 10, 10.01, 8)
    ]
    check_df = quality.source_subtotal_check(spark, source(deals))
    assert collect_sorted_rows(check_df) == [
        ("acc_total_remodel", "2024-01", 3, 1, -1.99, 2)
    ]


def test_duplicate_entities_are_classified_as_copy_credited_or_reinvoiced(
    spark, source
):
    deals = [sale(5, home=home) for home in (1, 1, 2, 3, 4, None, None)]
    deals += [sale(-5, home=2), sale(7, "2024-03", None, home=3)]
    assert collect_sorted_rows(quality.repeated_entity_audit(spark, source(deals))) == [
        (1, 2, 1, 1, "2024-01", "2024-01", 10, 10, "copy"),
        (2, 2, 2, 1, "2024-01", "2024-01", 0, 0, "credited"),
        (3, 2, 2, 2, "2024-01", "2024-03", 12, 12, "reinvoiced"),
    ]


def test_line_hierarchy_check_reports_subtotal_rounding_difference(spark, source):
    deals = [sale(1, holding_admin_acc=1.004, holding_cleaning_acc=2.004)]
    check_df = quality.line_hierarchy_check(spark, source(deals)).where(
        f"{ACCOUNTING_FILTER} AND is_total"
    )
    mismatches_df = check_df.where("difference != 0").drop(
        "view", "region", "is_total", "month"
    )
    assert collect_sorted_rows(mismatches_df) == [("holding", 4, -3, -3.01, -0.01)]


def test_reconciliation_reports_accumulated_fact_rounding_difference(spark, source):
    reconciliation_df = quality.facts_statement_reconciliation(
        spark, source([sale(1, buy_price=0.004)] * 5)
    )
    costs_df = reconciliation_df.where(
        f"{ACCOUNTING_FILTER} AND is_total AND line IN ('revenue', 'purchase_cost')"
    )
    rows = collect_sorted_rows(
        costs_df, "line", "value", "facts_sum", "difference", "fact_rows"
    )
    assert rows == [("purchase_cost", -0.02, 0, -0.02, 5)]


def test_deal_history_orders_versions_by_event_time_not_arrival_time(spark, source):
    first_change = make_change(7, 0, sale(1))
    late_change = make_change(9, 1, sale(float("nan")), delay=30)
    change_events = [
        first_change,
        first_change,
        make_deletion(8, 2, 1),
        late_change,
        make_change(5, 0, sale(3, home=2)),
    ]
    history_df = changes.deal_history(spark, source([], change_events))
    columns = [
        "entity_id",
        "version",
        "change_id",
        "valid_to",
        "is_current",
        "sale_price",
    ]
    assert collect_sorted_rows(history_df, *columns) == [
        (1, 1, 7, late_change["changed_at"], False, 1),
        (1, 2, 9, late_change["changed_at"] + timedelta(1), False, None),
        (1, 3, 8, None, False, None),
        (2, 1, 5, None, True, 3),
    ]


def test_region_moves_out_of_other_at_fifty_sale_threshold(spark, source):
    deals = [
        *[sale(1, region=RARE)] * 49,
        sale(1, home=2),
        sale(1, region="calm", home=3),
    ]
    change_events = [make_change(1, 0, sale(1, region=RARE, home=2))]
    assert collect_sorted_rows(
        changes.region_relabel_audit(spark, source(deals, change_events))
    ) == [
        (SHOWN, 1, 0, SHOWN, None, False),
        (RARE, 49, 50, "Other", RARE, True),
    ]
