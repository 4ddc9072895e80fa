"""Tests for the P&L statement against manually calculated values."""

import json
import math
from datetime import date
from decimal import Decimal

import pytest

from marginbook import Ledger, Policy
from marginbook.chart import ACCOUNTING, LINES, SYNTHETIC
from marginbook.errors import MissingColumnsError, UnknownChoiceError
from marginbook.operators.regions import with_region_order
from marginbook.plans import statement as plans
from marginbook.sources.schemas import CHANGES, TRACKER
from marginbook.sources.tables import read_changes, read_tracker
from tests.building import deal, make_ledger, collect_sorted_rows, make_tracker_df


def make_price_fields(sale_price, sale_price_ex_fee, buy_price):
    return {
        "sale_price": sale_price,
        "sale_price_ex_fee": sale_price_ex_fee,
        "buy_price": buy_price,
    }


WORKED_EXAMPLE = [
    deal(
        1,
        deal_type="loan",
        remodel_booked_acc=30,
        remodel_upgrades_est="20",
        remodel_prep_acc=5,
        seller_notary_acc=10,
        seller_notary_est=12,
        holding_admin_acc=8,
        alarms_acc=3,
        int_commission_buyer_acc=6,
        financing_costs_acc=15,
        **make_price_fields(1200, 1160, 870),
    ),
    deal(
        2,
        None,
        "2024-01-31",
        deal_type="compra-venta",
        seller_notary_acc=10,
        seller_notary_est=0,
        **make_price_fields(1000, 1000, 900),
    ),
    deal(
        3,
        "SOUTH",
        "2024-01-01",
        seller_notary_acc=-4,
        **make_price_fields(800, 800, 850),
    ),
    deal(
        4, "SOUTH", "2024-03-10", deal_type="loan", **make_price_fields(500, None, 400)
    ),
    deal(5, sold=None, deal_type="loan", **make_price_fields(700, 700, 600)),
]


def test_computes_line_amounts_per_deal(spark):
    lines = [
        "fee",
        "vat",
        "remodeling",
        "transaction_costs",
        "direct_costs",
        "contribution_margin",
    ]
    assert collect_sorted_rows(
        make_ledger(spark, WORKED_EXAMPLE).facts(), "entity_id", "view", *lines
    ) == [
        (1, ACCOUNTING, 40, -40, -35, -10, -62, 213),
        (1, SYNTHETIC, 40, -40, -25, -12, -45, 230),
        (2, ACCOUNTING, 0, 0, 0, -10, -10, 90),
        (2, SYNTHETIC, 0, 0, 0, 0, 0, 100),
        (3, ACCOUNTING, 0, 0, 0, 4, 4, -46),
        (3, SYNTHETIC, 0, 0, 0, 4, 4, -46),
        (4, ACCOUNTING, 500, 0, 0, 0, 0, 100),
        (4, SYNTHETIC, 500, 0, 0, 0, 0, 100),
    ]


def test_statement_includes_totals_and_omits_months_without_sales(spark):
    statement_df = make_ledger(spark, WORKED_EXAMPLE).statement(views=[SYNTHETIC])
    assert collect_sorted_rows(
        statement_df, "region", "month", "units", "revenue", "contribution_margin"
    ) == [
        ("NORTH", "2024-01", 2, 2200, 330),
        ("SOUTH", "2024-01", 1, 800, -46),
        ("SOUTH", "2024-03", 1, 500, 100),
        ("Total", "2024-01", 3, 3000, 284),
        ("Total", "2024-03", 1, 500, 100),
    ]


def test_statement_rounds_after_aggregation_and_facts_round_per_row(spark):
    ledger = make_ledger(spark, [deal(sale_price=0.004)] * 3)
    assert {row.revenue for row in ledger.statement(["revenue"]).collect()} == {
        Decimal("0.01")
    }
    assert {row.revenue for row in ledger.facts(["revenue"]).collect()} == {0}


def test_only_missing_or_invalid_estimates_fall_back_to_booked_amount(spark):
    estimates = ["0", None, "NaN", "abc", "5"]
    deals = [
        deal(entity_id, seller_attorney_est=estimate, seller_attorney_acc=9)
        for entity_id, estimate in enumerate(estimates)
    ]
    facts_df = make_ledger(spark, deals).facts(["seller_attorney"], [SYNTHETIC])
    assert collect_sorted_rows(facts_df, "entity_id", "seller_attorney") == list(
        enumerate([0, -9, -9, -9, -5])
    )


def test_missing_optional_estimate_column_is_treated_as_null(spark):
    old_schema_df = make_tracker_df(spark, WORKED_EXAMPLE).drop("seller_notary_est")
    facts_df = Ledger.from_tracker(old_schema_df).facts(["seller_notary"], [SYNTHETIC])
    assert collect_sorted_rows(facts_df, "entity_id", "seller_notary") == [
        (1, -10),
        (2, -10),
        (3, 4),
        (4, 0),
    ]


@pytest.mark.parametrize(
    "column", ["alarms_est", "seller_notary_acc", "remodel_kit_est", "region"]
)
def test_missing_required_column_is_named_in_error(spark, column):
    with pytest.raises(MissingColumnsError, match=column):
        Ledger.from_tracker(
            make_tracker_df(spark, WORKED_EXAMPLE).drop(column)
        ).statement()


@pytest.mark.parametrize("choice", [{"views": ["budget"]}, {"lines": ["budget"]}])
def test_rejects_unknown_views_and_lines(spark, choice):
    with pytest.raises(UnknownChoiceError, match="budget"):
        make_ledger(spark, WORKED_EXAMPLE).statement(**choice)


def test_vat_is_computed_on_margin_excluding_fee(spark):
    deals = [
        deal(1, **make_price_fields(300, 216, 100)),
        deal(2, deal_type="compra-venta"),
        deal(3, deal_type="Compra-Venta", **make_price_fields(300, 101, 100)),
        deal(4, **make_price_fields(300, 90, 100)),
        deal(5, **make_price_fields(300, math.nan, 100)),
    ]
    vat_amounts = collect_sorted_rows(
        make_ledger(spark, deals).deals, "entity_id", "vat_amount"
    )
    assert vat_amounts == [(1, 16), (2, 0), (3, Decimal("0.1379")), (4, 0), (5, None)]


def test_financing_uses_rate_effective_on_funding_date(spark):
    day_before = date(2025, 6, 30)
    effective_date = date(2025, 7, 1)
    cases = [
        ("BBVA", day_before),
        ("BBVA", effective_date),
        ("IDB", effective_date),
        (None, effective_date),
        ("IDB", None),
    ]
    deals = [
        deal(entity_id, lender=lender, funding_date=funding_date, financing_base=1000)
        for entity_id, (lender, funding_date) in enumerate(cases)
    ]
    financed_amounts = collect_sorted_rows(
        make_ledger(spark, deals).deals, "entity_id", "financed_amount"
    )
    assert financed_amounts == list(enumerate([800, 880, 850, 800, None]))


def regions_by_label(spark, sales_counts, *extra_deals):
    deals = [
        deal(region=label)
        for label, count in sales_counts.items()
        for _ in range(count)
    ]
    prepared_df = make_ledger(spark, [*deals, *extra_deals], Policy()).prepared()
    return dict(collect_sorted_rows(prepared_df, "raw_region", "region"))


def test_region_requires_fifty_sales_unless_always_shown(spark):
    unsold_deal = deal(region="B", sold=None)
    regions = regions_by_label(spark, {"A": 50, "B": 49, "GUANAJUATO": 1}, unsold_deal)
    assert regions == {"A": "A", "B": "Other", "GUANAJUATO": "GUANAJUATO"}


def test_null_region_maps_to_default_without_counting_toward_threshold(spark):
    assert set(regions_by_label(spark, {"EDO MEX": 10, None: 100}).values()) == {
        "Other"
    }
    assert regions_by_label(spark, {None: 3}) == {None: "EDO MEX"}


def test_regions_are_ordered_by_row_count_then_other_then_total(spark):
    labels = ["B"] * 2 + ["A"] * 2 + ["Total"] * 3 + ["Other"] * 9
    ledger = make_ledger(spark, [deal(region=label) for label in labels])
    assert collect_sorted_rows(
        with_region_order(ledger.region_entries()), "region_order", "region", "n_rows"
    ) == [
        (1, "Total", 3),
        (2, "A", 2),
        (3, "B", 2),
        (4, "Other", 9),
        (5, "Total", 16),
    ]


def test_nested_json_matches_flat_statement(spark, awkward):
    flattened_rows = [
        (row.view, row.region, row.is_total, month, *(values[line] for line in LINES))
        for row in plans.pnl_nested(spark, awkward).collect()
        for month, values in json.loads(row.months).items()
    ]
    assert sorted(flattened_rows) == collect_sorted_rows(
        plans.pnl_both_views(spark, awkward)
    )


def test_declared_schemas_and_lines_match_source_tables(spark, small, catalog):
    assert read_tracker(spark, small).schema == TRACKER
    assert read_changes(spark, small).schema == CHANGES
    assert tuple(catalog.names) == LINES
