"""Hand-computed tests for credit notes, tenfold errors, wrong-sign spikes, losses and sell-through."""

from dataclasses import replace
from datetime import date
from fractions import Fraction

import pytest

from marginbook.catalog import LineCatalog
from marginbook.chart import ACCOUNTING
from marginbook.operators.anomalies import find_anomalies
from marginbook.operators.credit_notes import match_credit_notes
from marginbook.operators.inventory import sell_through
from marginbook.operators.segments import LOSS_CAUSES, losses_by_cause
from marginbook.operators.slips import find_wrong_sign_spikes, find_tenfold_errors
from tests.building import deal, make_ledger, collect_sorted_rows


def test_invoice_is_reversed_at_most_once_and_null_ids_never_match(spark):
    rows = [deal(1, sold=day, sale_price=5) for day in ("2024-01-10", "2024-01-20")]
    rows += [
        deal(1, sold=f"2024-{month}-25", sale_price=-5) for month in ("01", "02", "03")
    ]
    rows += [deal(1, sale_price=6), deal(None, sale_price=7), deal(None, sale_price=-7)]
    matches_df = match_credit_notes(make_ledger(spark, rows).prepared())
    assert collect_sorted_rows(
        matches_df, "entity_id", "note_no", "invoice_date", "status"
    ) == [
        (1, 1, date(2024, 1, 10), "same_cell"),
        (1, 2, date(2024, 1, 20), "other_cell"),
        (1, 3, None, "unmatched"),
        (None, 1, None, "unmatched"),
    ]


def test_tenfold_errors_are_detected_in_both_directions_for_positive_amounts_only(
    spark,
):
    pairs = [
        (100, 1000),
        (1100, 100),
        (100, 300),
        (100, 10000),
        (0, 0),
        (-100, -1000),
        (None, 9),
    ]
    rows = [deal(alarms_est=estimate, alarms_acc=booked) for estimate, booked in pairs]
    errors_df = find_tenfold_errors(make_ledger(spark, rows).prepared())
    assert collect_sorted_rows(errors_df, "larger", "excess") == [
        ("booked", 900),
        ("estimate", 990),
    ]


def test_wrong_sign_spike_is_detected_against_baseline_rate(spark):
    rows = [
        deal(sold=f"2024-{month}-01", alarms_acc=-1 if i < n_wrong_sign else 1)
        for month, n_wrong_sign in {"01": 1, "02": 2, "03": 30, "04": 0}.items()
        for i in range(100)
    ]
    monthly_df = find_wrong_sign_spikes(make_ledger(spark, rows).sold())
    assert collect_sorted_rows(monthly_df.where("is_burst"), "month", "usual_rate") == [
        ("2024-03", 4 / 302)
    ]


def test_loss_is_attributed_to_first_negative_profit_line(spark):
    prices = {"sale_price": 100, "buy_price": 90}
    rows = [
        deal(sale_price=100, buy_price=101, alarms_acc=1),
        deal(**prices, alarms_acc=13),
        deal(**prices, alarms_acc=10, financing_costs_acc=4),
        deal(**prices, alarms_acc=10),
        deal(sale_price=-100, buy_price=-90),
    ]
    facts_df = make_ledger(spark, rows).facts(
        ["revenue", *LOSS_CAUSES.values()], [ACCOUNTING]
    )
    losses = collect_sorted_rows(losses_by_cause(facts_df), "cause", "loss")
    assert losses == [("direct_costs", -3), ("financing", -4), ("price", -2)]


def test_unsold_inventory_lowers_sell_through_rate(spark):
    def make_home(purchase_date, sale_date):
        return deal(
            sold=sale_date, purchase_deed_date=date.fromisoformat(purchase_date)
        )

    rows = [
        make_home("2024-01-01", sale_date)
        for sale_date in ("2024-01-30", "2024-01-31", "2024-04-10", None)
    ]
    rows += [
        make_home("2024-04-01", None),
        make_home("2024-03-01", "2024-02-01"),
        deal(),
    ]
    curve_df = sell_through(make_ledger(spark, rows).all_deals())
    days, home_counts, shares = zip(
        *collect_sorted_rows(curve_df, "within_days", "homes", "sold_share"),
        strict=True,
    )
    assert (days, home_counts) == ((30, 60, 120), (5, 3, 2))
    unsold_shares = [Fraction(7, 9), Fraction(14, 27), Fraction(14, 81)]
    assert shares == pytest.approx([float(1 - share) for share in unsold_shares])


@pytest.mark.parametrize(
    ("expected_sign", "suspects"), [("cost", {2, 3}), ("income", {1, 2, 3})]
)
def test_prefiltering_deals_preserves_all_wrong_sign_anomalies(
    spark, catalog, expected_sign, suspects
):
    (entry,) = catalog.only("remodeling")
    audit_catalog = LineCatalog([replace(entry, expected_sign=expected_sign)])
    rows = [
        deal(1, remodel_prep_acc=1),
        deal(2, remodel_kit_est=" -2e1 ", remodel_prep_acc=1),
        deal(3, remodel_booked_acc=-1, remodel_paint_est="4"),
        deal(4, alarms_acc=-1),
    ]
    ledger = make_ledger(spark, rows)
    facts_df = ledger.suspect_facts(audit_catalog)
    assert {row.entity_id for row in facts_df.select("entity_id").collect()} == suspects
    expected_df = find_anomalies(ledger.facts(["revenue", "remodeling"]), audit_catalog)
    assert (
        collect_sorted_rows(find_anomalies(facts_df, audit_catalog))
        == collect_sorted_rows(expected_df)
        != []
    )
