"""Tests that pruning candidates before aggregation preserves each cell's top five items."""

import random

from marginbook.operators import concentration
from marginbook.sources.scratch import materialize
from tests.building import deal, make_ledger, collect_sorted_rows


def test_pruning_limits_candidates_despite_ties_and_preserves_aggregates(
    spark, catalog
):
    rng = random.Random(8)
    lines = catalog.only("revenue", "seller_clg", "holding_admin")
    prices = [0, 0.01, -0.01, 9.9e13, -9.9e13]
    deals = [
        deal(10**10 + n, sale_price=rng.randint(-(10**6), 10**6), seller_clg_acc=1500)
        for n in range(2000)
    ]
    deals += [
        deal(
            rng.choice([None, -(2**63), -5, 0, 7, 2**63 - 1]), region, sale_price=price
        )
        for region, count in {"SOUTH": 400, "EAST": 12, "WEST": 3}.items()
        for price in rng.choices(prices, k=count)
    ]
    facts_df = materialize(make_ledger(spark, deals).facts(lines.names))

    thresholds_df = concentration._sums_and_thresholds(facts_df, lines)
    candidates_df = concentration._filter_top_candidates(facts_df, thresholds_df, lines)
    assert candidates_df.where("region = 'NORTH' AND view = 'accounting'").count() < 60
    unpruned_df = concentration._aggregate_by_region(facts_df, lines).fillna(
        0, "flagged_sum"
    )
    assert collect_sorted_rows(
        concentration._aggregate_by_region_pruned(facts_df, lines), *unpruned_df.columns
    ) == collect_sorted_rows(unpruned_df)
