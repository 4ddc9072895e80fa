"""Test models against brute-force results where an exact answer exists, otherwise on held-out deals."""

import re
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from marginbook import Ledger
from marginbook.chart import ACCOUNTING, COST_CATEGORIES, VIEWS
from marginbook.models.forecast import complete_months, forecast
from marginbook.models.outliers import MIX_LINES, score_unusual_deals
from marginbook.models.predictions import predict_remodeling, score_loss_risk
from marginbook.models.profiles import cluster_cost_profiles
from marginbook.models.region_classifier import predict_regions
from marginbook.models.regression import MARGIN_TERMS, explain_margin
from marginbook.operators.labels import cluster_labels
from marginbook.plans import models
from marginbook.plans.changes_sql import KEY_TOTALS
from marginbook.plans.shared_sql import build_query
from tests.building import deal, make_ledger, collect_sorted_rows, make_tracker_df
from tests.comparing import assert_matches_sql, run_sql

IS_RECENT = "month IN (SELECT month FROM presets WHERE preset = 'last_6')"


def query_scalar(sql, source):
    return run_sql(build_query(sql), source)[0][0].as_py()


def normalize_label(label):
    unaccented = re.sub(r"[\u0300-\u036f]", "", unicodedata.normalize("NFD", label))
    return re.sub(
        " +", " ", re.sub("[a-z]", lambda match: match[0].upper(), unaccented)
    ).strip(" ")


def within_one_typo(a, b):
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        a[prefix_len + i :] == b[prefix_len + j :] for i, j in [(1, 1), (1, 0), (0, 1)]
    )


def test_label_clusters_match_pairwise_comparison(spark):
    # Synthetic typos, plus long labels that differ only in their last characters.
    long_prefix = "lote " * 3000
    labels = ["CAÑADA"] * 3 + [
        " cañada",
        "CANADA",
        "CAÑADAS",
        "CANADAS  X",
        "CNAADA",
        "ANADA",
    ]
    labels += [
        "",
        " ",
        "A",
        "AB",
        "😀B",
        "😀😀B",
        "straße",
        "STRASSE",
        "ÅRE",
        "øre",
        None,
    ]
    labels += [
        long_prefix + "11",
        long_prefix + "12",
        long_prefix + "34",
        *("X" * n + "-ROAD" for n in range(1, 14)),
    ]

    counts = Counter(label for label in labels if label is not None)
    clusters = {label: {label} for label in counts}
    for a, b in combinations(counts, 2):
        if within_one_typo(normalize_label(a), normalize_label(b)):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    expected = []
    for label, cluster in sorted(clusters.items()):
        canonical = min(cluster, key=lambda member: (-counts[member], member))
        cluster_counts = len(cluster), sum(map(counts.get, cluster))
        expected.append((label, counts[label], canonical, *cluster_counts))

    tracker_df = make_tracker_df(spark, [deal(region=label) for label in labels])
    assert collect_sorted_rows(cluster_labels(tracker_df)) == expected


def test_only_misspelled_reporting_regions_are_remapped(spark, awkward):
    misspelled_north_sql = f"""
        SELECT 'NORTH' AS region, {KEY_TOTALS} FROM exact_facts JOIN prepared USING (row_id)
        WHERE view = 'accounting' AND raw_region IN ('north', 'NÓRTH ')"""
    assert_matches_sql(
        models.region_rescue(spark, awkward), build_query(misspelled_north_sql), awkward
    )


def test_margin_regression_matches_least_squares(spark, awkward):
    training_pdf = run_sql(
        build_query("""
            SELECT view, contribution_margin, 1 AS intercept, purchase_cost, remodeling,
                holding_days, fee > 0 AS has_fee,
                coalesce(deal_type = 'compra-venta', false) AS vat_exempt
            FROM facts JOIN deals USING (row_id)
            WHERE revenue > 0 AND purchase_cost < 0 AND holding_days IS NOT NULL"""),
        awkward,
    ).to_pandas()
    fits_pdf = (
        models.margin_drivers(spark, awkward).toPandas().set_index(["view", "term"])
    )
    terms = ["intercept", *MARGIN_TERMS]
    for view in VIEWS:
        deals_pdf = (
            training_pdf[training_pdf["view"] == view]
            .drop(columns="view")
            .astype(float)
        )
        margin = deals_pdf["contribution_margin"]
        coefficients, (residual_ss,), *_ = np.linalg.lstsq(deals_pdf[terms], margin)
        fit_pdf = fits_pdf.loc[view].loc[terms]
        assert list(fit_pdf["coefficient"]) == pytest.approx(coefficients, rel=1e-8)
        assert set(fit_pdf["deals"]) == {len(deals_pdf)}
        assert fit_pdf["r_squared"].iloc[0] == pytest.approx(
            1 - residual_ss / len(deals_pdf) / np.var(margin)
        )


@pytest.mark.parametrize(
    "fee", [lambda n: 0, lambda n: n % 2], ids=["constant", "collinear"]
)
def test_rank_deficient_fit_returns_null_coefficients(spark, fee):
    deals = [
        deal(
            sale_price=100,
            sale_price_ex_fee=100 - fee(n),
            buy_price=n + 1,
            holding_days=n * n,
            remodel_prep_acc=n % 5,
            deal_type="compra-venta" if n % 2 else "loan",
        )
        for n in range(20)
    ]
    fit_df = explain_margin(make_ledger(spark, deals).sold())
    assert set(collect_sorted_rows(fit_df, "deals", "coefficient", "r_squared")) == {
        (20, None, None)
    }


def test_loss_risk_ranks_recent_losses_and_is_calibrated(spark, medium):
    scores_df = models.loss_risk_scores(spark, medium)
    expected_sql = f"""
        SELECT f.entity_id, invoice_date, 'test' AS split, contribution_margin < 0 AS is_loss
        FROM facts f JOIN deals USING (row_id) WHERE view = 'accounting' AND {IS_RECENT}
        UNION ALL SELECT entity_id, NULL, 'unsold', NULL FROM deals WHERE invoice_date IS NULL"""
    assert_matches_sql(scores_df.drop("risk"), build_query(expected_sql), medium)

    test_pdf = scores_df.where("split = 'test'").toPandas()
    loss_scores, non_loss_scores = (
        test_pdf["risk"][test_pdf["is_loss"] == label].to_numpy()
        for label in (True, False)
    )
    assert (loss_scores[:, None] > non_loss_scores).mean() > 0.68
    historical_loss_rate = query_scalar(
        f"""SELECT avg((contribution_margin < 0)::INT) FROM facts
        WHERE view = 'accounting' AND NOT {IS_RECENT}""",
        medium,
    )
    assert test_pdf["risk"].mean() == pytest.approx(historical_loss_rate, abs=0.06)


def test_accruals_beat_median_baseline_on_recent_bookings(spark, medium):
    accruals_df = models.unbooked_cost_accruals(spark, medium)
    expected_sql = f"""
        SELECT entity_id, month, if(remodel_booked_acc IS NULL, 'accrue', 'test') AS split,
            remodel_booked_acc::DOUBLE AS booked
        FROM prepared WHERE booked IS NULL OR booked > 0 AND {IS_RECENT}"""
    assert_matches_sql(accruals_df.drop("predicted"), build_query(expected_sql), medium)

    test_pdf = accruals_df.where("split = 'test'").toPandas()
    historical_median = query_scalar(
        f"""SELECT median(remodel_booked_acc::DOUBLE) FROM prepared
        WHERE remodel_booked_acc > 0 AND NOT {IS_RECENT}""",
        medium,
    )
    median_abs_error = (test_pdf["booked"] - test_pdf["predicted"]).abs().median()
    assert (
        median_abs_error < 0.7 * (test_pdf["booked"] - historical_median).abs().median()
    )


def test_region_predictions_are_accurate_and_calibrated_on_recent_deals(spark, medium):
    predictions_df = models.missing_region_prediction(spark, medium)
    expected_sql = f"""
        SELECT entity_id, month, if(raw_region IS NULL, 'unlabelled', 'test') AS split, raw_region
        FROM prepared WHERE raw_region IS NULL OR region != 'Other' AND {IS_RECENT}"""
    assert_matches_sql(
        predictions_df.select(predictions_df.columns[:4]),
        build_query(expected_sql),
        medium,
    )

    test_pdf = predictions_df.where("split = 'test'").toPandas()
    accuracy = (test_pdf["predicted_region"] == test_pdf["raw_region"]).mean()
    assert accuracy > 0.8
    assert test_pdf["confidence"].mean() == pytest.approx(accuracy, abs=0.1)


def test_region_predictions_are_independent_of_block_size(spark, awkward):
    ledger = Ledger.open(spark, awkward)
    inputs = ledger.prepared(), ledger.months("last_6")
    expected = collect_sorted_rows(predict_regions(*inputs))
    assert all(0 < confidence <= 1 for *_, confidence in expected)
    assert collect_sorted_rows(predict_regions(*inputs, block_bytes=1500)) == expected


def test_recent_deals_in_single_partition_are_scored_in_batches(spark, monkeypatch):
    fees = {"NORTH": 100, "SOUTH": 900, "WEST": 900}
    historical_deals = [
        deal(0, name, "2023-01-05", seller_clg_acc=fee) for name, fee in fees.items()
    ] * 9
    recent_deals = [
        deal(n, "NORTH", seller_clg_acc=900 if n % 2 else 100) for n in range(40)
    ]
    prepared_df = (
        make_ledger(spark, historical_deals + recent_deals).prepared().coalesce(1)
    )
    unbatched_rows = collect_sorted_rows(predict_regions(prepared_df, ["2024-01"]))

    monkeypatch.setattr("marginbook.models.region_classifier._BATCH_DEALS", 8)
    batched_df = predict_regions(prepared_df, ["2024-01"])
    assert (
        "hashpartitioning(batch"
        in batched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(batched_df) == unbatched_rows
    assert [region for *_, region, _ in unbatched_rows] == ["NORTH", "WEST"] * 20


def test_models_return_defaults_without_training_data(spark, folder):
    ledger = make_ledger(spark, [deal(1), deal(2, None), deal(3, sold=None)])
    months = ["2024-01"]
    risks_df = score_loss_risk(ledger.all_deals(), months, f"{folder}/model")
    assert collect_sorted_rows(risks_df, "risk") == [(0.5,)] * 3
    assert (
        collect_sorted_rows(predict_remodeling(ledger.prepared(), months), "predicted")
        == [(None,)] * 2
    )
    regions_df = predict_regions(ledger.prepared(), months)
    assert (
        collect_sorted_rows(regions_df, "predicted_region", "confidence")
        == [(None, None)] * 2
    )


def test_cost_clusters_are_compact_and_converged(spark, medium):
    deals_pdf = models.cost_profile_clusters(spark, medium).toPandas()
    profiles_pdf = deals_pdf[[f"{line}_share" for line in COST_CATEGORIES]]
    centroids_pdf = profiles_pdf.groupby(deals_pdf["cluster"]).mean()
    squared_distances = (
        (profiles_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids_pdf.index) == [0, 1, 2, 3, 4]
    assert np.allclose(profiles_pdf.sum(axis=1), 1)
    assert (squared_distances.argmin(axis=1) == deals_pdf["cluster"]).mean() > 0.98
    assert (
        squared_distances[deals_pdf.index, deals_pdf["cluster"]].mean()
        < 0.33 * profiles_pdf.var(ddof=0).sum()
    )


def test_five_distinct_profiles_form_separate_clusters(spark):
    rare_costs = [
        "remodel_prep_acc",
        "buyer_other_acc",
        "holding_admin_acc",
        "ext_commission_seller_acc",
    ]
    deals = [deal(alarms_acc=n) for n in range(500)] + [
        deal(**{cost: 1}) for cost in rare_costs
    ]
    clustered_df = cluster_cost_profiles(
        make_ledger(spark, deals).facts(COST_CATEGORIES, [ACCOUNTING])
    )
    assert sorted(Counter(collect_sorted_rows(clustered_df, "cluster")).values()) == [
        1,
        1,
        1,
        1,
        499,
    ]


def test_rare_combination_of_typical_costs_ranks_as_outlier(spark):
    def make_held_deal(entity_id, months_held, months_financed):
        costs = {
            "holding_admin_acc": 2 * months_held,
            "financing_costs_acc": 9 * months_financed,
        }
        return deal(
            entity_id, sale_price=1000, sale_price_ex_fee=1000, buy_price=800, **costs
        )

    deals = [make_held_deal(n, 1 + n % 12, 1 + n % 12) for n in range(200)] + [
        make_held_deal(999, 11, 2),
        deal(None),
    ]
    scores_df = score_unusual_deals(
        make_ledger(spark, deals).facts(MIX_LINES, [ACCOUNTING])
    )
    ranked = collect_sorted_rows(scores_df, "rank", "entity_id", "main_cause")
    assert [rank for rank, *_ in ranked] == list(range(1, 203))
    assert ranked[0][1:] == (None, "size")
    assert ranked[1][1:] in {(999, "holding"), (999, "financing_costs")}


def test_forecast_extrapolates_linear_trend_with_missing_month(spark):
    deals = [
        deal(sold=f"2024-{month:02d}-05")
        for month in (1, 2, 4, 5)
        for _ in range(month)
    ]
    ledger = make_ledger(spark, [*deals, deal(sold="2024-06-02")])
    training_months = complete_months(ledger.deals, ledger.axis)
    forecast_df = forecast(
        ledger.statement(["units"], [ACCOUNTING]), training_months, horizon=2
    )
    assert collect_sorted_rows(
        forecast_df.where("is_total"), "month", "lower", "forecast", "upper"
    ) == [
        ("2024-06", 6, 6, 6),
        ("2024-07", 7, 7, 7),
    ]


def test_forecast_phases_in_seasonality_gradually(spark):
    months = [f"{2022 + index // 12}-{index % 12 + 1:02d}" for index in range(24)]
    deals = [
        deal(sold=f"{month}-05")
        for month in months
        for _ in range(4 + 4 * ("-02" in month))
    ]
    statement_df = make_ledger(spark, deals).statement(["units"], [ACCOUNTING])

    def forecast_next_february(training_months):
        forecast_df = forecast(statement_df, training_months).where(
            "is_total AND month = '2024-02'"
        )
        return forecast_df.first().forecast

    forecast_23_months = forecast_next_february(months[:23])
    forecast_24_months = forecast_next_february(months)
    assert 6 < forecast_23_months < 8
    assert forecast_24_months == pytest.approx(forecast_23_months, rel=0.03)


def test_forecasts_are_accurate_on_held_out_months(spark, medium):
    backtest_pdf = models.forecast_backtest(spark, medium).toPandas()
    revenue_pdf = backtest_pdf[
        backtest_pdf["is_total"] & (backtest_pdf["line"] == "revenue")
    ]
    assert len(revenue_pdf) == 6
    assert (revenue_pdf["forecast"] / revenue_pdf["actual"] - 1).abs().mean() < 0.08
    assert 0.9 < backtest_pdf["within_interval"].mean() < 0.99
