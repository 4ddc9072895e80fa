"""Tests for custom business rules and warehouse column mappings."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from marginbook import Publication
from marginbook.catalog import LineCatalog
from marginbook.cli import main
from marginbook.errors import SettingsError, UnknownChoiceError
from marginbook.policy import FinancingRate, Policy
from marginbook.settings import Settings
from marginbook.sources.warehouse import Warehouse, conform_tracker
from tests.building import deal, collect_sorted_rows, make_tracker_df


@pytest.fixture
def settings_file(tmp_path):
    def write_settings(text):
        path = tmp_path / "settings.toml"
        path.write_text(text, "utf-8")
        return str(path)

    return write_settings


def test_rates_load_as_exact_decimals_and_other_rules_keep_defaults(settings_file):
    text = """
        [policy]
        vat_rate = 0.19
        always_shown_regions = ["NORTH"]
        financing_rates = [{ lender = "FUND", rate = 0.7, since = 2026-01-01 }]
    """
    rates = (FinancingRate("FUND", Decimal("0.7"), date(2026, 1, 1)),)
    policy = Policy(
        vat_rate=Decimal("0.19"), always_shown_regions=("NORTH",), financing_rates=rates
    )
    assert Settings.load(settings_file(text)) == Settings(policy)


@pytest.mark.parametrize(
    "text",
    ["[polcy]", "policy.vat = 0.1", "policy.always_shown_regions = 'NORTH'", "[policy"],
)
def test_invalid_settings_raise_error(settings_file, text):
    with pytest.raises(SettingsError, match="settings.toml"):
        Settings.load(settings_file(text))


def test_catalog_table_columns_are_mapped_to_tracker_names(spark):
    row = (7, "2024-03-05 10:00:00", " ", 2.5, "ignored")
    homes_df = spark.createDataFrame(
        [row], ["home", "sold_on", "LISTED_DATE", "thousands", "other"]
    )
    homes_df.createOrReplaceTempView("homes")
    column_mapping = {
        "entity_id": "home",
        "invoice_date": "sold_on",
        "sale_price": "thousands * 1000",
    }
    (conformed_row,) = Warehouse("homes", columns=column_mapping).read(spark).collect()
    assert conformed_row.asDict() == {
        "entity_id": 7,
        "invoice_date": date(2024, 3, 5),
        "sale_price": 2500,
        "listed_date": None,
    }


def test_invalid_date_or_unknown_column_raises_error(spark):
    source_df = spark.createDataFrame([("2024-02-30",)], ["invoice_date"])
    with pytest.raises(
        PySparkException, match="invoice_date is not a date: 2024-02-30"
    ):
        conform_tracker(source_df, {}).collect()
    with pytest.raises(UnknownChoiceError, match="sales_price"):
        conform_tracker(source_df, {"sales_price": "1"})


def test_standard_catalog_matches_source_hierarchy_and_visibility(catalog):
    def normalize_entries(entries):
        return [replace(entry, line_label="", pending=False) for entry in entries]

    assert normalize_entries(LineCatalog.standard()) == normalize_entries(catalog)


def test_full_refresh_requires_only_csv_source_and_settings(
    spark, folder, settings_file
):
    sale = deal(
        sale_price=220, sale_price_ex_fee=210, buy_price=100, remodel_kit_est="soon"
    )
    export_df = make_tracker_df(spark, [sale, deal(2, sold=None)]).withColumnRenamed(
        "region", "market"
    )
    export_df.write.csv(f"{folder}/deals", header=True)
    settings_path = settings_file(f"""
        policy = {{ vat_rate = 0.1, min_rows_per_region = 1, currency = "EUR" }}
        [warehouse]
        format = "csv"
        path = "{folder}/deals"
        options.header = "true"
        columns.region = "lower(market)"
    """)
    assert (
        main(["full-refresh", folder, f"{folder}/out", "--settings", settings_path])
        == 0
    )

    publication = Publication.open(spark, f"{folder}/out")
    assert (publication.run["source"], publication.run["currency"]) == (
        f"{folder}/deals",
        "EUR",
    )
    regional_df = publication.statement().where("NOT is_total")
    assert (
        collect_sorted_rows(regional_df, "region", "vat", "contribution_margin")
        == [("north", -10, 110)] * 2
    )
