"""Detect and report deals whose value has the wrong sign for its statement line.

A positive cost is usually a reversal and a negative income a refund. Either may be valid, so they
stay in the statement and are flagged for accounting review.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.catalog import LineCatalog
from marginbook.chart import VIEWS, get_leaves
from marginbook.functions.literals import array_literal
from marginbook.functions.text import format_period, format_integer
from marginbook.operators.concentration import MONTHLY_CELL_KEY
from marginbook.operators.drill import (
    SCOPE_KEY,
    WRONG_SIGNS,
    expand_to_scopes,
    is_flagged,
    largest_first,
    line_items,
    net_by_home,
    split_single_and_repeated_homes,
)
from marginbook.operators.ranking import top_n_per_group
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.scratch import materialize

MAX_LISTED_ITEMS = 20
PERIOD_CELL_KEY = ("view", *SCOPE_KEY, "line")

_EXPLANATIONS = {
    "positive_cost": "a cost that adds to profit, perhaps a reversal or a credit",
    "negative_income": "an income that takes from profit, perhaps a refund",
}


def filter_anomaly_candidates(deals: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Filter out deals that cannot have a wrong sign, before their lines are computed.

    A sum can only have a given sign if one of its terms does, so checking raw columns is enough.
    """
    suspect_column_signs = {
        (column, WRONG_SIGNS[entry.expected_sign] * (-1 if leaf.is_cost else 1))
        for entry, view in product(catalog.drillable().signed(), VIEWS)
        for leaf in get_leaves(entry.line, view)
        for column in leaf.columns
    }
    predicates = []
    for column, dtype in deals.dtypes:
        if (column, -1) in suspect_column_signs:
            predicates.append(
                f"contains({column}, '-')" if dtype == "string" else f"{column} < 0"
            )
        if (column, 1) in suspect_column_signs:
            predicates.append(
                f"{column} IS NOT NULL" if dtype == "string" else f"{column} > 0"
            )
    return deals.where(" OR ".join(predicates) or "false")


def find_anomalies(facts: DataFrame, catalog: LineCatalog) -> DataFrame:
    """Return one row per fact and audited line with a wrong sign, labelled with its ``kind``."""
    items = line_items(facts, catalog.drillable().signed(), keep=["revenue"])
    return items.where(is_flagged(catalog)).withColumn(
        "kind", _anomaly_kind(F.col("value"))
    )


def count_anomalies(anomalies: DataFrame, cell_key: Sequence[str]) -> DataFrame:
    """Return the count (``flagged``) and signed sum (``flagged_sum``) of anomalies per cell."""
    return anomalies.groupBy(*cell_key).agg(
        F.count("*").alias("flagged"), F.sum("value").alias("flagged_sum")
    )


def largest_monthly_anomalies(
    facts: DataFrame, catalog: LineCatalog, limit: int = MAX_LISTED_ITEMS
) -> DataFrame:
    """Return the largest wrong-sign deals in each monthly cell, with the cell's anomaly count."""
    anomalies = materialize(find_anomalies(facts, catalog).drop("revenue", "kind"))
    return _top_anomalies(expand_to_scopes(anomalies), MONTHLY_CELL_KEY, limit)


def largest_period_anomalies(
    facts: DataFrame, catalog: LineCatalog, limit: int = MAX_LISTED_ITEMS
) -> DataFrame:
    """Return the largest anomalies per cell across all months of ``facts``, netted by home."""
    audited_lines = catalog.drillable().signed()
    single_items, repeated_items = (
        expand_to_scopes(line_items(subset, audited_lines))
        for subset in split_single_and_repeated_homes(facts)
    )
    net_items = net_by_home(repeated_items, PERIOD_CELL_KEY).unionByName(
        single_items.drop("month")
    )
    return _top_anomalies(
        materialize(net_items.where(is_flagged(catalog))), PERIOD_CELL_KEY, limit
    )


def monthly_reports(
    top_anomalies: DataFrame, catalog: LineCatalog, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a ``listing`` and ``report`` for each cell of :func:`largest_monthly_anomalies`."""
    return _build_reports(
        top_anomalies,
        MONTHLY_CELL_KEY,
        F.col("month"),
        _home_id_text(),
        catalog,
        policy,
    )


def period_reports(
    top_anomalies: DataFrame,
    catalog: LineCatalog,
    months: Sequence[str],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build reports for :func:`largest_period_anomalies`, with the period and home regions."""
    home_label = F.format_string("%s (%s)", _home_id_text(), "region")
    return _build_reports(
        top_anomalies,
        PERIOD_CELL_KEY,
        format_period(array_literal(months)),
        home_label,
        catalog,
        policy,
    )


def _anomaly_kind(value: Column) -> Column:
    return F.when(value > 0, "positive_cost").otherwise("negative_income")


def _home_id_text() -> Column:
    return F.coalesce(F.col("entity_id").cast("string"), F.lit("null"))


def _top_anomalies(
    anomalies: DataFrame, cell_key: Sequence[str], limit: int
) -> DataFrame:
    return (
        top_n_per_group(anomalies, cell_key, largest_first(), limit)
        .join(count_anomalies(anomalies, cell_key), list(cell_key))
        .withColumn("omitted", F.greatest(F.col("flagged") - limit, F.lit(0)))
    )


def _build_reports(
    top_anomalies: DataFrame,
    cell_key: Sequence[str],
    period_label: Column,
    home_label: Column,
    catalog: LineCatalog,
    policy: Policy,
) -> DataFrame:
    currency = F.lit(policy.currency)
    entry = F.format_string(
        "%d. %s %s %s", "rank", home_label, format_integer(F.col("value")), currency
    )
    entries = F.sort_array(F.collect_list(F.struct("rank", entry.alias("text"))))
    explanation = F.create_map(
        *(F.lit(text) for pair in _EXPLANATIONS.items() for text in pair)
    )
    report = F.concat_ws(
        "\n",
        F.format_string("Wrong signs in %s, %s", "cell_region", period_label),
        F.format_string("Line: %s (%s view)", catalog.attribute("line_label"), "view"),
        F.format_string("Kind: %s, %s", "kind", explanation[F.col("kind")]),
        F.format_string(
            "Flagged: %d, adding up to %s %s", "flagged", "flagged_sum", currency
        ),
        "listing",
        F.when(F.col("omitted") > 0, F.format_string("Not listed: %d more", "omitted")),
    )
    return (
        top_anomalies.groupBy(*cell_key, "flagged", "flagged_sum", "omitted")
        .agg(F.array_join(entries["text"], "\n").alias("listing"))
        .withColumn("kind", _anomaly_kind(F.col("flagged_sum")))
        .withColumn("report", report)
    )
