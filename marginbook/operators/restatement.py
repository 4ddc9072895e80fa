"""Compute the impact of the change feed on the statement.

Whether a label is its own reporting region depends on all its sales, so these operators keep exact
sums by raw label and month (*label sums*) and assign regions last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.chart import ACCOUNTING, KEY_LINES, UNITS
from marginbook.concurrency import run_concurrently
from marginbook.functions.literals import array_literal
from marginbook.functions.money import or_zero
from marginbook.operators.changes import (
    build_monthly_row_history,
    merge_changes,
    count_changes_by_received_month,
)
from marginbook.operators.extract import extract_deals
from marginbook.operators.joins import LookupTable
from marginbook.operators.lines import (
    FACT_KEY,
    aggregate_block_sums,
    deal_lines,
    finalize_lines,
    sum_blocks,
)
from marginbook.operators.periods import sold_deals
from marginbook.operators.reconcile import find_restatements
from marginbook.operators.regions import ReportingRegions
from marginbook.operators.statement import finalize_statement
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.scratch import materialize

LABEL_KEY = ("raw_region", "month")

_CHANGE_NAMES = {
    "revenue": "revenue_change",
    "direct_costs": "direct_costs_change",
    "contribution_margin": "margin_change",
}


def regions_from_label_sums(
    label_sums: DataFrame, policy: Policy = DEFAULT_POLICY
) -> ReportingRegions:
    """Derive the reporting regions from the unit counts in ``label_sums``."""
    return ReportingRegions(
        label_sums.where(F.col("view") == ACCOUNTING), policy, UNITS
    )


def pending_restatements(
    tracker: DataFrame, changes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the cells a merge would add, remove or change, using one pass over both inputs."""
    sales = _old_and_new_sales(tracker, changes, policy)
    sums = materialize(sum_blocks(sales, ["is_old", "is_new", *LABEL_KEY]))

    def build_statement(flag_col: str) -> DataFrame:
        label_sums = sums.where(flag_col)
        return finalize_statement(
            regions_from_label_sums(label_sums, policy).assign(label_sums)
        )

    old, new = run_concurrently(
        sums.sparkSession,
        lambda: build_statement("is_old"),
        lambda: build_statement("is_new"),
    )
    return find_restatements(old, new)


def restated_homes(
    tracker: DataFrame, changes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the impact of the changes per home, view, region and month, with its ``cause``.

    Lines are computed only for homes that were edited or whose label maps to a different region.
    """
    sales = _old_and_new_sales(tracker, changes, policy).withColumn(
        "home", F.struct("entity_id")
    )
    label_counts = materialize(sales.groupBy("raw_region", "is_old", "is_new").count())
    for version in ("old", "new"):
        regions = ReportingRegions(label_counts.where(f"is_{version}"), policy, "count")
        sales = regions.assign(sales).withColumnRenamed("region", f"{version}_region")

    is_unedited = F.col("is_old") & F.col("is_new")
    change_type = (
        F.when(F.bool_or(is_unedited), "relabelled")
        .when(~F.bool_or("is_old"), "added")
        .when(~F.bool_or("is_new"), "removed")
    )
    affected = sales.where(~is_unedited | (F.col("old_region") != F.col("new_region")))
    affected_homes = LookupTable(
        affected.groupBy("home").agg(change_type.alias("fate"))
    )
    signed_sales = affected_homes.join_to(sales, ["home"]).selectExpr(
        "*",
        "stack(2, old_region, IF(is_old, -1, 0), new_region, int(is_new)) AS (region, sign)",
    )
    facts = deal_lines(
        signed_sales.where("sign != 0"),
        [*FACT_KEY, "fate", "sign"],
        list(_CHANGE_NAMES),
    )

    sign = F.col("sign")
    old_count = F.count_if(sign < 0)
    new_count = F.count_if(sign > 0)
    edit_type = F.when(F.least(old_count, new_count) == 0, "moved").otherwise("revised")
    has_changed = " OR ".join(f"{name} != 0" for name in _CHANGE_NAMES.values())
    return (
        facts.groupBy("view", "region", "month", "entity_id")
        .agg(
            F.coalesce(F.first("fate"), edit_type).alias("cause"),
            old_count.alias("old_rows"),
            new_count.alias("new_rows"),
            *(
                F.sum(sign * F.col(line)).alias(name)
                for line, name in _CHANGE_NAMES.items()
            ),
        )
        .where(f"old_rows != new_rows OR {has_changed}")
    )


def point_in_time_totals(
    tracker: DataFrame,
    changes: DataFrame,
    lines: Sequence[str] = KEY_LINES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return a snapshot of the all-regions statement at each month end (``as_of``) of the feed.

    Rows are aggregated once by validity interval, regardless of how many months the feed covers.
    """
    sales = sold_deals(
        extract_deals(build_monthly_row_history(tracker, changes), policy)
    )
    sums = sum_blocks(sales, ["known_from", "known_until", "month"], lines)
    snapshots = sums.withColumn(
        "as_of", F.explode(array_literal(count_changes_by_received_month(changes)))
    ).where(
        "coalesce(known_from <= as_of, true) AND coalesce(as_of < known_until, true)"
    )
    return finalize_lines(
        aggregate_block_sums(snapshots, ["as_of", "month"]), ["as_of", "month"], lines
    )


def find_label_changes(
    tracker: DataFrame, changes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the labels that gain or lose sales in the merge, or move into or out of Other."""

    def summarize_labels(df: DataFrame, version: str) -> DataFrame:
        count_col = f"{version}_rows"
        label_counts = materialize(
            sold_deals(df).groupBy("raw_region").agg(F.count("*").alias(count_col))
        )
        regions = ReportingRegions(label_counts, policy, count_col)
        return regions.assign(label_counts).withColumnRenamed(
            "region", f"{version}_region"
        )

    old, new = run_concurrently(
        tracker.sparkSession,
        lambda: summarize_labels(tracker, "old"),
        lambda: summarize_labels(merge_changes(tracker, changes), "new"),
    )
    region_changed = F.coalesce(
        F.col("old_region") != F.col("new_region"), F.lit(False)
    )
    return (
        old.join(new, old["raw_region"].eqNullSafe(new["raw_region"]), "full")
        .select(
            F.coalesce(old["raw_region"], new["raw_region"]).alias("raw_region"),
            or_zero("old_rows").alias("old_rows"),
            or_zero("new_rows").alias("new_rows"),
            "old_region",
            "new_region",
            region_changed.alias("relabelled"),
        )
        .where("old_rows != new_rows OR relabelled")
    )


def _old_and_new_sales(
    tracker: DataFrame, changes: DataFrame, policy: Policy
) -> DataFrame:
    """Return sold rows present before (``is_old``) or after (``is_new``) the merge; most are both."""
    history = build_monthly_row_history(tracker, changes).withColumns(
        {
            "is_old": F.col("known_from").isNull(),
            "is_new": F.col("known_until").isNull(),
        }
    )
    return sold_deals(extract_deals(history.where("is_old OR is_new"), policy))
