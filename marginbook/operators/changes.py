"""Change data capture (CDC): resolve the latest change per home and merge it into the tracker.

A home's changes are ordered by event time, then by change id. Arrival order and duplicate
deliveries do not affect this ordering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.months import month_of
from marginbook.operators.joins import LookupTable
from marginbook.operators.ranking import with_running_totals, top_n_per_group

EDIT_ORDER = ("changed_at", "change_id")
CDC_METADATA_COLUMNS = ("change_id", "op", "changed_at", "received_at", "entity_id")


def is_delete() -> Column:
    """Return a predicate for deletes. Any other operation is an upsert with the full new row."""
    return F.col("op") == "delete"


def count_changes_by_received_month(changes: DataFrame) -> dict[str, int]:
    """Count the changes received in each calendar month, in ascending month order."""
    return dict(sorted(changes.groupBy(month_of("received_at")).count().collect()))


def received_before(month: str, months_later: int = 0) -> Column:
    """Return a predicate for changes received before the start of ``month`` + ``months_later``.

    The predicate is pushed down to the scan.
    """
    cutoff = F.add_months(F.lit(f"{month}-01").cast("date"), months_later)
    return F.col("received_at") < cutoff.cast("timestamp_ntz")


def latest_changes(changes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest change per home, optionally also grouping by the ``within`` columns."""
    newest_first = [F.desc(name) for name in EDIT_ORDER]
    return top_n_per_group(changes, ["entity_id", *within], newest_first, 1).drop(
        "rank"
    )


def merge_changes(tracker: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each home's latest change to the tracker, replacing or deleting all of its rows.

    ``change_id`` identifies the applied change, and is null for unchanged rows.
    """
    changed_ids = LookupTable(changes.select("entity_id").distinct())
    unchanged_rows = changed_ids.join_to(tracker, ["entity_id"], "left_anti")
    upserts = (
        latest_changes(changes)
        .where(~is_delete())
        .drop("op", "changed_at", "received_at")
    )
    return unchanged_rows.unionByName(upserts, allowMissingColumns=True)


def find_superseding_changes(
    changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Return each home's latest change if it is newer than all of its ``applied_changes``.

    ``replaces`` is the id of the superseded change, or null for a home's first change.
    """
    order_key = F.struct(*EDIT_ORDER)
    latest_applied = applied_changes.groupBy("entity_id").agg(
        F.max(order_key).alias("held")
    )
    return (
        latest_changes(changes)
        .join(latest_applied, "entity_id", "left")
        .where(F.col("held").isNull() | (order_key > F.col("held")))
        .withColumn("replaces", F.col("held.change_id"))
        .drop("held")
    )


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a ``version`` and validity interval per distinct change.

    Changes can be heavily skewed towards one home, so versions are numbered in slices and
    self-joined on the version number instead of using a window partitioned by home.
    """
    change_keys = changes.select("entity_id", *EDIT_ORDER).distinct()
    numbered = with_running_totals(
        change_keys, ["entity_id"], EDIT_ORDER, edits=F.lit(1)
    )
    versions = numbered.withColumnRenamed("running_edits", "version")
    next_versions = versions.select(
        "entity_id",
        (F.col("version") - 1).alias("version"),
        F.col("changed_at").alias("valid_to"),
    )
    intervals = versions.join(next_versions, ["entity_id", "version"], "left")
    payload_cols = [
        name for name in changes.columns if name not in CDC_METADATA_COLUMNS
    ]
    return (
        top_n_per_group(changes, ["change_id"], ["change_id"], 1)
        .join(intervals.select("change_id", "version", "valid_to"), "change_id")
        .withColumn("is_deleted", is_delete())
        .selectExpr(
            "change_id",
            "entity_id",
            "version",
            "changed_at AS valid_from",
            "valid_to",
            "is_deleted",
            "valid_to IS NULL AND NOT is_deleted AS is_current",
            *(f"IF(is_deleted, NULL, `{name}`) AS `{name}`" for name in payload_cols),
        )
    )


def build_monthly_row_history(tracker: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the original tracker rows and every row version that was current at a month end.

    A row is valid from the month ``known_from`` (inclusive, null for original rows) to
    ``known_until`` (exclusive, null if still current). A change takes effect when it is received.
    """
    received = changes.withColumn("known_from", month_of("received_at"))
    first_received = received.groupBy("entity_id").agg(
        F.min("known_from").alias("known_until")
    )
    original_rows = LookupTable(first_received).join_to(tracker, ["entity_id"], "left")

    # The window stays small: latest_changes leaves at most one row per home and calendar month.
    order_key = F.struct(*EDIT_ORDER)
    home_window = Window.partitionBy("entity_id").orderBy("known_from")
    versions = (
        latest_changes(received, within=["known_from"])
        .withColumn("wins", order_key == F.max(order_key).over(home_window))
        .where("wins")
        .withColumn("known_until", F.lead("known_from").over(home_window))
        .where(~is_delete())
    )
    versions = versions.select(*original_rows.columns, "known_from")
    return original_rows.unionByName(versions, allowMissingColumns=True)
