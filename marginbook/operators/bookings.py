"""Detect wrong-sign bookings in the change feed and track how long they stay uncorrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.money import DEAL_VALUE_TYPE, amount_sql
from marginbook.operators.changes import EDIT_ORDER, is_delete
from marginbook.operators.ranking import with_running_totals
from marginbook.sources.schemas import BOOKED_COSTS


def find_wrong_sign_bookings(changes: DataFrame) -> DataFrame:
    """Return one row per change and booked cost (``line``) with a positive statement ``value``."""
    cost_cols = [
        F.expr(f"{sql} AS {cost}") for cost, sql in _signed_costs_sql(changes).items()
    ]
    return (
        changes.where(~is_delete())
        .unpivot(
            ["change_id", "entity_id", "changed_at", "region"],
            cost_cols,
            "line",
            "value",
        )
        .where(F.col("value") > 0)
    )


def flag_edits(changes: DataFrame) -> DataFrame:
    """Deduplicate changes, keeping the key, ordering columns, ``is_delete`` and ``is_flagged``."""
    has_credit = F.expr(
        f"greatest({', '.join(_signed_costs_sql(changes).values())}, 0) > 0"
    )
    flags = is_delete().alias("is_delete"), (~is_delete() & has_credit).alias(
        "is_flagged"
    )
    return changes.select("entity_id", *EDIT_ORDER, *flags).distinct()


def find_flagged_episodes(edits: DataFrame) -> DataFrame:
    """Return each maximal run of consecutive flagged edits per home, with its outcome.

    This is a gaps-and-islands grouping: a run and the edit that closes it are preceded by the same
    number of clean edits. Grouping on that count finds all runs without processing a home's entire
    history in a single task.
    """
    is_flagged = F.col("is_flagged")
    is_clean = (~is_flagged).cast("int")
    numbered = with_running_totals(edits, ["entity_id"], EDIT_ORDER, clean=is_clean)
    runs = numbered.groupBy(
        "entity_id", (F.col("running_clean") - is_clean).alias("run")
    ).agg(
        F.min(F.when(is_flagged, F.struct(*EDIT_ORDER))).alias("opening"),
        F.count_if(is_flagged).alias("changes"),
        F.max(F.when(~is_flagged, F.col("changed_at"))).alias("closed_at"),
        F.bool_or("is_delete").alias("ends_in_delete"),
    )
    outcome = F.when(F.col("closed_at").isNull(), "open").when(
        F.col("ends_in_delete"), "deleted"
    )
    return runs.where(F.col("changes") > 0).select(
        F.col("opening.change_id").alias("opening_change_id"),
        "entity_id",
        F.col("opening.changed_at").alias("opened_at"),
        "closed_at",
        "changes",
        outcome.otherwise("corrected").alias("outcome"),
    )


def _signed_costs_sql(changes: DataFrame) -> dict[str, str]:
    """Map each booked cost to the SQL for its statement value: negated and rounded to cents."""
    dtypes = dict(changes.dtypes)
    return {
        cost: f"CAST(-{amount_sql(f'{cost}_acc', dtypes[f'{cost}_acc'])} AS {DEAL_VALUE_TYPE})"
        for cost in BOOKED_COSTS
    }
