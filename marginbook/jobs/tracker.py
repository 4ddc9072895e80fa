"""Tracker maintenance jobs: merge changes, record version history and report invalid rows."""

from pyspark.sql import DataFrame

from marginbook.operators.changes import merge_changes, build_version_history
from marginbook.operators.quality import count_rule_violations, find_rule_violations
from marginbook.sources.releases import publish_table


def store_merged(tracker: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Merge the full change feed into the tracker, then publish and return the stored table.

    ``tracker`` may be the table that a previous run published to the same folder.
    """
    return publish_table(merge_changes(tracker, changes), folder, "tracker")


def store_history(changes: DataFrame, folder: str) -> DataFrame:
    """Publish the full-row version history of each changed deal and return the stored table."""
    return publish_table(build_version_history(changes), folder, "history")


def review_tracker(tracker: DataFrame, folder: str) -> DataFrame:
    """Publish invalid rows with the data quality rules they violate, and return counts per rule."""
    return count_rule_violations(
        publish_table(find_rule_violations(tracker), folder, "review")
    )
