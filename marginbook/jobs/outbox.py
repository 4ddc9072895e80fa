"""Write wrong-sign reports to an outbox for accounting.

This module does not send anything. The outbox holds a ``messages`` table with one JSON message per
cell, for a mailer or chat bot to consume. Each run overwrites the whole table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.catalog import LineCatalog
from marginbook.operators import anomalies
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.releases import Release, publish_table


def post_monthly_reports(
    facts: DataFrame, catalog: LineCatalog, outbox: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Write a message for each monthly cell with wrong-sign amounts, and return the messages."""
    top_anomalies = anomalies.largest_monthly_anomalies(facts, catalog)
    reports = anomalies.monthly_reports(top_anomalies, catalog, policy)
    return publish_table(reports, outbox, "messages", "json")


def post_period_reports(
    facts: DataFrame,
    catalog: LineCatalog,
    months: Sequence[str],
    outbox: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write a message for each cell of a period, and return the ``homes`` listed in them."""
    period_facts = facts.where(F.col("month").isin(list(months)))
    draft = Release.latest(facts.sparkSession, outbox)
    draft = draft.with_table(
        "homes", anomalies.largest_period_anomalies(period_facts, catalog)
    )
    reports = anomalies.period_reports(draft.read("homes"), catalog, months, policy)
    return draft.with_table("messages", reports, "json").publish().read("homes")
