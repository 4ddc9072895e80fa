"""Main entry point: build prepared deals, facts and the statement from a deal tracker."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from marginbook.catalog import LineCatalog
from marginbook.chart import LINES, VIEWS
from marginbook.concurrency import run_concurrently
from marginbook.operators.anomalies import filter_anomaly_candidates
from marginbook.operators.extract import extract_deals
from marginbook.operators.lines import FACT_KEY, deal_lines
from marginbook.operators.periods import (
    SalesCalendar,
    Period,
    to_profile,
    collect_calendar,
    aggregate_profile,
    sold_deals,
)
from marginbook.operators.regions import ReportingRegions
from marginbook.operators.statement import build_statement
from marginbook.policy import DEFAULT_POLICY, Policy
from marginbook.sources.layout import repartition_if_small
from marginbook.sources.scratch import materialize
from marginbook.sources.tables import read_tracker


class Ledger:
    """Extracted deals, with the reporting regions and sales calendar derived from all of them.

    The regions and calendar are each computed lazily by a column-pruned scan and then cached;
    :meth:`profiled` computes both in one scan. Requesting fewer lines, views or months reads fewer
    columns and files, but regions are always computed over all months.
    """

    def __init__(self, deals: DataFrame, policy: Policy = DEFAULT_POLICY):
        self.deals = deals
        self.policy = policy

    @classmethod
    def from_tracker(cls, tracker: DataFrame, policy: Policy = DEFAULT_POLICY) -> Self:
        """Create a ledger from any tracker DataFrame: a catalog table, SQL query, JDBC or files."""
        return cls(extract_deals(tracker, policy), policy)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ) -> Self:
        """Create a ledger from the ``deal_tracker`` table in ``folder``."""
        return cls.from_tracker(read_tracker(spark, folder), policy)

    def profiled(self) -> Self:
        """Return a copy with calendar and regions computed eagerly in one column-pruned scan."""
        return self.with_profile(
            materialize(aggregate_profile(to_profile(self.deals), "region"))
        )

    def with_profile(self, profile: DataFrame) -> Self:
        """Return a copy with calendar and regions computed from a stored profile of its deals."""
        ledger = type(self)(self.deals, self.policy)
        ledger.calendar, ledger.regions = run_concurrently(
            profile.sparkSession,
            lambda: collect_calendar(profile),
            lambda: ReportingRegions(sold_deals(profile), self.policy, "n_rows"),
        )
        return ledger

    @cached_property
    def calendar(self) -> SalesCalendar:
        """Sales statistics for each month."""
        return collect_calendar(to_profile(self.deals))

    @property
    def axis(self) -> list[str]:
        """The months that have sales, in ascending order."""
        return list(self.calendar.months)

    @cached_property
    def regions(self) -> ReportingRegions:
        """The reporting regions, derived from the sold deals."""
        return ReportingRegions(self.sold(), self.policy)

    def months(self, preset: str) -> list[str]:
        """Return the months in a preset period, such as ``last_12``."""
        return Period(preset).months(self.axis)

    def region_entries(self) -> DataFrame:
        """Return the reporting regions plus a total row."""
        return self.regions.entries()

    def all_deals(self) -> DataFrame:
        """Return sold and unsold deals with their ``raw_region`` and reporting ``region``."""
        return self.regions.assign(self.deals.withColumnRenamed("region", "raw_region"))

    def sold(self, months: Sequence[str] | None = None) -> DataFrame:
        """Return sold deals with their ``month``, without assigning reporting regions."""
        return sold_deals(self.deals, months)

    def prepared(self, months: Sequence[str] | None = None) -> DataFrame:
        """Return sold deals with their ``month``, ``raw_region`` and reporting ``region``."""
        return self.regions.assign(self.sold(months))

    def facts(
        self,
        lines: Sequence[str] = LINES,
        views: Sequence[str] = VIEWS,
        months: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return line items per sold deal and view, rounded to cents. Duplicate rows are kept."""
        deals = repartition_if_small(self.prepared(months), "region", "month")
        return deal_lines(deals, FACT_KEY, lines, views)

    def suspect_facts(self, catalog: LineCatalog) -> DataFrame:
        """Return facts for the few deals that may have a sign anomaly on any catalog line."""
        return deal_lines(filter_anomaly_candidates(self.prepared(), catalog), FACT_KEY)

    def statement(
        self,
        lines: Sequence[str] = LINES,
        views: Sequence[str] = VIEWS,
        months: Sequence[str] | None = None,
    ) -> DataFrame:
        """Aggregate line items by view, region (or total) and month: sum exactly, then round."""
        return build_statement(self.prepared(months), lines, views)
