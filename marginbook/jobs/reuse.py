"""Incremental refresh planning: find the published months invalidated by source file changes.

A publication stores an ``inputs`` table with the sales per region label and month for each version
of each source file. The next refresh updates that table by reading only new or modified files. The
calendar and regions are derived from it, as are the stale months:

- months with a sale in an added, modified or removed file, and
- months with a sale whose region label has moved into or out of Other.

Stale months are rebuilt from the files that contain them. All other months are left as published.
"""

from dataclasses import dataclass, replace
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.chart import LEAVES, SUBTOTALS
from marginbook.concurrency import run_concurrently
from marginbook.functions.literals import isin_integers
from marginbook.ledger import Ledger
from marginbook.operators.periods import (
    to_profile,
    aggregate_profile,
    collect_months,
    sold_deals,
)
from marginbook.operators.regions import ReportingRegions
from marginbook.sources.evolution import FILE_STAMP
from marginbook.sources.releases import Release

INPUTS = "inputs"


@dataclass(frozen=True)
class Revision:
    """A refresh plan: the ``months`` of a ledger (``None`` for all) to write to a draft release.

    The ledger's calendar and regions cover all deals, even if it reads only a subset of the files.
    """

    draft: Release
    ledger: Ledger
    months: list[str] | None = None

    def replaces(self, month: str) -> bool:
        """Return whether the published data for ``month`` must be replaced."""
        return self.months is None or month in self.months


def plan_revision(
    current_release: Release, ledger: Ledger, *config: object
) -> Revision:
    """Plan a refresh by comparing a ledger with the files ``current_release`` was built from.

    ``config`` holds any other values the outputs depend on. All months are stale if the config,
    policy, formulas or a column type has changed, or if the deals have no file stamp column.
    """
    deals = ledger.deals
    if FILE_STAMP not in deals.columns:
        return Revision(current_release.emptied(), ledger.profiled())

    digest = compute_config_digest(ledger, *config)
    metadata = {"recipe": digest, "column_types": dict(deals.dtypes)}
    old_types = current_release.notes.get("column_types", {})
    types_changed = any(
        old_types.get(name, dtype) != dtype for name, dtype in deals.dtypes
    )
    if current_release.notes.get("recipe") != digest or types_changed:
        draft = (
            current_release.emptied()
            .with_notes(**metadata)
            .with_table(INPUTS, _profile_input_files(deals))
        )
        return Revision(draft, ledger.with_profile(draft.read(INPUTS)))
    return _plan_stale_months(replace(current_release, notes=metadata), ledger)


def compute_config_digest(ledger: Ledger, *config: object) -> str:
    """Hash the ledger's policy, the formulas and any other ``config`` the outputs depend on."""
    return sha256(repr((config, ledger.policy, LEAVES, SUBTOTALS)).encode()).hexdigest()


def diff_files(old_df: DataFrame, new_df: DataFrame) -> tuple[set[int], set[int]]:
    """Return the stamps of added and removed files. A modified file counts as both."""

    def collect_stamps(df: DataFrame) -> set[int]:
        return {stamp for (stamp,) in df.select(FILE_STAMP).distinct().collect()}

    old_stamps, new_stamps = run_concurrently(
        new_df.sparkSession,
        lambda: collect_stamps(old_df),
        lambda: collect_stamps(new_df),
    )
    return new_stamps - old_stamps, old_stamps - new_stamps


def _plan_stale_months(draft: Release, ledger: Ledger) -> Revision:
    deals = ledger.deals
    old_profile = draft.read(INPUTS)
    added_stamps, removed_stamps = diff_files(old_profile, deals)
    if not added_stamps and not removed_stamps:
        return Revision(draft, ledger.with_profile(old_profile), [])

    is_added = isin_integers(FILE_STAMP, added_stamps)
    is_removed = isin_integers(FILE_STAMP, removed_stamps)
    inputs = old_profile.where(~is_removed).union(
        _profile_input_files(deals.where(is_added))
    )
    draft = draft.with_table(INPUTS, inputs.hint("rebalance"))
    new_profile = draft.read(INPUTS)
    ledger, old_regions = run_concurrently(
        draft.spark,
        lambda: ledger.with_profile(new_profile),
        lambda: ReportingRegions(sold_deals(old_profile), ledger.policy, "n_rows"),
    )

    sales = old_regions.assign(
        sold_deals(new_profile.union(old_profile.where(is_removed)))
    )
    sales = ledger.regions.assign(sales.withColumnRenamed("region", "old_region"))
    stale_months = collect_months(
        sales.where(is_added | is_removed | (F.col("region") != F.col("old_region")))
    )
    required_stamps = (
        sold_deals(new_profile, stale_months).select(FILE_STAMP).distinct().collect()
    )
    ledger.deals = deals.where(
        isin_integers(FILE_STAMP, [stamp for (stamp,) in required_stamps])
    )
    return Revision(draft, ledger, stale_months)


def _profile_input_files(deals: DataFrame) -> DataFrame:
    return aggregate_profile(to_profile(deals, FILE_STAMP), FILE_STAMP, "region")
