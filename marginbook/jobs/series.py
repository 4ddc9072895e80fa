"""Find the rows shared by a series of month-end releases, so they are processed only once.

A row is *common* if its home (``entity_id``) receives no changes during the series and its region
is stable: either it is unsold, or unchanged rows alone give its label enough sales to be a region.
Its derived columns, facts and contribution to the statement's exact sums are then identical in
every release, so the releases share the same files. The remaining rows are merged, recomputed and
rewritten for each release.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.functions.names import unique_column_name
from marginbook.operators.changes import merge_changes, received_before
from marginbook.operators.joins import LookupTable
from marginbook.operators.periods import sold_deals
from marginbook.operators.regions import count_labels, label_or_default
from marginbook.policy import Policy
from marginbook.sources.scratch import materialize

#: Each release rewrites every home changed in its series, so a long feed needs multiple series.
_MAX_CHANGES_PER_ROW = 0.25
#: Bloom filter size in 64-bit words, small enough to be broadcast by default.
_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class CommonRows:
    """Shared tracker rows, with a unique name to detect if the previous snapshot stored them."""

    rows: DataFrame
    name: str = field(default_factory=lambda: uuid4().hex)


def tracker_as_of(
    tracker: DataFrame, changes: DataFrame, as_of: str | None
) -> DataFrame:
    """Merge changes received through month ``as_of`` into the tracker. No-op for ``None``."""
    if not as_of:
        return tracker
    received_changes = changes.where(received_before(as_of, months_later=1))
    return merge_changes(tracker, received_changes).drop("change_id")


def plan_series(
    tracker: DataFrame, changes: DataFrame, change_counts: Mapping[str | None, int]
) -> list[list[str | None]]:
    """Group pending months into series, given the number of changes in each month.

    The base tracker (``None``) gets its own series if merging the feed would change a column type.
    """
    if len(change_counts) < 2:
        return [[as_of] for as_of in change_counts]
    merged = tracker.unionByName(changes, allowMissingColumns=True).drop("change_id")
    types_changed = not set(tracker.dtypes) <= set(merged.dtypes)
    max_changes = _MAX_CHANGES_PER_ROW * tracker.count()
    n_changes = 0
    series = []
    for as_of, count in change_counts.items():
        n_changes += count
        if (
            not series
            or n_changes > max_changes
            or (types_changed and series[-1] == [None])
        ):
            series.append([])
            n_changes = 0
        series[-1].append(as_of)
    return series


def split_series(
    tracker: DataFrame, changes: DataFrame, months: Sequence[str | None], policy: Policy
) -> tuple[CommonRows | None, DataFrame, DataFrame]:
    """Return a series' common rows, its remaining rows, and the changes to the remaining rows.

    Each month's tracker is the common rows plus :func:`tracker_as_of` applied to the other two.
    """
    if len(months) == 1:
        return None, tracker, changes
    if not tracker.inputFiles():
        # Materialize a database source, which could change between the scans below.
        tracker = materialize(tracker)
    changed_col, label_col, stable_col = (
        unique_column_name(name, tracker, changes)
        for name in ("_edited", "_label", "_settled")
    )
    first_month = months[0]
    has_id = F.col("entity_id").isNotNull()
    changes = changes.where(received_before(months[-1], months_later=1))
    later_changes = (
        changes.where(~received_before(first_month, months_later=1))
        if first_month
        else changes
    )
    # A later merge cannot undo a change with a null ID, so those changes are applied per release.
    initial_tracker = tracker_as_of(tracker, changes.where(has_id), first_month)
    flag_changed = _make_changed_home_flagger(
        later_changes, dict(initial_tracker.dtypes)["entity_id"], changed_col
    )

    label_counts = count_labels(
        sold_deals(flag_changed(initial_tracker).where(~F.col(changed_col))), policy
    )
    stable_labels = label_counts.where(F.col("labelled") >= policy.min_rows_per_region)
    stable_regions = LookupTable(
        stable_labels.select(
            F.col("label").alias(label_col), F.lit(True).alias(stable_col)
        )
    )
    flagged_df = flag_changed(initial_tracker).withColumn(
        label_col, label_or_default("region", policy)
    )
    flagged_df = stable_regions.join_to(flagged_df, [label_col], "left")
    is_common = ~F.col(changed_col) & (
        F.col("invoice_date").isNull() | F.col(stable_col).isNotNull()
    )
    return (
        CommonRows(
            flagged_df.where(is_common).drop(changed_col, label_col, stable_col)
        ),
        materialize(
            flagged_df.where(~is_common).drop(changed_col, label_col, stable_col)
        ),
        flag_changed(changes).where(F.col(changed_col) | ~has_id).drop(changed_col),
    )


def _make_changed_home_flagger(
    changes: DataFrame, id_type: str, output_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that flags all rows of changed homes, and of a few false-positive homes.

    It joins a Bloom filter, which stays small enough to broadcast, unlike a full list of IDs.
    """
    hash_expr = f"xxhash64(CAST(entity_id AS {id_type}))"
    word_index = F.expr(f"pmod({hash_expr}, {_FILTER_WORDS})")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bitmask = F.expr(" | ".join(bit_exprs))
    index_col = f"{output_col}_word"
    bits_col = f"{output_col}_bits"
    bloom_filter = LookupTable(
        changes.groupBy(word_index.alias(index_col)).agg(
            F.bit_or(bitmask).alias(bits_col)
        )
    )

    def flag_changed(df: DataFrame) -> DataFrame:
        joined_df = bloom_filter.join_to(
            df.withColumn(index_col, word_index), [index_col], "left"
        )
        might_contain = F.col(bits_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
        return joined_df.withColumn(output_col, might_contain).drop(index_col, bits_col)

    return flag_changed
