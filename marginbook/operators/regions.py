"""Map raw region labels to reporting regions."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import or_zero
from marginbook.operators.joins import LookupTable
from marginbook.operators.ranking import with_row_numbers
from marginbook.policy import DEFAULT_POLICY, OTHER, TOTAL, Policy
from marginbook.sources.layout import get_broadcast_limit

_MAX_INLINE_REGIONS = 2000
_MAX_INLINE_NAME_BYTES = 8192
_REGION_COUNTS_SCHEMA = pa.schema({"region": pa.string(), "n_rows": pa.int64()})


def label_or_default(label: Column | str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the region label, or the default region if it is null."""
    return F.coalesce(label, F.lit(policy.default_region))


def count_labels(
    sales: DataFrame, policy: Policy = DEFAULT_POLICY, count: str | None = None
) -> DataFrame:
    """Count all sold deals (``n_rows``) and explicitly ``labelled`` ones per ``label``.

    ``sales`` must have a ``raw_region`` column. Each row counts as one deal unless ``count`` names
    a column of pre-aggregated counts. Unlabelled deals are assigned to the default region.
    """
    deal_count = F.col(count) if count else F.lit(1)
    return sales.groupBy(label_or_default("raw_region", policy).alias("label")).agg(
        F.sum(deal_count).alias("n_rows"),
        F.sum(F.when(F.col("raw_region").isNotNull(), deal_count)).alias("labelled"),
    )


def resolve_reporting_region(
    labelled_count: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Map ``label`` to its reporting region. Unlabelled deals do not count toward the threshold."""
    is_rare = labelled_count.between(1, policy.min_rows_per_region - 1)
    is_rare &= ~F.col("label").isin(*policy.always_shown_regions)
    return F.when(is_rare, OTHER).otherwise(F.col("label"))


def map_labels_to_regions(
    sales: DataFrame, policy: Policy = DEFAULT_POLICY, count: str | None = None
) -> DataFrame:
    """Return each ``label`` with its deal count (``n_rows``) and reporting ``region``."""
    region = resolve_reporting_region(F.col("labelled"), policy).alias("region")
    return count_labels(sales, policy, count).select("label", "n_rows", region)


class ReportingRegions:
    """The reporting regions, derived from all ``sales`` (see :func:`count_labels`).

    ``table`` holds each ``region`` and its sold deal count (``n_rows``). It excludes rare labels,
    whose number grows with the tracker, so it is usually small enough to inline in query plans.
    If there are too many regions or a name is too long, it is materialized and joined instead.
    """

    def __init__(
        self,
        sales: DataFrame,
        policy: Policy = DEFAULT_POLICY,
        count: str | None = None,
    ):
        self._policy = policy
        labels = map_labels_to_regions(sales, policy, count)
        self.table = labels.groupBy("region").agg(F.sum("n_rows").alias("n_rows"))
        self._listed = _collect_counts_if_small(self.table)
        if self._listed is None:
            self.table = self.lookup.table
        else:
            counts = pa.table(
                [list(self._listed), list(self._listed.values())],
                schema=_REGION_COUNTS_SCHEMA,
            )
            self.table = sales.sparkSession.createDataFrame(counts).coalesce(1)

    @cached_property
    def lookup(self) -> LookupTable:
        """The lookup table for joins on ``region``."""
        return LookupTable(self.table)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``region``: the row's ``raw_region`` if that is a reporting region, else Other."""
        label = label_or_default("raw_region", self._policy)
        if self._listed is not None:
            is_reporting_region = label.isin(list(self._listed))
            return df.withColumn(
                "region", F.when(is_reporting_region, label).otherwise(OTHER)
            )
        joined = self.lookup.join_to(df.withColumn("region", label), ["region"], "left")
        region = F.when(F.col("n_rows").isNotNull(), F.col("region")).otherwise(OTHER)
        return joined.withColumn("region", region).drop("n_rows")

    def entries(self) -> DataFrame:
        """Return the regions plus a total row, as ``region``, ``is_total`` and ``n_rows``."""
        return with_total_entry(self.table)

    def numbered_entries(self) -> DataFrame:
        """Return :meth:`entries` with ``region_order``. Small tables are ranked in one task."""
        if self._listed is None:
            return with_region_order(self.entries())
        region_order = F.row_number().over(Window.orderBy(region_sort_key()))
        return self.entries().withColumn("region_order", region_order)


def with_total_entry(regions: DataFrame) -> DataFrame:
    """Append a total row that sums ``n_rows`` across all regions."""
    total = regions.agg(F.lit(TOTAL), F.lit(True), or_zero(F.sum("n_rows")))
    return regions.select("region", F.lit(False).alias("is_total"), "n_rows").union(
        total
    )


def with_total_rows(df: DataFrame, into: str = "region") -> DataFrame:
    """Emit each row twice: once for its own region and once for the all-regions total.

    ``is_total`` distinguishes the total from a real region that happens to be named Total.
    """
    exploded = df.selectExpr("*", "explode(array(false, true)) AS is_total")
    return exploded.withColumn(
        into, F.when(F.col("is_total"), TOTAL).otherwise(F.col("region"))
    )


def region_sort_key() -> Column:
    """Return the report sort key: regions by descending deal count, then Other, then the total."""
    return F.struct(
        "is_total",
        (F.col("region") == OTHER).alias("is_other"),
        (-F.col("n_rows")).alias("smallness"),
        "region",
    )


def with_region_order(entries: DataFrame) -> DataFrame:
    """Add ``region_order``, each entry's 1-based position in reports."""
    numbered = with_row_numbers(entries, [], [region_sort_key()], into="region_order")
    return numbered.withColumn("region_order", F.col("region_order").cast("int"))


def _collect_counts_if_small(regions: DataFrame) -> dict[str, int] | None:
    """Collect deal counts by region, or return ``None`` if too large to inline in a query plan."""
    max_broadcast_rows = (
        get_broadcast_limit(regions.sparkSession) // _MAX_INLINE_NAME_BYTES
    )
    max_regions = min(_MAX_INLINE_REGIONS, max_broadcast_rows)
    if max_regions <= 0:
        return None
    name = F.when(F.octet_length("region") <= _MAX_INLINE_NAME_BYTES, F.col("region"))
    counts = dict(regions.select(name, "n_rows").take(max_regions + 1))
    return counts if len(counts) <= max_regions and None not in counts else None
