"""Read the published output of a refresh."""

from collections.abc import Sequence
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.catalog import LineCatalog
from marginbook.chart import VIEWS, validate_choices
from marginbook.errors import MissingInputError
from marginbook.operators.periods import MonthlySales, Period
from marginbook.operators.statement import statement_cells, unnest_statement
from marginbook.sources.releases import Release

_RUN_METADATA_TYPES = {
    "raw_rows": "bigint",
    "included_rows": "bigint",
    "excluded_rows": "bigint",
    "first_invoice_date": "date",
    "last_invoice_date": "date",
    "min_rows_per_region": "int",
    "currency": "string",
}


def publication_folder(output: str) -> str:
    """Return the publication path within a refresh's output folder."""
    return f"{output}/publication"


class Publication:
    """A single release of the statement, its catalogs and the fact table.

    All reads through an instance see the same run, even if a newer one is published in the
    meantime.
    """

    def __init__(self, release: Release):
        self.release = release

    @classmethod
    def open(cls, spark: SparkSession, output: str, number: int | None = None) -> Self:
        """Open the latest publication in ``output``, or a retained release by ``number``."""
        if number is not None:
            return cls(Release.numbered(spark, publication_folder(output), number))
        release = Release.latest(spark, publication_folder(output))
        if not release.number:
            raise MissingInputError(
                f"nothing is published in {output}; run a refresh first"
            )
        return cls(release)

    @property
    def run(self) -> dict[str, Any]:
        """Run time, source, currency and unit, cohort basis, region threshold, counts and dates."""
        return self.release.notes["run"]

    @property
    def catalog(self) -> LineCatalog:
        """The line catalog as of this release."""
        return LineCatalog.from_records(self.release.notes["lines"])

    @property
    def axis(self) -> list[str]:
        """The months with sales, in ascending order."""
        return list(self.release.notes["months"])

    @property
    def sales(self) -> dict[str, MonthlySales]:
        """The sales summary for each month in :attr:`axis`."""
        return {
            month: MonthlySales(*sales)
            for month, sales in self.release.notes["months"].items()
        }

    def months(self, preset: str) -> list[str]:
        """Return the months in a preset period, such as ``last_12``."""
        return Period(preset).months(self.axis)

    def region_entries(self) -> DataFrame:
        """Return the reporting regions and the total row, with their ``region_order``."""
        return self.release.read("regions")

    def statement(self) -> DataFrame:
        """Return the statement lines per view, region (or total) and month."""
        return unnest_statement(self.release.read("statement"))

    def facts(
        self, views: Sequence[str] = VIEWS, months: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the fact table, pruning partitions to the selected views and months."""
        validate_choices("view", views, VIEWS)
        facts = self.release.read("facts").where(F.col("view").isin(list(views)))
        return (
            facts if months is None else facts.where(F.col("month").isin(list(months)))
        )

    def describe(self) -> DataFrame:
        """Return one row with the run metadata and each output's size, counted from its files."""
        metadata_cols = (
            F.lit(self.run[name]).cast(dtype).alias(name)
            for name, dtype in _RUN_METADATA_TYPES.items()
        )
        region_count = self.region_entries().agg(F.count_if(~F.col("is_total")))
        fact_count = self.facts().agg(F.count("*"))
        cell_count = statement_cells(self.statement()).agg(
            F.count("value").alias("statement_cells")
        )
        return cell_count.select(
            *metadata_cols,
            region_count.scalar().alias("n_regions"),
            F.lit(len(self.axis)).cast("bigint").alias("n_months"),
            "statement_cells",
            fact_count.scalar().alias("fact_rows"),
        )
