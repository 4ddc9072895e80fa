"""Read the tracker from a configurable warehouse source and map it to the tracker schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from marginbook.chart import validate_choices
from marginbook.sources.evolution import FILE_STAMP, read_parquet
from marginbook.sources.schemas import TRACKER

#: Avoid applying one file's schema to all files: merge ORC schemas and validate each CSV header.
_SCHEMA_OPTIONS_BY_FORMAT = {
    "orc": {"mergeSchema": "true"},
    "csv": {"enforceSchema": "false"},
}


@dataclass(frozen=True)
class Warehouse:
    """A catalog ``table``, or a Spark data source defined by ``format``, ``path`` and ``options``.

    ``columns`` maps tracker columns to SQL expressions where the source uses different names.
    """

    table: str | None = None
    format: str = "parquet"
    path: str | None = None
    # Options may contain credentials, so exclude them from logs and run metadata.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The source name recorded in run metadata."""
        return self.table or self.path or self.format

    def read(self, spark: SparkSession, stamped: bool = False) -> DataFrame:
        """Read the source and conform it to the tracker. ``stamped`` only affects Parquet files."""
        if self.table:
            df = spark.read.options(**self.options).table(self.table)
        elif self.format == "parquet" and self.path:
            unmapped_fields = [
                column for column in TRACKER if column.name not in self.columns
            ]
            df = read_parquet(spark, self.path, unmapped_fields, self.options, stamped)
        else:
            options = {**_SCHEMA_OPTIONS_BY_FORMAT.get(self.format, {}), **self.options}
            df = spark.read.options(**options).load(self.path, self.format)
        return conform_tracker(df, self.columns)


def conform_tracker(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select each tracker column by its expression in ``column_mapping``, falling back to its name.

    Unmatched columns are omitted and reported by the first job that requires them. Amounts keep
    their source type because they are parsed leniently downstream. An invalid date fails the job,
    since coercing it to null would silently drop a sale from the statement.
    """
    validate_choices("tracker column", column_mapping, TRACKER.names)
    exprs = {name.lower(): f"`{name}`" for name in df.columns} | dict(column_mapping)
    present = [name for name in TRACKER.names if name in exprs]
    conformed = [
        _conform_column(F.expr(exprs[name]), name).alias(name) for name in present
    ]
    return df.select(*conformed, *{FILE_STAMP}.intersection(df.columns))


def _conform_column(value: Column, name: str) -> Column:
    match TRACKER[name].dataType:
        case DateType():
            error_message = F.concat(
                F.lit(f"{name} is not a date: "), value.cast("string")
            )
            parsed_date = F.coalesce(
                value.try_cast("date"), F.raise_error(error_message)
            )
            return F.when(F.trim(value.cast("string")) != "", parsed_date)
        case StringType():
            return value.cast("string")
    return value.try_cast("bigint") if name == "holding_days" else value
