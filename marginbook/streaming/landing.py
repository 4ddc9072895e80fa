"""Stream Parquet files from a landing zone, with support for schema evolution.

Spark reads a stream with a fixed schema, so one file that stores an amount as a string blocks the
query permanently: every restart fails on that file. A :class:`LandingZone` streams only file paths
and reads each micro-batch of files like a table (see :mod:`marginbook.sources.evolution`).
Each micro-batch is a regular Parquet scan, so column pruning still applies downstream.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marginbook.operators.extract import essential_columns
from marginbook.session import unless_set
from marginbook.sources.evolution import read_with_declared_schema, read_parquet
from marginbook.sources.tables import require_columns

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_PARTITION_TYPE_INFERENCE = "spark.sql.sources.partitionColumnTypeInference.enabled"
_EMPTY_SOURCE_ERRORS = ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND")


class LandingZone:
    """A ``folder`` of incoming files whose rows are conformed to the declared ``schema``.

    Columns missing from a file are filled with nulls. This would silently zero a cost that upstream
    never sends, so an error is raised if a required column is missing from every file so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        files_per_batch: int = 1000,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema.toNullable()
        self._files_per_batch = files_per_batch
        self._never_seen = set(essential_columns(schema.names))

    def files(self) -> DataFrame:
        """Stream the ``path`` of each incoming file without opening the file."""
        reader = self._spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        return reader.load(
            self._folder, maxFilesPerTrigger=self._files_per_batch
        ).select("path")

    def load(self, batch_df: DataFrame) -> DataFrame:
        """Read a micro-batch of paths from :meth:`files` with exactly the declared schema."""
        # Deduplicate: Spark relists a batch's files for each glob-like name, such as "a [1]".
        spark = batch_df.sparkSession
        paths = [row.path for row in batch_df.distinct().collect()]
        if not paths:
            return spark.createDataFrame([], self._schema)
        # Inferring partition types from this batch alone could turn region=007 into the integer 7.
        with unless_set(spark, _PARTITION_TYPE_INFERENCE, "false"):
            df = read_with_declared_schema(spark, self._folder, paths, self._schema)
        if missing_columns := self._never_seen.difference(df.columns):
            require_columns(
                read_parquet(spark, self._folder, self._schema), missing_columns
            )
        self._never_seen.clear()
        return df.to(self._schema)

    def rows(self) -> DataFrame:
        """Stream the files' rows for use with stateful operators. No types are cast."""
        return read_landing_stream(
            self._spark, self._folder, self._schema, self._files_per_batch
        )


#: A streaming job's source: a landing zone or any streaming DataFrame, e.g. from a message queue.
type Feed = LandingZone | DataFrame


def as_row_stream(feed: Feed) -> DataFrame:
    """Return a feed's rows as a streaming DataFrame."""
    return feed.rows() if isinstance(feed, LandingZone) else feed


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream rows from a folder of incoming Parquet files, which must use the declared types.

    Missing columns are allowed as in :class:`LandingZone`, but required ones are checked only once,
    at call time. Spark duplicates a batch's rows if a file name contains a bracket, brace or
    wildcard, so jobs that count every row should use a :class:`LandingZone` instead.
    """
    try:
        require_columns(
            read_parquet(spark, folder, schema), essential_columns(schema.names)
        )
    except AnalysisException as error:
        if error.getCondition() not in _EMPTY_SOURCE_ERRORS:
            raise
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)
