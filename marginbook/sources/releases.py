"""Atomic multi-table publishing, so readers never see a partial run or a mix of two runs.

A job writes its tables to new folders and then commits a small manifest that references them::

    <folder>/data/00000007-<table>-<random>/    Parquet or JSON data written for release 7
    <folder>/releases/00000007.json             manifest of the release's tables and notes
    <folder>/retired/00000007                   marker created when the release is retired

Readers use the latest manifest. A job that fails before committing leaves no manifest, so the
previous release stays current and the job can safely be rerun. If two jobs publish concurrently,
exactly one succeeds. Nothing is overwritten; :mod:`marginbook.sources.retention` deletes data
that is no longer referenced.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from itertools import count
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginbook.concurrency import run_concurrently
from marginbook.errors import (
    ConcurrentWriteError,
    MissingInputError,
    RetiredReleaseError,
)
from marginbook.sources import files, ownership

_COMPACT_AFTER_APPENDS = 32
#: Parquet stores min/max statistics per row group and page, so smaller ones improve data skipping.
_FINE_GRAINED = {
    "parquet.block.row.count.limit": 2**15,
    "parquet.page.row.count.limit": 2**10,
}

Part = str | int


@dataclass(frozen=True)
class Table:
    """Manifest entry describing a table's schema and storage layout.

    ``folders`` maps each data folder to its active partition values, or to ``None`` if all its rows
    are read. The values are those of the last partition column, usually the month. ``merges`` holds
    each folder's compaction level: how many times its rows have been compacted. Keyed tables
    instead record each folder's row and file counts in ``runs``.
    """

    format: str
    schema: dict[str, Any]
    partition_by: list[str]
    folders: dict[str, list[Part] | None]
    merges: dict[str, int] = field(default_factory=dict)
    runs: dict[str, list[int]] = field(default_factory=dict)


@dataclass(frozen=True)
class Release:
    """A consistent snapshot of tables and their metadata (``notes``).

    The ``with_*`` methods write data and return an updated draft, which is not visible to other
    readers until it is published.
    """

    spark: SparkSession
    folder: str
    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest release in a folder, or return an empty release 0 if there is none."""
        manifests = files.list_names(spark, f"{folder}/releases")
        if not manifests:
            return cls(spark, folder)
        return cls.recorded(spark, folder, int(manifests[-1].removesuffix(".json")))

    @classmethod
    def numbered(cls, spark: SparkSession, folder: str, number: int) -> Self:
        """Load a release by number, raising :class:`RetiredReleaseError` if it is retired."""
        release = cls.recorded(spark, folder, number)
        release._refuse_if_retired()
        return release

    @classmethod
    def recorded(cls, spark: SparkSession, folder: str, number: int) -> Self:
        """Load a release from its manifest, even if it has been retired."""
        path = _manifest_path(folder, number)
        if not files.exists(spark, path):
            raise MissingInputError(f"there is no release {number} in {folder}")
        manifest = json.loads(files.read_text(spark, path))
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return cls(spark, folder, number, tables, manifest["notes"])

    @property
    def is_retired(self) -> bool:
        """Whether the release is retired, meaning its data is no longer retained."""
        return files.exists(self.spark, self._retirement_path)

    def retire(self) -> None:
        """Mark this release as retired to block further reads before its data is deleted."""
        with suppress(FileExistsError):
            files.create_text(self.spark, self._retirement_path, "")

    def read(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or a subset of its folders, using the schema in the manifest."""
        if name not in self.tables:
            raise MissingInputError(
                f"no {name} table has been published in {self.folder}"
            )
        table = self.tables[name]
        try:
            return self._load(
                table, list(table.folders) if folders is None else folders
            )
        finally:
            # Check after file listing to guarantee that no files were deleted before being listed.
            self._refuse_if_retired()

    def emptied(self) -> Self:
        """Return a draft with no tables or notes, so nothing carries over to the next release."""
        return replace(self, tables={}, notes={})

    def with_table(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
    ) -> Self:
        """Add or fully replace a table. ``options`` are passed to the DataFrameWriter."""
        path = self.write_folder(name, rows, file_format, options=options)
        return self.with_entry(
            name, Table(file_format, rows.schema.jsonValue(), [], {path: None})
        )

    def with_more_rows(self, name: str, rows: DataFrame) -> Self:
        """Append to a table, creating it if needed. New columns are null in existing rows."""
        table = self.extended_table(name, rows)
        path = self.write_folder(name, rows, table.format)
        return self.with_entry(
            name, replace(table, folders={**table.folders, path: None})
        )

    def with_parts(
        self,
        name: str,
        rows: DataFrame,
        should_replace: Callable[[Part], bool] = lambda partition: True,
        partition_by: Sequence[str] = ("month",),
        file_format: str = "parquet",
        cluster_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ) -> Self:
        """Replace the partitions that match ``should_replace`` (default: all) or occur in ``rows``.

        Matching partitions with no data in ``rows`` are dropped; other partitions are untouched.
        Rows are sorted by ``cluster_by`` within each file to enable data skipping on those columns.
        ``options`` are passed to the DataFrameWriter.
        """
        observation = Observation()
        observed_df = rows.observe(
            observation, F.collect_set(partition_by[-1]).alias("parts")
        )
        sorted_df = observed_df.sortWithinPartitions(*partition_by, *cluster_by)
        options = {**(_FINE_GRAINED if cluster_by else {}), **(options or {})}
        path = self.write_folder(name, sorted_df, file_format, partition_by, options)
        new_values = set(observation.get["parts"])
        existing_folders = self.tables[name].folders if name in self.tables else {}
        folders = {
            existing_path: retained
            for existing_path, values in existing_folders.items()
            if (
                retained := [
                    v for v in values if not should_replace(v) and v not in new_values
                ]
            )
        }
        folders[path] = sorted(new_values)
        schema = rows.schema.jsonValue()
        return self.with_entry(
            name, Table(file_format, schema, list(partition_by), folders)
        )

    def with_each(self, *updates: Callable[[Self], Self]) -> Self:
        """Apply updates concurrently. No two updates may modify the same table or note."""
        tables = dict(self.tables)
        notes = dict(self.notes)
        for draft in run_concurrently(
            self.spark, *(partial(update, self) for update in updates)
        ):
            tables.update(
                item for item in draft.tables.items() if item not in self.tables.items()
            )
            notes.update(
                item for item in draft.notes.items() if item not in self.notes.items()
            )
        return replace(self, tables=tables, notes=notes)

    def compacted(self, name: str) -> Self:
        """Compact the data folders created by repeated appends.

        Compaction is tiered: only folders at the same level are merged, so each row is rewritten a
        logarithmic number of times as the table grows.
        """
        draft = self
        for level in count() if name in self.tables else ():
            table = draft.tables[name]
            tier = [
                path for path in table.folders if table.merges.get(path, 0) == level
            ]
            if len(tier) < _COMPACT_AFTER_APPENDS:
                break
            compacted_path = draft.write_folder(
                name, draft.read(name, tier).hint("rebalance")
            )
            levels = {
                path: table.merges.get(path, 0)
                for path in table.folders
                if path not in tier
            }
            levels[compacted_path] = level + 1
            draft = draft.with_entry(
                name, replace(table, folders=dict.fromkeys(levels), merges=levels)
            )
        return draft

    def last_written(self, name: str) -> DataFrame:
        """Read only the rows added by the most recent write to a table."""
        return self.read(name, list(self.tables[name].folders)[-1:])

    def with_notes(self, **notes: Any) -> Self:
        """Add or replace small JSON-serialisable metadata values in the manifest."""
        return replace(self, notes={**self.notes, **notes})

    def publish(self) -> Self:
        """Atomically commit this draft as the latest release."""
        release = replace(self, number=self.number + 1)
        tables = {name: asdict(table) for name, table in release.tables.items()}
        manifest = json.dumps(
            {"notes": release.notes, "tables": tables}, ensure_ascii=False
        )
        try:
            files.create_text(
                self.spark, _manifest_path(self.folder, release.number), manifest
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job has published in {self.folder}"
            ) from error
        return release

    def write_folder(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ) -> str:
        """Write rows for the next release to a new data folder, and return its relative path."""
        prefix = f"{self.number + 1:08d}-{name}"
        path = f"data/{ownership.allocate_folder(self.spark, f'{self.folder}/data', prefix)}"
        writer = rows.write.format(file_format).options(**(options or {}))
        writer.partitionBy(*partition_by).save(f"{self.folder}/{path}")
        return path

    def extended_table(self, name: str, rows: DataFrame) -> Table:
        """Return a table's entry, or a new one, adding new columns in ``rows`` to its schema."""
        table = self.tables.get(
            name, Table("parquet", StructType().jsonValue(), [], {})
        )
        existing_schema = StructType.fromJson(table.schema)
        new_fields = [
            column for column in rows.schema if column.name not in existing_schema.names
        ]
        return replace(
            table, schema=StructType([*existing_schema, *new_fields]).jsonValue()
        )

    def with_entry(self, name: str, table: Table) -> Self:
        """Add or replace the manifest entry for a table whose data is already written."""
        return replace(self, tables={**self.tables, name: table})

    @property
    def _retirement_path(self) -> str:
        return f"{self.folder}/retired/{self.number:08d}"

    def _refuse_if_retired(self) -> None:
        if self.is_retired:
            raise RetiredReleaseError(
                f"release {self.number} of {self.folder} has been retired; open a newer one"
            )

    def _load(self, table: Table, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        reader = (
            self.spark.read.format(table.format)
            .schema(schema)
            .option("mode", "FAILFAST")
        )
        if not table.partition_by:
            paths = [f"{self.folder}/{path}" for path in folders]
            return reader.load(paths, recursiveFileLookup=True)

        def read_active_partitions(path: str) -> DataFrame:
            df = reader.load(f"{self.folder}/{path}")
            partitions = table.folders[path]
            return df.where(F.col(table.partition_by[-1]).isin(partitions)).select(
                *schema.names
            )

        return reduce(DataFrame.union, map(read_active_partitions, folders))


def publish_table(
    rows: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish a new release that adds or replaces one table, and return the stored table."""
    draft = Release.latest(rows.sparkSession, folder).with_table(
        name, rows, file_format
    )
    return draft.publish().read(name)


def parse_release_number(folder_name: str) -> int:
    """Return the release number in a data folder's name, or 0 if it has no numeric prefix."""
    prefix, _, _ = folder_name.partition("-")
    return int(prefix) if prefix.isdecimal() else 0


def _manifest_path(folder: str, number: int) -> str:
    return f"{folder}/releases/{number:08d}.json"
