"""Release tables with lookups and updates by key, so a batch's cost scales with the keys it uses.

An update appends a sorted *run* of new rows without rewriting existing data. A read collects a
key's rows from all runs and *folds* them into its current state, for example by summing them.
Size-tiered compaction keeps the number of runs low and write amplification logarithmic.

Each run is bucketed into files by key hash, and sorted by that hash into small row groups that each
have a Parquet Bloom filter. A key lookup opens one file per run and reads only the row groups that
contain the key.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginbook.functions.literals import isin_integers
from marginbook.operators.joins import LookupTable
from marginbook.sources import files
from marginbook.sources.releases import Release

_HASH, _FILE = "key_hash", "key_file"
_ROWS_PER_FILE = 2**18
_RUNS_PER_MERGE = 8
#: Above this many lookup keys per row group, nearly all row groups would be read anyway.
_KEYS_PER_GROUP = 4
_MOST_LISTED_KEYS = 2**16


@dataclass(frozen=True)
class KeyedTable:
    """A table with a ``key`` column and a ``fold`` function that reduces any subset of its rows."""

    name: str
    key: str
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows
    rows_per_group: int = 1024

    def read(self, release: Release) -> DataFrame:
        """Return the current state of every key."""
        return self.fold(release.read(self.name))

    def fetch(self, release: Release, keys: LookupTable) -> DataFrame:
        """Look up the unfolded rows for distinct keys, joined with the other columns of ``keys``.

        Falls back to a full table scan when there are too many keys for data skipping to help.
        """
        spark = release.spark
        table = release.tables[self.name]
        n_row_groups = (
            sum(n_rows for n_rows, _ in table.runs.values()) / self.rows_per_group
        )
        if keys.n_rows > min(_KEYS_PER_GROUP * n_row_groups, _MOST_LISTED_KEYS):
            return keys.join_to(release.read(self.name), [self.key])

        hashes = [key_hash for (key_hash,) in keys.table.select(self._hash()).collect()]
        paths = (
            f"{release.folder}/{run}/{_FILE}={bucket}"
            for run, (_, n_files) in table.runs.items()
            for bucket in {key_hash % n_files for key_hash in hashes}
        )
        reader = spark.read.schema(StructType.fromJson(table.schema).add(_HASH, "long"))
        rows = reader.parquet(*(path for path in paths if files.exists(spark, path)))
        return keys.join_to(
            rows.where(isin_integers(_HASH, hashes)).drop(_HASH), [self.key]
        )

    def append(self, draft: Release, rows: DataFrame, n_rows: int) -> Release:
        """Append a run, creating the table if needed. ``n_rows`` only determines the file count."""
        while runs := self._due_for_merging(draft):
            total_rows = sum(draft.tables[self.name].runs[run][0] for run in runs)
            draft = self._with_run(
                draft, self.fold(draft.read(self.name, runs)), total_rows, runs
            )
        return self._with_run(draft, rows, n_rows, replaced=[])

    def _hash(self) -> Column:
        return F.xxhash64(F.col(self.key).cast("string"))

    def _due_for_merging(self, draft: Release) -> list[str]:
        runs_by_tier = defaultdict(list)
        if table := draft.tables.get(self.name):
            for run, (n_rows, _) in table.runs.items():
                runs_by_tier[int(math.log(n_rows + 1, _RUNS_PER_MERGE))].append(run)
        return next(
            (runs for runs in runs_by_tier.values() if len(runs) >= _RUNS_PER_MERGE), []
        )

    def _with_run(
        self, draft: Release, rows: DataFrame, n_rows: int, replaced: Sequence[str]
    ) -> Release:
        n_files = n_rows // _ROWS_PER_FILE + 1
        write_metrics = Observation()
        clustered = (
            rows.withColumns(
                {_HASH: self._hash(), _FILE: F.pmod(self._hash(), n_files)}
            )
            .hint("rebalance", _FILE)
            .observe(write_metrics, F.count("*").alias("n_rows"))
            .sortWithinPartitions(_FILE, _HASH)
        )
        options = {
            "parquet.block.row.count.limit": self.rows_per_group,
            f"parquet.bloom.filter.enabled#{_HASH}": True,
            f"parquet.bloom.filter.expected.ndv#{_HASH}": self.rows_per_group,
            # Keep this low: one false positive among thousands of keys forces a row group read.
            f"parquet.bloom.filter.fpp#{_HASH}": 1e-7,
        }
        path = draft.write_folder(self.name, clustered, "parquet", [_FILE], options)
        table = draft.extended_table(self.name, rows)
        runs = {run: stats for run, stats in table.runs.items() if run not in replaced}
        runs[path] = [write_metrics.get["n_rows"], n_files]
        return draft.with_entry(
            self.name, replace(table, folders=dict.fromkeys(runs), runs=runs)
        )
