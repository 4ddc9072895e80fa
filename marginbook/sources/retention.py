"""Release retention: keep the latest releases and delete data that only older ones reference.

Cleanup first *retires* older releases, so reading one raises a clear error. Their manifests are
kept as history. It then finds data that no retained release references: entire folders, including
those from aborted runs, and replaced partitions in folders that are otherwise still in use.

Cleanup is safe to run at any time and needs no locks or timestamps. Each data folder is named after
its target release. Until that release number is published, the folder may belong to a running job
and is skipped. Once it is published, no later release can start referencing the folder.

Only data written by this process is deleted, which keeps a long-running job's storage usage stable.
Data written by earlier processes is reported instead, to be deleted with external storage tools.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from posixpath import basename
from typing import Self
from urllib.parse import unquote

from pyspark.sql import SparkSession

from marginbook.sources import files, ownership
from marginbook.sources.releases import Release, parse_release_number

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanupResult:
    """Unused folders that were deleted (``freed``) or belong to earlier processes (``left``)."""

    freed: list[str]
    left: list[str]

    def __add__(self, other: Self) -> Self:
        return type(self)(self.freed + other.freed, self.left + other.left)


def clean_up(spark: SparkSession, folder: str, keep: int = 2) -> CleanupResult:
    """Retire all but the latest ``keep`` releases. Rerunning completes an interrupted cleanup.

    With ``keep >= 2``, in-flight reads of the previous release can finish after a new publish.
    """
    if keep < 1:
        raise ValueError("at least the newest release has to be kept")
    return retire_before(spark, folder, Release.latest(spark, folder).number - keep + 1)


def retire_before(spark: SparkSession, folder: str, number: int) -> CleanupResult:
    """Like :func:`clean_up`, but retire releases before ``number``. The latest is always kept."""
    retained = list_retained_releases(spark, folder)
    while len(retained) > 1 and retained[0].number < number:
        retained.pop(0).retire()

    result = CleanupResult([], [])
    for name, paths in _find_unused_paths(spark, folder, retained).items():
        (result.freed if ownership.is_owned_folder(name) else result.left).extend(paths)
        if (basenames := set(map(basename, paths))) == {name}:
            ownership.remove_own(name)
        else:
            ownership.remove_owned_partitions(name, basenames)
    if result.left:
        log.warning(
            "%d unused folders of earlier runs remain in %s", len(result.left), folder
        )
    return result


def list_retained_releases(spark: SparkSession, folder: str) -> list[Release]:
    """Return the releases that have not been retired, oldest first."""
    numbers = range(Release.latest(spark, folder).number, 0, -1)
    newest_first = (Release.recorded(spark, folder, number) for number in numbers)
    return list(takewhile(lambda release: not release.is_retired, newest_first))[::-1]


def find_unused_folders(spark: SparkSession, folder: str, keep: int = 2) -> list[str]:
    """Return the paths that :func:`clean_up` would treat as unused (a dry run)."""
    unused = _find_unused_paths(
        spark, folder, list_retained_releases(spark, folder)[-keep:]
    )
    return [path for paths in unused.values() for path in paths]


def _find_unused_paths(
    spark: SparkSession, folder: str, retained: Sequence[Release]
) -> dict[str, list[str]]:
    """Map data folder names to unused paths: the whole folder, or its unreferenced partitions."""
    fully_referenced = set()
    partitions = defaultdict(set)
    depths = {}
    for table in (table for release in retained for table in release.tables.values()):
        for path, values in table.folders.items():
            if values is None:
                fully_referenced.add(basename(path))
            else:
                partitions[basename(path)].update(
                    f"{table.partition_by[-1]}={v}" for v in values
                )
                depths[basename(path)] = len(table.partition_by)

    unused = {}
    latest_number = retained[-1].number if retained else -1
    for name in files.list_names(spark, f"{folder}/data"):
        if name in fully_referenced or parse_release_number(name) > latest_number:
            continue
        paths = [f"{folder}/data/{name}"]
        for _ in range(depths.get(name, 0)):
            paths = [
                f"{path}/{child}"
                for path in paths
                for child in files.list_names(spark, path)
            ]
        if stale := [
            path for path in paths if unquote(basename(path)) not in partitions[name]
        ]:
            unused[name] = stale
    return unused
