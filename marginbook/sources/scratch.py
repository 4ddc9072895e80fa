"""Scratch space on shared storage, so intermediate results survive executor loss."""

import atexit
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from marginbook.errors import MarginbookError
from marginbook.sources import ownership

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_materializations: ContextVar[list[str]] = ContextVar("short_lived_steps")
_unscoped_materializations: list[str] = []


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Allocate a scratch folder under ``spark.checkpoint.dir`` and return its path.

    The setting is optional only in local mode, which falls back to the warehouse directory.
    The folder is deleted when the enclosing :func:`short_lived_steps` exits, or else on shutdown.
    """
    parent = _application_folder(spark)
    name = ownership.allocate_folder(spark, parent, prefix)
    _scoped_materializations.get(_unscoped_materializations).append(name)
    return f"{parent}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to shared storage as Parquet and read it back.

    This truncates lineage like a checkpoint but preserves column pruning and predicate pushdown.
    See :func:`new_scratch_path` for the lifetime of the data.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """Delete the scratch folders and tables created within this context when it exits.

    This prevents jobs that process many batches from filling shared storage. DataFrames backed by
    these tables must not be used after the context exits.
    """
    created_folders: list[str] = []
    token = _scoped_materializations.set(created_folders)
    try:
        yield
    finally:
        _scoped_materializations.reset(token)
        for name in created_folders:
            ownership.remove_own(name)


@atexit.register
def _cleanup_unscoped_materializations() -> None:
    # Best effort: the tables cannot be deleted if the Spark JVM has already exited.
    with suppress(Py4JError, OSError):
        for name in _unscoped_materializations:
            ownership.remove_own(name)


def _application_folder(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
            raise MarginbookError(
                f"start Spark with {CHECKPOINT_SETTING} (--scratch on the command line) "
                "set to a folder that all executors share"
            )
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    return f"{root.rstrip('/')}/marginbook-{spark.sparkContext.applicationId}"
