"""Spark session configuration for the CLI. The library itself works with any session."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from marginbook.sources.scratch import CHECKPOINT_SETTING

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh runs the same wide stages several times, and they are expensive to compile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders slow down codegen and cause every stage to compile twice.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the full plan description after each stage, which is slow for wide plans.
    "spark.sql.ui.explainMode": "simple",
    # Listing 20 years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "240",
}

_active_context_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def session_builder(
    app_name: str = "marginbook", scratch: str | None = None
) -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The caller sets the master and resources.

    ``scratch`` is the folder for intermediate tables. It cannot be changed on a running session.
    """
    builder = SparkSession.builder.appName(app_name).config(map=_SETTINGS)
    return builder.config(CHECKPOINT_SETTING, scratch) if scratch else builder


@contextmanager
def unless_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config key, unless the caller has already set it on the session.

    Contexts are reference-counted and may overlap across threads. The last to exit unsets the key.
    """
    with _settings_lock:
        is_managed = (
            _active_context_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if is_managed:
            spark.conf.set(key, value)
            _active_context_counts[spark, key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _settings_lock:
                _active_context_counts[spark, key] -= 1
                if not _active_context_counts[spark, key]:
                    del _active_context_counts[spark, key]
                    spark.conf.unset(key)
