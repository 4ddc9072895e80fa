"""Built-in reports. Each is a function that takes a Spark session and the source table directory.

A report needs only the source tables and returns monetary amounts as doubles. Any data it publishes
goes to a new directory under ``spark.checkpoint.dir`` unless an output directory is given, in which
case each run replaces the previous one. Reports that only read published data skip the publish
step when ``published`` points to the output directory of a refresh.

Each module has a matching ``<module>_sql`` with reference implementations in plain DuckDB SQL.
These are independent of the library code, and the tests check that both give the same results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marginbook.plans import (
    analysis,
    changes,
    compare,
    drill,
    facts,
    models,
    periods,
    quality,
    requests,
    sampling,
    statement,
    tracker,
)

Report = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    tracker,
    facts,
    statement,
    periods,
    compare,
    drill,
    requests,
    analysis,
    quality,
    sampling,
    changes,
    models,
)


def get_reports() -> dict[str, Report]:
    """Return all report functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
