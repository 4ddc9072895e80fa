"""Readers for source tables stored at ``<folder>/<name>.parquet``, as a file or a folder."""

import logging
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marginbook.catalog import LineCatalog
from marginbook.errors import MissingColumnsError, MissingInputError
from marginbook.sources import files
from marginbook.sources.evolution import describe_file_schemas, read_parquet
from marginbook.sources.schemas import DECLARED_SCHEMAS
from marginbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_QUOTED_OR_BRACES = re.compile(
    r"""(?s)(['"])(?:\\.|(?!\1).)*\1|\{(?P<table>[A-Za-z_]\w*)}|[{}]"""
)


def read_table(
    spark: SparkSession, folder: str, name: str, stamped: bool = False
) -> DataFrame:
    """Read a table with the merged schema of its files, so missing columns can be detected.

    See :mod:`marginbook.sources.evolution` for schema evolution and the ``stamped`` option.
    """
    path = _table_path(spark, folder, name)
    return read_parquet(spark, path, DECLARED_SCHEMAS.get(name, ()), stamped=stamped)


def summarize_file_schemas(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return a table's distinct file schemas and how each differs from the declared schema."""
    return describe_file_schemas(
        spark, _table_path(spark, folder, name), DECLARED_SCHEMAS.get(name, ())
    )


def read_tracker(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    stamped: bool = False,
) -> DataFrame:
    """Read the deal tracker (one row per home expected) from ``warehouse``, or else ``folder``."""
    if warehouse:
        return warehouse.read(spark, stamped)
    return read_table(spark, folder, "deal_tracker", stamped)


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tracker's change feed."""
    return read_table(spark, folder, "tracker_changes")


def read_catalog(spark: SparkSession, folder: str) -> LineCatalog:
    """Read the line catalog, falling back to the standard one if the folder exists but has none."""
    if files.exists(spark, folder) and not files.exists(
        spark, f"{folder}/statement_lines.parquet"
    ):
        log.info(
            "%s has no statement_lines table; using the standard line catalog", folder
        )
        return LineCatalog.standard()
    return LineCatalog.from_table(read_table(spark, folder, "statement_lines"))


def query_tables(spark: SparkSession, folder: str, sql: str) -> DataFrame:
    """Run SQL on a folder's tables using placeholders, e.g. ``SELECT * FROM {deal_tracker}``.

    All other braces, including any inside quoted strings, are treated as literals.
    """
    names = {match["table"] for match in _QUOTED_OR_BRACES.finditer(sql)} - {None}

    def escape_braces(match: re.Match) -> str:
        return (
            match[0]
            if match["table"]
            else match[0].replace("{", "{{").replace("}", "}}")
        )

    template = _QUOTED_OR_BRACES.sub(escape_braces, sql) if names else sql
    return spark.sql(
        template, **{name: read_table(spark, folder, name) for name in names}
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` listing any required columns missing from ``df``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"the input lacks the columns {', '.join(missing)}")


def _table_path(spark: SparkSession, folder: str, name: str) -> str:
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        raise MissingInputError(f"the table {name} is missing: nothing found at {path}")
    return path
