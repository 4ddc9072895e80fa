"""Helpers for quoting caller-supplied column names and generating unique temporary ones."""

from pyspark.sql import DataFrame


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL so that it may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it matches no column in ``dfs`` (case-insensitive)."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
