"""Helpers for building small test tables. All rows are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginbook import Ledger, Policy
from marginbook.sources.schemas import CHANGES, TRACKER

Record = dict[str, Any]

ONE_ROW_REGION_POLICY = Policy(min_rows_per_region=1, default_region="NORTH")
FEED_START = datetime(2026, 8, 13)


def deal(
    entity_id: int | None = 1,
    region: str | None = "NORTH",
    sold: str | None = "2024-01-15",
    **fields: Any,
) -> Record:
    """Build a tracker row. Unspecified columns are null."""
    invoice_date = date.fromisoformat(sold) if sold else None
    return {
        "entity_id": entity_id,
        "region": region,
        "invoice_date": invoice_date,
        **fields,
    }


def make_change(
    change_id: int, day: float, row: Record, delay: float = 0, op: str = "upsert"
) -> Record:
    """Build a change event ``day`` days after ``FEED_START``, received ``delay`` days later."""
    changed_at = FEED_START + timedelta(days=day)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(days=delay),
    }
    return {"change_id": change_id, "op": op, **timestamps, **row}


def make_deletion(
    change_id: int, day: float, entity_id: int, delay: float = 0
) -> Record:
    """Build a delete event for ``entity_id``."""
    return make_change(change_id, day, {"entity_id": entity_id}, delay, op="delete")


def make_arrow_table(rows: Iterable[Record], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_tracker_file(
    row: Record, without: Iterable[str] = (), **overrides: Any
) -> pa.Table:
    """Build a one-row tracker table with schema drift: missing, renamed or retyped columns."""
    replaced = [name.lower() for name in overrides if name.lower() in TRACKER.names]
    table = make_arrow_table([row], TRACKER).drop([*without, *replaced])
    for name, value in overrides.items():
        table = table.append_column(name, pa.array([value]))
    return table


def make_tracker_df(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, TRACKER), TRACKER)


def make_changes_df(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, CHANGES), CHANGES)


def make_ledger(
    spark: SparkSession, rows: Iterable[Record], policy: Policy = ONE_ROW_REGION_POLICY
) -> Ledger:
    return Ledger.from_tracker(make_tracker_df(spark, rows), policy)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls last."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
