"""Build, publish and format the profit-and-loss statement by region and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.chart import ACCOUNTING, LINES, SYNTHETIC, UNITS
from marginbook.functions.money import cast_amounts_to_double
from marginbook.jobs.refresh import (
    full_refresh,
    publish_statement,
    refresh,
    get_or_publish_statement,
    write_snapshot,
)
from marginbook.ledger import Ledger
from marginbook.operators.custom_lines import (
    apply_formulas,
    get_required_lines,
    resolve_formulas,
)
from marginbook.operators.lines import sum_lines, unpivot_lines
from marginbook.operators.periods import latest_year
from marginbook.operators.statement import (
    CELL_KEY,
    MONTH_KEY,
    REGION_KEY,
    format_page,
    pivot_by_month,
    is_drillable,
    nest_statement,
    page,
    pending_amounts,
    revenue_share,
    statement_cells,
)
from marginbook.sources.scratch import new_scratch_path
from marginbook.sources.tables import read_catalog, read_table, read_tracker


def margin_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return booked contribution margin and its revenue share by region for the last 12 months."""
    ledger = Ledger.open(spark, source)
    lines = [UNITS, "revenue", "contribution_margin"]
    statement = ledger.statement(lines, [ACCOUNTING], ledger.months("last_12"))
    cells = unpivot_lines(
        statement, [*MONTH_KEY, UNITS, "revenue"], ["contribution_margin"]
    )
    overview = cells.withColumn("revenue_share", revenue_share()).drop("view", "line")
    return cast_amounts_to_double(
        overview.withColumnRenamed("value", "contribution_margin")
    )


def pnl_by_region_month(
    spark: SparkSession, source: str, view: str = ACCOUNTING
) -> DataFrame:
    """Sum one view's lines by region and month, without total rows."""
    prepared = Ledger.open(spark, source).prepared()
    return cast_amounts_to_double(
        sum_lines(prepared, ["region", "month"], views=[view])
    )


def pnl_with_total(
    spark: SparkSession, source: str, view: str = ACCOUNTING
) -> DataFrame:
    """Sum one view's lines by region and month, with a monthly total across all regions."""
    return cast_amounts_to_double(Ledger.open(spark, source).statement(views=[view]))


def pnl_long(spark: SparkSession, source: str, view: str = SYNTHETIC) -> DataFrame:
    """Return one view of the statement in long format for charting tools."""
    return cast_amounts_to_double(
        statement_cells(Ledger.open(spark, source).statement(views=[view]))
    )


def pnl_both_views(spark: SparkSession, source: str) -> DataFrame:
    """Compute the booked and estimate-first statements in a single pass over the deals."""
    return cast_amounts_to_double(Ledger.open(spark, source).statement())


def pnl_nested(spark: SparkSession, source: str) -> DataFrame:
    """Return a JSON document per view and region, with values keyed by month and then line."""
    nested = nest_statement(Ledger.open(spark, source).statement())
    return nested.select(*REGION_KEY, F.to_json("months").alias("months"))


def refresh_statement(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the statement from a snapshot, and return its cells as read back from the JSON."""
    output = output or new_scratch_path(spark, "refresh")
    write_snapshot(read_tracker(spark, source), source, output)
    publication = refresh(spark, output, read_catalog(spark, source), with_facts=False)
    return cast_amounts_to_double(statement_cells(publication.statement()))


def statement_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the statement as JSON and return each document's month range and report order."""
    publication = publish_statement(
        spark, source, output or new_scratch_path(spark, "statement")
    )
    documents = (
        publication.statement()
        .groupBy(*REGION_KEY)
        .agg(
            F.count("*").alias("n_months"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )
    return documents.join(publication.region_entries(), ["region", "is_total"])


def published_read(spark: SparkSession, source: str) -> DataFrame:
    """Run a full refresh and join the published monthly totals to their fact row counts."""
    publication = full_refresh(spark, source, new_scratch_path(spark, "refresh"))
    totals = publication.statement().where("is_total")
    fact_counts = (
        publication.facts()
        .groupBy("view", "month")
        .agg(F.count("*").alias("fact_rows"))
    )
    joined = totals.join(fact_counts, ["view", "month"], "full")
    return cast_amounts_to_double(
        joined, "view", "month", UNITS, "revenue", "contribution_margin", "fact_rows"
    )


def full_refresh_restart(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a snapshot, resume the refresh from it and return a summary of the publication."""
    output = output or new_scratch_path(spark, "refresh")
    write_snapshot(read_tracker(spark, source), source, output)
    return full_refresh(spark, source, output).describe()


def statement_page(
    spark: SparkSession,
    source: str,
    period: str = "last_12",
    published: str | None = None,
) -> DataFrame:
    """Return each region's published statement with revenue shares and drill-down flags."""
    publication = get_or_publish_statement(spark, source, published)
    statement = publication.statement()
    regions = publication.region_entries()
    cells = page(statement, regions, publication.catalog, publication.months(period))
    return cast_amounts_to_double(cells.drop("revenue"))


def statement_formatted(
    spark: SparkSession, source: str, period: str = "last_6"
) -> DataFrame:
    """Format the statement for ``period`` as printable text, with amounts in thousands."""
    ledger = Ledger.open(spark, source)
    months = ledger.months(period)
    statement = ledger.statement(months=months)
    cells = page(
        statement, ledger.region_entries(), read_catalog(spark, source), months
    )
    return format_page(cells).select(*CELL_KEY, "value_text", "share_text")


def statement_grid(spark: SparkSession, source: str) -> DataFrame:
    """Pivot the latest year's statement, with lines as rows and months as columns."""
    ledger = Ledger.open(spark, source)
    year = latest_year(ledger.axis)
    month_columns = {
        f"m{month:02d}": f"{year or 0:04d}-{month:02d}" for month in range(1, 13)
    }
    statement = ledger.statement(months=ledger.months("year"))
    pivoted = pivot_by_month(
        statement, ledger.region_entries(), read_catalog(spark, source), month_columns
    )
    with_year = pivoted.withColumn("year", F.lit(year).cast("int"))
    return cast_amounts_to_double(
        with_year, *REGION_KEY, "line", "line_no", "year", *month_columns
    )


def pending_lines(spark: SparkSession, source: str) -> DataFrame:
    """Sum the amounts on lines whose definitions are pending accounting approval."""
    pending = read_catalog(spark, source).pending()
    return cast_amounts_to_double(
        pending_amounts(Ledger.open(spark, source).statement(pending.names), pending)
    )


def line_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Return the reporting chart of accounts with each line's all-time total per view."""
    catalog = read_catalog(spark, source)
    totals = sum_lines(Ledger.open(spark, source).sold(), [])
    fields = [
        "line_no",
        "line_label",
        "parent_line",
        "line_type",
        "expected_sign",
        "only_view",
    ]
    lines = unpivot_lines(totals, ["view"], value="amount")
    return cast_amounts_to_double(lines.select("*", *map(catalog.attribute, fields)))


def view_visible_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the statement cells for the lines visible in each view."""
    cells = statement_cells(Ledger.open(spark, source).statement())
    return cast_amounts_to_double(cells.where(read_catalog(spark, source).is_shown()))


def headline_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the statement's KPIs, cost categories and totals, excluding detail lines."""
    headline = read_catalog(spark, source).headline()
    cells = statement_cells(Ledger.open(spark, source).statement(headline.names))
    return cast_amounts_to_double(cells.where(headline.is_shown()))


def drillable_cells(spark: SparkSession, source: str) -> DataFrame:
    """Return all statement cells that support drill-down to deals."""
    catalog = read_catalog(spark, source)
    cells = statement_cells(
        Ledger.open(spark, source).statement(catalog.drillable().names)
    )
    return cast_amounts_to_double(
        cells.where(catalog.is_shown() & is_drillable(catalog))
    )


def pct_of_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return each cell with its share of revenue for the same view, region and month."""
    cells = unpivot_lines(
        Ledger.open(spark, source).statement(), [*MONTH_KEY, "revenue"], LINES
    )
    return cast_amounts_to_double(
        cells.withColumn("revenue_share", revenue_share()).drop("revenue")
    )


def custom_line_statement(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate analyst-defined lines by region and month, flagging unresolved definitions."""
    formulas = resolve_formulas(read_table(spark, source, "custom_terms"))
    statement = Ledger.open(spark, source).statement(get_required_lines(formulas))
    return cast_amounts_to_double(apply_formulas(statement, formulas))
