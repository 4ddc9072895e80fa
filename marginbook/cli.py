"""Command-line interface. See ``python -m marginbook --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from marginbook import browse
from marginbook.chart import ACCOUNTING, VIEWS
from marginbook.errors import MarginbookError
from marginbook.functions.literals import literal_dataframe
from marginbook.jobs import housekeeping, incremental, ingest, outbox, refresh, tracker
from marginbook.ledger import Ledger
from marginbook.operators.changes import merge_changes
from marginbook.operators.compare import METRICS
from marginbook.operators.drift import profile_field_types
from marginbook.operators.extract import profile_tracker
from marginbook.operators.periods import MODES, PRESETS, Period
from marginbook.plans import get_reports
from marginbook.policy import TOTAL
from marginbook.session import session_builder
from marginbook.settings import Settings
from marginbook.sources import retention, schemas
from marginbook.sources.exports import read_export_files
from marginbook.sources.publication import Publication
from marginbook.sources.scratch import short_lived_steps
from marginbook.sources.tables import (
    read_catalog,
    read_changes,
    read_tracker,
    summarize_file_schemas,
)
from marginbook.streaming import alerts, monitors, statement
from marginbook.streaming.landing import LandingZone

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_STREAMS = {
    "statement": (statement.keep_statement, schemas.TRACKER),
    "current-margin": (statement.keep_current_margin, schemas.CHANGES),
    "alerts": (alerts.keep_alerts, schemas.CHANGES),
    "episodes": (alerts.keep_episodes, schemas.CHANGES),
    "activity": (monitors.keep_activity, schemas.CHANGES),
    "exports": (monitors.keep_exports, schemas.EXPORT_LINES),
}

_SECONDS_BETWEEN_CLEAN_UPS = 600

_PATHS = {
    "source": "folder of the source tables",
    "output": "folder of the snapshot and the publication",
    "folder": "folder for this job's own tables",
    "target": "a refresh's output folder, or another job's folder",
    "files": "file, folder or glob of JSON-lines files",
    "landing": "folder in which Parquet files arrive",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show or save its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marginbook").setLevel(logging.INFO)
    try:
        args.settings = (
            Settings.load(args.settings_file) if args.settings_file else Settings()
        )
        builder = session_builder(scratch=args.scratch)
        result = args.command(
            SparkSession.getActiveSession() or builder.getOrCreate(), args
        )
    except MarginbookError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Snapshot the tracker with its derived fields and show a profile of the snapshot."""
    job_config = args.settings.policy, args.settings.warehouse
    tracker_df = read_tracker(spark, args.source, args.settings.warehouse, stamped=True)
    snapshot = refresh.write_snapshot(tracker_df, args.source, args.output, *job_config)
    return profile_tracker(snapshot.read("deals"))


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the statement and the facts from the snapshot."""
    catalog = read_catalog(spark, args.source)
    return refresh.refresh(spark, args.output, catalog, args.settings.policy).describe()


def _full_refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Extract and refresh, or resume an interrupted run."""
    job_config = args.settings.policy, args.settings.warehouse
    while True:
        with short_lived_steps():
            published = refresh.full_refresh(
                spark, args.source, args.output, *job_config, args.reuse
            )
        if args.keep:
            housekeeping.clean_up(spark, args.output, args.keep)
        if not args.every:
            return published.describe()
        sleep(60 * args.every)


def _publish_month_ends(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the tracker as of each month end in the change feed."""
    job_config = args.settings.policy, args.settings.warehouse
    housekeeping.publish_month_ends(
        spark, args.source, args.output, args.keep, *job_config
    )
    return _list_releases(spark, args)


def _list_releases(spark: SparkSession, args: Arguments) -> DataFrame:
    """List all published releases, including retired ones."""
    return housekeeping.build_release_log(spark, args.output).orderBy("release")


def _clean_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retire a folder's older releases and list the unused paths that can be deleted."""
    result = housekeeping.clean_up(spark, args.target, args.keep)
    result += retention.clean_up(spark, args.target, args.keep)
    return literal_dataframe(
        spark, ({"unused": path} for path in result.left), "unused string"
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Republish the open months with the change feed applied."""
    merged_df = merge_changes(
        _load_tracker(spark, args), read_changes(spark, args.source)
    )
    corrected_ledger = Ledger.from_tracker(merged_df, args.settings.policy)
    refresh.backfill_facts(args.output, corrected_ledger, args.since)


def _export_chunks(spark: SparkSession, args: Arguments) -> None:
    """Export the facts as compact JSON chunks for drill-down clients."""
    ledger = Ledger.from_tracker(_load_tracker(spark, args), args.settings.policy)
    refresh.export_chunks(ledger, args.folder)


def _show_statement(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a region's published statement."""
    published = Publication.open(spark, args.output, args.release)
    return browse.build_statement_table(
        published, args.view, args.region, _parse_period(args)
    )


def _compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare regions on the headline lines."""
    published = Publication.open(spark, args.output, args.release)
    return browse.build_comparison_table(
        published, args.view, args.regions, _parse_period(args), args.metric
    )


def _show_insights(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the best and worst region for each key margin."""
    published = Publication.open(spark, args.output, args.release)
    return browse.insights(published, args.view, args.regions, _parse_period(args))


def _drill(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the deals that make up a published figure."""
    published = Publication.open(spark, args.output, args.release)
    return args.answer(
        published, args.line, args.month or _parse_period(args), args.view, args.region
    )


def _post_digest(spark: SparkSession, args: Arguments) -> None:
    """Write an outbox message for each published cell that contains wrong-sign amounts."""
    published = Publication.open(spark, args.output)
    policy = args.settings.policy
    if args.period is None:
        outbox.post_monthly_reports(
            published.facts(), published.catalog, args.folder, policy
        )
    else:
        headline_catalog = published.catalog.headline()
        months = published.months(args.period)
        outbox.post_period_reports(
            published.facts(), headline_catalog, months, args.folder, policy
        )


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the tracker and save invalid rows for review."""
    return tracker.review_tracker(_load_tracker(spark, args), args.folder)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the change feed into the tracker and save the result."""
    tracker.store_merged(
        _load_tracker(spark, args), read_changes(spark, args.source), args.folder
    )


def _write_history(spark: SparkSession, args: Arguments) -> None:
    """Write the full version history of each changed deal."""
    tracker.store_history(read_changes(spark, args.source), args.folder)


def _update(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a stored statement from the change feed."""
    changes_df = read_changes(spark, args.source)
    policy = args.settings.policy
    incremental.refresh_incrementally(
        _load_tracker(spark, args), changes_df, args.folder, policy
    )
    if args.keep:
        retention.clean_up(spark, args.folder, args.keep)


def _show_file_schemas(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show which of a source table's files have missing, extra or differently typed columns."""
    return summarize_file_schemas(spark, args.source, args.table)


def _show_schema_drift(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show schema drift in export files: missing columns, unknown fields and mixed types."""
    profile_df = profile_field_types(read_export_files(spark, args.files))
    return profile_df.where("status != 'ok'").orderBy("file_name", "field")


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest new export files and show data quality metrics for each file."""
    return ingest.ingest_files(read_export_files(spark, args.files), args.folder).read(
        "files"
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on files arriving in a landing folder."""
    job, schema = _STREAMS[args.job]
    if "policy" in inspect.signature(job).parameters:
        job = partial(job, policy=args.settings.policy)
    query = job(LandingZone(spark, args.landing, schema), args.folder, args.every)
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_SECONDS_BETWEEN_CLEAN_UPS)
        if args.keep:
            retention.clean_up(spark, args.folder, args.keep)


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in report on the source tables."""
    return get_reports()[args.name](spark, args.source)


def _load_tracker(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_tracker(spark, args.source, args.settings.warehouse)


def _parse_month(text: str) -> str:
    """Parse a month in ``YYYY-MM`` format.

    Months are compared as strings, so any other format would select the wrong months.
    """
    try:
        return date.fromisoformat(f"{text}-01").isoformat()[:7]
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month like 2026-07"
        ) from None


def _parse_count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number from 1")
    return int(text)


def _parse_period(args: Arguments) -> Period:
    if args.year is not None:
        return Period("year", year=args.year)
    if args.first or args.last:
        return Period("range", first=args.first, last=args.last)
    return Period(args.period)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marginbook", description="Profit and loss of resold homes."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, settings_file=None)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATHS[path_arg])
        subparser.add_argument(
            "--scratch", metavar="PATH", help="folder for intermediate tables"
        )
        if inspect.signature(command).return_annotation is DataFrame:
            subparser.add_argument("--rows", type=int, default=60, help="rows to show")
            subparser.add_argument(
                "--save", metavar="PATH", help="write all rows as Parquet instead"
            )
        return subparser

    def add_job_command(
        name: str, command: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, command, *path_args)
        help_text = "TOML file with the business rules and the tracker's origin"
        subparser.add_argument(
            "--settings", dest="settings_file", metavar="FILE", help=help_text
        )
        return subparser

    def add_month_arg(
        subparser: argparse.ArgumentParser, flag: str, help_text: str
    ) -> None:
        subparser.add_argument(
            flag, type=_parse_month, metavar="YYYY-MM", help=help_text
        )

    def add_keep_arg(
        subparser: argparse.ArgumentParser, default: int | None = None
    ) -> None:
        help_text = "retire all but the newest N releases, and free what this run wrote for the rest"
        subparser.add_argument(
            "--keep", type=_parse_count, default=default, metavar="N", help=help_text
        )

    def add_query_command(
        name: str, command: Command, default_period: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, command, "output")
        subparser.add_argument(
            "--release", type=_parse_count, help="an earlier release that is kept"
        )
        subparser.add_argument("--view", choices=VIEWS, default=ACCOUNTING)
        subparser.add_argument("--period", choices=MODES, default=default_period)
        subparser.add_argument("--year", type=int, help="one calendar year instead")
        add_month_arg(subparser, "--first", "start of a range instead")
        add_month_arg(subparser, "--last", "end of a range instead")
        return subparser

    add_job_command("extract", _extract, "source", "output")
    add_job_command("refresh", _refresh, "source", "output")
    full_refresh_parser = add_job_command(
        "full-refresh", _full_refresh, "source", "output"
    )
    full_refresh_parser.add_argument(
        "--rebuild", dest="reuse", action="store_false", help="reuse no month"
    )
    full_refresh_parser.add_argument(
        "--every", type=_parse_count, metavar="MINUTES", help="keep refreshing"
    )
    add_keep_arg(full_refresh_parser)
    add_keep_arg(
        add_job_command("month-ends", _publish_month_ends, "source", "output"),
        default=2,
    )
    add_keep_arg(add_command("clean-up", _clean_up, "target"), default=2)
    add_command("releases", _list_releases, "output")
    add_month_arg(
        add_job_command("backfill", _backfill, "source", "output"),
        "since",
        "the first open month",
    )

    add_query_command("statement", _show_statement, "last_12").add_argument(
        "--region", default=TOTAL
    )
    add_query_command("insights", _show_insights, "last_3").add_argument(
        "--regions", nargs="+"
    )
    compare_parser = add_query_command("compare", _compare, "last_3")
    compare_parser.add_argument("--regions", nargs="+")
    compare_parser.add_argument("--metric", choices=METRICS, default="amount")
    drill_parser = add_query_command("drill", _drill, "last_3")
    drill_parser.add_argument("line", help="a statement line, such as holding_admin")
    drill_parser.add_argument("--region", default=TOTAL)
    add_month_arg(drill_parser, "--month", "one monthly cell instead of a period")
    drill_parser.set_defaults(answer=browse.drill_down)
    for flag, handler, help_text in [
        ("--summary", browse.drill_summary, "count and total instead of the list"),
        (
            "--text",
            browse.drill_list,
            "whole amounts and rounded shares, as in a printed report",
        ),
    ]:
        drill_parser.add_argument(
            flag, dest="answer", action="store_const", const=handler, help=help_text
        )

    add_job_command("chunks", _export_chunks, "source", "folder")
    digest_parser = add_job_command("digest", _post_digest, "output", "folder")
    digest_parser.add_argument(
        "--period", choices=PRESETS, help="headline lines over a period instead"
    )
    add_job_command("validate", _validate, "source", "folder")
    add_job_command("merge", _merge, "source", "folder")
    add_keep_arg(add_job_command("update", _update, "source", "folder"))
    add_command("history", _write_history, "source", "folder")
    add_command("ingest", _ingest, "files", "folder")
    add_command("drift", _show_schema_drift, "files")
    layouts_parser = add_command("layouts", _show_file_schemas, "source")
    layouts_parser.add_argument(
        "--table", choices=schemas.DECLARED_SCHEMAS, default="deal_tracker"
    )
    stream_parser = add_job_command("stream", _stream, "landing", "folder")
    add_keep_arg(stream_parser)
    stream_parser.add_argument("--job", choices=_STREAMS, required=True)
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )

    report_parser = add_command("report", _report, "source")
    report_parser.add_argument(
        "name", choices=get_reports(), metavar="name", help="one of those below"
    )
    report_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    report_parser.epilog = "\n".join(
        f"{name}\n    {report.__doc__}" for name, report in get_reports().items()
    )
    return parser
