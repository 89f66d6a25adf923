"""Locate field trials, publish them and audit what was published."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldfix import schemas
from fieldfix.errors import IngestError
from fieldfix.operators.cleaning import clean
from fieldfix.operators.extract import (
    fetch,
    materialize_required_details,
    extract_preprocessed_trials,
)
from fieldfix.operators.staging import build_staged_trials
from fieldfix.operators.summaries import RUN_SUMMARIES
from fieldfix.operators.upsert import UPDATE_CONDITIONS
from fieldfix.plans import maintenance, timeline
from fieldfix.plans.ingest import IngestOptions, parse_batch_id, run_ingest
from fieldfix.queries import QUERIES
from fieldfix.schemas import ATTRIBUTES, HISTORY, QUARANTINE, STAGING, TRIALS, UNIFIED
from fieldfix.session import get_session
from fieldfix.sinks.database import DatabaseSinks
from fieldfix.sinks.geojson import export_features
from fieldfix.sinks.parquet import ParquetSinks
from fieldfix.sinks.table import ParquetTable
from fieldfix.sources.tables import TrialSource, read_table
from fieldfix.streaming import jobs
from fieldfix.streaming.runner import read_stream

# Each streaming job with the table that it reads as a stream and whether it needs the others too.
_STREAMING_JOBS = {
    "continuous_ingest": (jobs.continuous_ingest, TRIALS, True),
    "quality_counters": (jobs.quality_counters, TRIALS, True),
    "latest_trials": (jobs.latest_trials, TRIALS, False),
    "change_calendar": (jobs.change_calendar, TRIALS, False),
    "coordinate_pairs": (jobs.coordinate_pairs, ATTRIBUTES, False),
    "map_locations": (jobs.map_locations, UNIFIED, False),
}

# The tables that the jobs write, by name.
_OUTPUT_TABLES = {
    table.name: table
    for table in (
        HISTORY,
        UNIFIED,
        STAGING,
        QUARANTINE,
        schemas.TRIAL_VERSIONS,
        schemas.RUN_LOG,
        *(table for table, _ in RUN_SUMMARIES),
        jobs.LATEST_TRIALS,
        jobs.CALENDAR,
        jobs.COUNTERS,
        jobs.COORDINATE_PAIRS,
        jobs.LOCATIONS,
    )
}

# Summaries have a row per country, level, day or column at most, and are shown whole.
_SUMMARY_TABLES = (
    schemas.RUN_LOG,
    schemas.COLUMN_PROFILE,
    schemas.DAY_COUNTS,
    schemas.COUNTRY_COUNTS,
    schemas.LEVEL_COUNTS,
    jobs.CALENDAR,
    jobs.COUNTERS,
)
_FIRST_ROWS, _ALL_ROWS = 20, 2**31 - 1


def _source(spark: SparkSession, args: argparse.Namespace) -> TrialSource:
    if args.catalog:
        return TrialSource.from_catalog(spark, args.catalog)
    if not args.source:
        raise SystemExit("this job needs --source or --catalog")
    return TrialSource.from_parquet(spark, args.source)


def _show_counts(rows: DataFrame, column: str) -> None:
    rows.groupBy(column).count().orderBy(column).show()


def _write_or_show(rows: DataFrame, output: str | None, is_summary: bool) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_ALL_ROWS if is_summary else _FIRST_ROWS, truncate=False)


def ingest(args: argparse.Namespace) -> None:
    """Run the daily job once and print what it did."""
    spark = get_session()
    options = IngestOptions(
        lookback=timedelta(days=args.lookback_days),
        guard=UPDATE_CONDITIONS[args.guard],
        by_bounds=args.by_bounds,
        report=args.report,
        strict=args.strict,
        quarantine=args.quarantine,
        summaries=args.summaries,
    )
    sinks = DatabaseSinks(spark) if args.database else ParquetSinks(spark, args.sinks)
    result = run_ingest(_source(spark, args), sinks, args.batch_id, options)
    print(json.dumps(asdict(result), default=str))


def adopt(args: argparse.Namespace) -> None:
    """Let new sinks start from existing history and unified tables, without copying them."""
    ParquetSinks(get_session(), args.sinks).start_from(args.tables)


def create(args: argparse.Namespace) -> None:
    """Create the staging, history and unified tables in the configured database."""
    DatabaseSinks(get_session()).create_tables(args.geometry_type)


def resync(args: argparse.Namespace) -> None:
    """Bring both sinks in line with the whole source, deletions included."""
    spark = get_session()
    fetched = fetch(_source(spark, args), one_pass=not args.by_bounds)
    fresh = build_staged_trials(fetched, parse_batch_id(args.batch_id), args.by_bounds)
    sinks = ParquetSinks(spark, args.sinks)
    actions = maintenance.resync_history(sinks.history, fresh)
    maintenance.resync_unified(sinks)
    _show_counts(actions, "merge_action")


def versions(args: argparse.Namespace) -> None:
    """Add the source's new trial versions to a table of all versions, beside the sinks."""
    spark = get_session()
    batch_id = parse_batch_id(args.batch_id)
    cleaned = clean(
        extract_preprocessed_trials(fetch(_source(spark, args))),
        batch_id,
        args.by_bounds,
    )
    table = ParquetTable(spark, args.sinks, schemas.TRIAL_VERSIONS)
    if not table.versions.current().number:
        timeline.initialise_versions(
            table, ParquetSinks(spark, args.sinks).history.read()
        )
    print(json.dumps({"written": timeline.merge_versions(table, cleaned)}))


def purge(args: argparse.Namespace) -> None:
    """Remove deleted and deactivated trials from both sinks."""
    spark = get_session()
    trials = _source(spark, args).trials
    _show_counts(
        maintenance.purge_retired(ParquetSinks(spark, args.sinks), trials), "reason"
    )


def repair(args: argparse.Namespace) -> None:
    """Restore from the history the batches that the unified table missed."""
    print(
        json.dumps(
            asdict(maintenance.repair_unified(ParquetSinks(get_session(), args.sinks)))
        )
    )


def compact(args: argparse.Namespace) -> None:
    """Rewrite each sink as one folder, which makes it faster to read."""
    sinks = ParquetSinks(get_session(), args.sinks)
    for table in (sinks.history, sinks.unified):
        table.compact()


def unused(args: argparse.Namespace) -> None:
    """List the data folders that the sinks' current versions no longer need."""
    sinks = ParquetSinks(get_session(), args.sinks)
    for table in (sinks.staging, sinks.history, sinks.unified):
        for path in table.versions.unused():
            print(path)


def stream(args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    spark = get_session()
    make_job, table, needs_source = _STREAMING_JOBS[args.job]
    rows = read_stream(spark, args.inbox, table, args.files_per_batch)
    if needs_source and args.static:
        source = materialize_required_details(_source(spark, args))
        make_job = partial(make_job, read_source=lambda: source)
    elif needs_source:
        make_job = partial(make_job, read_source=partial(_source, spark, args))
    job = make_job(rows, args.output)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def read(args: argparse.Namespace) -> None:
    """Show a job's summary or the first rows of its table, or write all rows to a new folder."""
    table = ParquetTable(get_session(), args.folder, _OUTPUT_TABLES[args.table])
    if not table.versions.current().number:
        raise SystemExit(f"no job has written {args.table} to {args.folder}")
    rows = table.read()
    is_summary = table.table in _SUMMARY_TABLES
    _write_or_show(
        rows.orderBy(*rows.columns) if is_summary else rows, args.output, is_summary
    )


def geojson(args: argparse.Namespace) -> None:
    """Export the history as GeoJSON and print the folder that holds the countries."""
    print(export_features(read_table(get_session(), args.tables, HISTORY), args.output))


def query(args: argparse.Namespace) -> None:
    """Run a query, and show its first rows or write all of them to a new folder."""
    rows = QUERIES[args.name](get_session(), args.tables)
    _write_or_show(
        rows, args.output, args.name.startswith(("summary_", "ingest_logged_run"))
    )


def queries(args: argparse.Namespace) -> None:
    """List the queries, or describe one of them in full."""
    if args.name:
        print(inspect.getdoc(QUERIES[args.name]))
        return
    for name, function in QUERIES.items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldfix", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, reads_source: bool = False) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if reads_source:
            source = added.add_mutually_exclusive_group()
            source.add_argument("--source", help="folder with the ten source tables")
            source.add_argument(
                "--catalog", help="catalog namespace with the ten source tables"
            )
        return added

    sinks_help = "folder that holds the sinks"
    daily = command(ingest, reads_source=True)
    sinks = daily.add_mutually_exclusive_group(required=True)
    sinks.add_argument("--sinks", help=sinks_help)
    sinks.add_argument(
        "--database", action="store_true", help="use spark.fieldfix.database.*"
    )
    daily.add_argument("--batch-id", required=True)
    daily.add_argument(
        "--lookback-days", type=float, default=0, help="overlap with earlier runs"
    )
    daily.add_argument(
        "--guard",
        choices=UPDATE_CONDITIONS,
        default="changed",
        help="when rows are replaced",
    )
    daily.add_argument(
        "--report",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="count the rows dropped, by reason, and warn of absent countries",
    )
    daily.add_argument("--strict", action="store_true", help="fail on a dirty batch")
    daily.add_argument("--quarantine", help="folder for the table of rejected rows")
    daily.add_argument(
        "--summaries", help="folder for the batch's log, counts and markers"
    )

    adopting = command(adopt)
    adopting.add_argument(
        "--tables", required=True, help="folder with the existing tables"
    )
    reloading = [command(run, reads_source=True) for run in (resync, versions)]
    for with_batch in reloading:
        with_batch.add_argument("--batch-id", required=True)
    for locating in (daily, *reloading):
        locating.add_argument(
            "--by-bounds", action="store_true", help="repair by country boxes"
        )
    purging = command(purge, reads_source=True)
    for on_sinks in (
        adopting,
        *reloading,
        purging,
        *map(command, (repair, compact, unused)),
    ):
        on_sinks.add_argument("--sinks", required=True, help=sinks_help)
    command(create).add_argument(
        "--geometry-type", help="such as 'geometry(Point, 4326)'"
    )

    streaming = command(stream, reads_source=True)
    streaming.add_argument("job", choices=_STREAMING_JOBS)
    streaming.add_argument(
        "--inbox", required=True, help="folder in which files arrive"
    )
    streaming.add_argument(
        "--output", required=True, help="folder for its table and progress"
    )
    streaming.add_argument("--files-per-batch", type=int, default=1000)
    streaming.add_argument(
        "--static", action="store_true", help="read the other tables only once"
    )
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    querying = command(query)
    querying.add_argument("name", choices=QUERIES, metavar="NAME")
    querying.add_argument(
        "--tables", required=True, help="folder with the source tables and sinks"
    )
    command(queries).add_argument("name", nargs="?", choices=QUERIES, metavar="NAME")

    reading = command(read)
    reading.add_argument("table", choices=_OUTPUT_TABLES)
    reading.add_argument(
        "--folder", required=True, help="the folder that the job was given"
    )
    for with_result in (querying, reading):
        with_result.add_argument(
            "--output", help="new folder for the result as Parquet"
        )

    exporting = command(geojson)
    exporting.add_argument(
        "--tables", required=True, help="folder that holds the history"
    )
    exporting.add_argument(
        "--output", required=True, help="folder that holds the countries"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fieldfix").setLevel(logging.INFO)
    try:
        args.run(args)
    except IngestError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
