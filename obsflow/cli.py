"""Command-line interface for running individual jobs, the full daily pipeline or any query."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from obsflow.functions.clock import utc_now
from obsflow.operators.enrich import with_service_names
from obsflow.operators.requests import build_single_run
from obsflow.operators.validation import enforce_quality_gate
from obsflow.plans.analytics import rebuild_analytics
from obsflow.plans.compaction import compact
from obsflow.plans.daily import DailyRun
from obsflow.plans.extract import extract
from obsflow.plans.ingest import ingest_folder
from obsflow.plans.load import load_snapshot, summarise_days
from obsflow.plans.reports import publish_reports
from obsflow.plans.transform import transform
from obsflow.queries.catalog import all_queries
from obsflow.schemas import (
    HOURLY,
    LOCATION_COLUMNS,
    RAW,
    RESPONSE_LOG_COLUMNS,
    RUN_LOG,
    to_ddl,
)
from obsflow.session import build_session
from obsflow.sources.database import Database
from obsflow.sources.files import publish
from obsflow.sources.landing import LandingFolder, read_loose_documents
from obsflow.sources.service import HttpService, RecordedService, Service
from obsflow.sources.snapshots import CSV_OPTIONS, read_latest_snapshot_lines
from obsflow.sources.tables import GRAINS, FileTable
from obsflow.sources.warehouse import Folders, Warehouse

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    database = Database.from_settings(spark)
    if database:
        return Warehouse.in_database(spark, database)
    return Warehouse.in_folder(spark, args.root.tables, args.grain)


def _locations(spark: SparkSession, args: Arguments) -> DataFrame:
    reader = spark.read.schema(to_ddl(LOCATION_COLUMNS))
    if args.locations.endswith(".csv"):
        return reader.options(
            header="true", enforceSchema="false", mode="FAILFAST", **CSV_OPTIONS
        ).csv(args.locations)
    return reader.parquet(args.locations)


def _service(spark: SparkSession, args: Arguments) -> Service:
    if args.service_url:
        return HttpService(args.service_url, connections=args.connections)
    return RecordedService(
        spark.read.schema(to_ddl(RESPONSE_LOG_COLUMNS)).parquet(args.replies)
    )


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Fetch the seven days before the run date, or a given window, into the landing folder."""
    run = build_single_run(
        spark,
        args.date,
        "manual" if args.window else "standalone",
        *(args.window or ()),
    )
    landing = LandingFolder(spark, args.root.landing)
    quarantine_path = args.root.quarantine("requests", args.date)
    extract(
        run, _locations(spark, args), _service(spark, args), landing, quarantine_path
    )


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Transform the landed documents into the run date's CSV snapshot."""
    documents = (
        read_loose_documents(spark, args.files)
        if args.files
        else LandingFolder(spark, args.root.landing).read()
    )
    transform(documents, args.root, args.date)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Insert new readings from the latest snapshot into the raw and hourly tables."""
    lines = read_latest_snapshot_lines(spark, args.root.snapshots)
    load_snapshot(
        lines, _warehouse(spark, args), args.root.quarantine("lines", args.date)
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of single-document JSON files directly into the tables and publish a per-file report."""
    file_report = ingest_folder(
        spark,
        args.files,
        _warehouse(spark, args),
        args.root.quarantine("files", args.date),
    )
    publish(file_report, args.root.report("files", args.date))


def _summarise(spark: SparkSession, args: Arguments) -> None:
    """Refresh the daily summary for all dates."""
    summarise_days(
        _warehouse(spark, args), None, args.root.quarantine("days", args.date)
    )


def _check(spark: SparkSession, args: Arguments) -> None:
    """Fail if the hourly or daily table is empty."""
    warehouse = _warehouse(spark, args)
    logger.info(
        "%s", enforce_quality_gate(warehouse.hourly.read(), warehouse.summary.read())
    )


def _analytics(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the analytics table."""
    warehouse = _warehouse(spark, args)
    rebuild_analytics(with_service_names(warehouse.hourly.read()), warehouse.analytics)


def _reports(spark: SparkSession, args: Arguments) -> None:
    """Publish the overview, the six reports and the scorecard."""
    publish_reports(
        with_service_names(_warehouse(spark, args).hourly.snapshot()),
        args.root.report(),
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small Parquet files in the run log and in the run date's raw and hourly partitions."""
    for layout in (RAW, HOURLY, RUN_LOG):
        table = FileTable.inside(spark, args.root.tables, layout)
        compact(table, [args.date] if layout.dated_by else None)


def _daily_run(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline for one date, from extraction to the analytics table."""
    dependencies = (
        _locations(spark, args),
        _service(spark, args),
        _warehouse(spark, args),
    )
    DailyRun(args.date, *dependencies, args.root, catch_up=args.catch_up).run(
        resume=args.resume
    )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a query on a dataset folder, and show the first rows or save the full result."""
    options = {
        name: getattr(args, name)
        for name in _get_query_options(args.query)
        if getattr(args, name) is not None
    }
    result = args.query(spark, args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _get_query_options(query: Callable) -> dict[str, Callable[[str], object]]:
    """Map a query's optional path and date parameters to their string parsers."""
    parsers = {"str": str, "dt.date": dt.date.fromisoformat}
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    type_names = {
        parameter.name: parameter.annotation.removesuffix(" | None")
        for parameter in optional_params
    }
    return {
        name: parsers[type_name]
        for name, type_name in type_names.items()
        if type_name in parsers
    }


def _build_parser() -> argparse.ArgumentParser:
    parse_date = dt.date.fromisoformat
    deployment_parser = argparse.ArgumentParser(add_help=False)
    deployment_parser.add_argument(
        "--root", type=Folders, required=True, help="the deployment's shared folder"
    )
    deployment_parser.add_argument(
        "--date",
        type=parse_date,
        default=utc_now().date(),
        help="the run date; today by default",
    )
    deployment_parser.add_argument(
        "--grain",
        choices=GRAINS,
        default="month",
        help="the period of new Parquet tables",
    )

    fetch_parser = argparse.ArgumentParser(add_help=False)
    fetch_parser.add_argument(
        "--locations",
        required=True,
        help=f"CSV or Parquet of {', '.join(LOCATION_COLUMNS)}",
    )
    fetch_parser.add_argument(
        "--connections",
        type=int,
        default=8,
        help="how many calls may be under way at once",
    )
    source_group = fetch_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--service-url", help="the weather service's endpoint")
    source_group.add_argument(
        "--replies", help="a Parquet log of replies to use instead of the service"
    )

    parser = argparse.ArgumentParser(prog="obsflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    daily_parser = add_command("daily-run", _daily_run, deployment_parser, fetch_parser)
    daily_parser.add_argument(
        "--resume",
        action="store_true",
        help="start at the first step that is unfinished",
    )
    daily_parser.add_argument(
        "--catch-up",
        action="store_true",
        help="handle all landed documents and all history",
    )
    add_command("extract", _extract, deployment_parser, fetch_parser).add_argument(
        "--window", nargs=2, type=parse_date, metavar="DATE"
    )
    add_command("transform", _transform, deployment_parser).add_argument(
        "--files", help="read a file per document from here"
    )
    add_command("load", _load, deployment_parser)
    add_command("ingest", _ingest, deployment_parser).add_argument(
        "--files", required=True, help="the folder of documents"
    )
    add_command("summarise", _summarise, deployment_parser)
    add_command("check", _check, deployment_parser)
    add_command("analytics", _analytics, deployment_parser)
    add_command("reports", _reports, deployment_parser)
    add_command("compact", _compact, deployment_parser)

    query_subparsers = add_command("query", _query).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in all_queries().items():
        query_parser = query_subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        query_parser.set_defaults(query=query)
        query_parser.add_argument("--data", required=True, help="the dataset folder")
        query_parser.add_argument(
            "--save", help="a new folder for the result, as Parquet"
        )
        for option, parse_value in _get_query_options(query).items():
            query_parser.add_argument(f"--{option.replace('_', '-')}", type=parse_value)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("obsflow").setLevel(logging.INFO)
    args.run(build_session(), args)
