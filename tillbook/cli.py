"""CLI entry point: ``python -m tillbook``, or ``tillbook/__main__.py`` under spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import analysis, corrections, star_schema
from tillbook.plans.raw_sales import RAW_TABLE
from tillbook.session import build_session
from tillbook.sources.csv_files import stream_sales_csv
from tillbook.sources.warehouse import Warehouse
from tillbook.star.model import Counting
from tillbook.streaming import alerts, tables, totals
from tillbook.streaming.base import read_feed

FEED_JOBS = {
    "raw-table": tables.FeedLoader,
    "star-schema": tables.StarSchemaStream,
    "customer-totals": totals.CustomerTotalsStream,
    "daily-region-sales": totals.DailyRegionSalesStream,
    "top-customers": totals.TopCustomersStream,
}
# These jobs compare the feed with the warehouse's raw table.
HISTORY_JOBS = {
    "large-line-alerts": alerts.LargeLineAlerts,
    "second-purchases": alerts.SecondPurchases,
}
DROP_FOLDER_JOB = "drop-folder"

QUERY_PACKAGES = (
    "sources",
    "star",
    "quality",
    "reports",
    "estimates",
    "mining",
    "learning",
    "plans",
    "streaming",
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"tillbook.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _list_queries(_: argparse.Namespace) -> None:
    for name, function in available_queries().items():
        print(f"{name:42}{inspect.getdoc(function).splitlines()[0].replace('``', '')}")


def _run_query(args: argparse.Namespace) -> None:
    result = available_queries()[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _analyse(args: argparse.Namespace) -> None:
    analysis.run_sales_analysis(
        build_session(),
        args.exports,
        args.warehouse,
        args.counting,
        args.rebuild_stale,
        args.source,
    ).show(truncate=False)


def _report(args: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), args.warehouse)
    outputs = analysis.run_warehouse_analysis(
        warehouse, args.counting, args.rebuild_stale
    )
    outputs.show(truncate=False)


def _correct(args: argparse.Namespace) -> None:
    spark = build_session()
    changes = spark.read.parquet(args.changes)
    corrected = corrections.merge_corrections(Warehouse(spark, args.warehouse), changes)
    print(f"{RAW_TABLE} has {corrected.count()} rows")


def _publish(args: argparse.Namespace) -> None:
    star_schema.publish_star(Warehouse(build_session(), args.warehouse), args.namespace)


def _stream(args: argparse.Namespace) -> None:
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    if args.job == DROP_FOLDER_JOB:
        job = tables.DropFolderLoader(warehouse)
        read_stream = stream_sales_csv
    elif args.job in HISTORY_JOBS:
        history = warehouse.table(RAW_TABLE).read()
        job = HISTORY_JOBS[args.job](warehouse, history)
        read_stream = read_feed
    else:
        job = FEED_JOBS[args.job](warehouse)
        read_stream = read_feed
    job.removes_superseded = args.remove_superseded
    stream = read_stream(spark, args.source)
    if args.every:
        job.start(stream, processingTime=args.every).awaitTermination()
    else:
        print(f"{job.name} has {job.catch_up(stream).count()} rows")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail sales analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    analyse = add_command(
        "analyse", _analyse, "load CSV exports and write the main reports"
    )
    analyse.add_argument(
        "exports", help="a CSV file, a folder of them, or a Parquet table"
    )
    analyse.add_argument(
        "--source",
        choices=list(analysis.Source),
        default=analysis.Source.CSV,
        help="whole-csv refuses files with a bad line; records and table are Parquet",
    )
    report = add_command(
        "report", _report, "write the main reports from the stored raw table"
    )
    for command_parser in (analyse, report):
        command_parser.add_argument(
            "--as-written",
            dest="counting",
            action="store_const",
            const=Counting.AS_WRITTEN,
            default=Counting.KEYED,
            help="count a line once for each row of its customer or product",
        )
        command_parser.add_argument(
            "--rebuild-stale",
            action="store_true",
            help="rebuild tables left from an earlier load",
        )

    correct = add_command(
        "correct", _correct, "merge corrections into the stored raw table"
    )
    correct.add_argument("changes", help="a Parquet table of corrections")

    stream = add_command("stream", _stream, "bring a streaming job up to date")
    stream.add_argument("job", choices=[DROP_FOLDER_JOB, *FEED_JOBS, *HISTORY_JOBS])
    stream.add_argument(
        "source", help="the drop folder, or the folder of the Parquet feed"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--remove-superseded",
        action="store_true",
        help="delete files that this run has replaced",
    )

    publish = add_command(
        "publish", _publish, "give the stored tables permanent catalog names"
    )
    for command_parser in (analyse, report, correct, stream, publish):
        command_parser.add_argument(
            "warehouse", help="the folder of the stored tables and reports"
        )
    publish.add_argument(
        "namespace", help="the catalog database in which the names are made"
    )

    query = add_command(
        "query", _run_query, "run one query over a folder of Parquet tables"
    )
    query.add_argument("name", choices=available_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new folder for the whole result; else show its start"
    )

    add_command("list", _list_queries, "list the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    args.run(args)
