"""Command-line interface. See ``python -m tallygrid --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygrid.plans import queries as plan_queries
from tallygrid.plans.questions import QUESTIONS, answer_question
from tallygrid.plans.transit import run_transit
from tallygrid.plans.warehouse import run_warehouse
from tallygrid.session import get_session
from tallygrid.sources.catalog import schema_tables
from tallygrid.sources.tables import TableFolder
from tallygrid.transit import queries as transit_queries
from tallygrid.transit.feed import (
    load_tables,
    screen_csv_files,
    screen_extracts,
    validate_gtfs_files,
)
from tallygrid.transit.maps import extract_window
from tallygrid.transit.stops import DEFAULT_STUDY, Study
from tallygrid.warehouse import queries as warehouse_queries
from tallygrid.warehouse.sources import read_sources

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (warehouse_queries, transit_queries, plan_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand and print its main result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(get_session(args.master), args).show(args.rows, truncate=False)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    reader = schema_tables if args.schema else read_sources
    output = run_warehouse(
        spark, args.input, args.output, read=reader, **_stage_options(args)
    )
    return _get_report_or_stop_notice(
        output.subfolder("reports"), "kpi_by_season", args.stop_after
    )


def _transit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    reader = screen_csv_files if args.csv else screen_extracts
    study = Study(
        args.region, tuple(args.land_uses), tuple(args.route_types), args.radius
    )
    output = run_transit(
        spark, args.input, args.output, study, read=reader, **_stage_options(args)
    )
    return _get_report_or_stop_notice(
        output.subfolder("access/reports"), "suburb_scores", args.stop_after
    )


def _stage_options(args: argparse.Namespace) -> dict[str, object]:
    return {"stop_after": args.stop_after, "resume": not args.restart}


def _get_report_or_stop_notice(
    reports: TableFolder, name: str, stopped_after: str | None
) -> DataFrame:
    if stopped_after:
        return reports.spark.sql(
            "SELECT :stage AS stopped_after", args={"stage": stopped_after}
        )
    return reports[name]


def _load_gtfs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_tables(
        validate_gtfs_files(spark, args.input), TableFolder(spark, args.output)
    )


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return answer_question(
        TableFolder(spark, args.published), args.question, args.argument
    )


def _map_window(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    published = TableFolder(spark, args.input)
    target = TableFolder(spark, args.output)
    return extract_window(published, args.window, target)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = QUERIES[args.name](spark, args.input)
    return (
        TableFolder(spark, args.output).write(args.name, result)
        if args.output
        else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallygrid")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    commands = parser.add_subparsers(required=True)

    def add_job(
        name: str, handler: Callable, summary: str, stop_stages: Sequence[str] = ()
    ):
        command = commands.add_parser(name, help=summary)
        command.set_defaults(run=handler)
        command.add_argument("input", help="folder to read")
        command.add_argument("output", help="folder to write")
        if stop_stages:
            command.add_argument(
                "--stop-after", choices=stop_stages, help="stop early; a rerun resumes"
            )
            command.add_argument(
                "--restart", action="store_true", help="redo finished stages"
            )
        return command

    warehouse = add_job(
        "warehouse", _warehouse, "clean, build the star and report", ["clean", "star"]
    )
    warehouse.add_argument(
        "--schema", action="store_true", help="the input is a catalog schema"
    )

    add_job("load-gtfs", _load_gtfs, "load a folder of GTFS text files")

    transit = add_job(
        "transit", _transit, "load the feed and study access", ["feed", "region"]
    )
    transit.add_argument(
        "--csv", action="store_true", help="the input is a folder of CSV files"
    )
    transit.add_argument("--region", default=DEFAULT_STUDY.region)
    transit.add_argument("--land-uses", nargs="+", default=DEFAULT_STUDY.land_uses)
    transit.add_argument(
        "--route-types", nargs="+", type=int, default=DEFAULT_STUDY.route_types
    )
    transit.add_argument(
        "--radius", type=float, default=DEFAULT_STUDY.radius_m, help="in metres"
    )

    window = add_job(
        "map-window", _map_window, "cut a window out of the output of a transit run"
    )
    window.add_argument(
        "window", nargs=4, type=float, help="west, south, east and north limits"
    )

    question = commands.add_parser(
        "ask", help="put one question to the output of a finished run"
    )
    question.set_defaults(run=_ask)
    question.add_argument(
        "published", help="output folder of a warehouse or transit run"
    )
    question.add_argument("question", choices=QUESTIONS)
    question.add_argument(
        "argument", nargs="?", help="such as a month, a branch or a distance"
    )

    query_help = "\n".join(
        f"  {name}: {f.__doc__.splitlines()[0]}" for name, f in QUERIES.items()
    )
    query = commands.add_parser(
        "query",
        help="run one query on the raw inputs",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.set_defaults(run=_query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("input", help="folder to read")
    query.add_argument("--output", help="folder in which to write the whole result")
    return parser
