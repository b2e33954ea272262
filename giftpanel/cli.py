"""The ``giftpanel`` command: run a job, or work with the tables that a refresh has published."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from giftpanel import jobs
from giftpanel.errors import ConcurrentRunError, DataError
from giftpanel.plans.curated import read_published_tables
from giftpanel.plans.refresh.warehouse import publish_to_warehouse
from giftpanel.plans.reports.analysts import AnalystSession
from giftpanel.plans.reports.standard import build_standard_reports
from giftpanel.runtime.session import build_session
from giftpanel.sinks.files import download_files
from giftpanel.sinks.tables import find_unreferenced_folders
from giftpanel.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORTS = (
    "party_trend",
    "top_districts",
    "per_capita_by_province",
    "per_capita_trend",
)
_OPTION_PARSERS = {
    int: int,
    float: float,
    str: str,
    Decimal: Decimal,
    date: date.fromisoformat,
}
_MAX_DISPLAY_CHARS = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 on invalid input, invalid SQL or a concurrent run on the same table."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("giftpanel").setLevel(logging.INFO)
    try:
        result_df = arguments.command(build_session(), arguments)
        if result_df is not None and arguments.output:
            result_df.write.parquet(arguments.output)
        elif result_df is not None:
            result_df.show(arguments.show, truncate=_MAX_DISPLAY_CHARS)
    except (DataError, AnalysisException, ConcurrentRunError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job_params = inspect.signature(arguments.job).parameters
    return arguments.job(
        spark,
        **{
            name: value for name, value in vars(arguments).items() if name in job_params
        },
    )


def _run_fetch(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return download_files(spark, arguments.urls, arguments.into)


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    tables = read_published_tables(spark, arguments.project_dir)
    return build_standard_reports(**tables, as_of=arguments.as_of, year=arguments.year)[
        arguments.name
    ]


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return AnalystSession(spark, arguments.project_dir, arguments.as_of).query(
        arguments.statement
    )


def _load_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tables = read_published_tables(spark, arguments.project_dir)
    publish_to_warehouse(Warehouse.from_session(spark), tables, arguments.as_of)


def _print_unused_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for table in arguments.tables:
        for folder in find_unreferenced_folders(spark, table):
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    output.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="otherwise, print this many rows",
    )
    project = argparse.ArgumentParser(add_help=False)
    project.add_argument(
        "--project-dir",
        required=True,
        help="the folder that a refresh has published to",
    )
    project.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )

    parser = argparse.ArgumentParser(prog="giftpanel", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    job_parsers = commands.add_parser("run", help="run a job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name in jobs.__all__:
        job = getattr(jobs, name)
        doc = inspect.getdoc(job)
        job_parser = job_parsers.add_parser(
            name, parents=[output], help=doc.split("\n")[0], description=doc
        )
        _add_job_options(job_parser, job)

    fetch = commands.add_parser(
        "fetch", parents=[output], help="download zip files, keeping earlier downloads"
    )
    fetch.add_argument("urls", nargs="+", metavar="URL")
    fetch.add_argument("--into", required=True, metavar="FOLDER")
    fetch.set_defaults(command=_run_fetch)

    report = commands.add_parser(
        "report", parents=[project, output], help="run a report on the published tables"
    )
    report.add_argument("name", choices=_REPORTS)
    report.add_argument(
        "--year",
        type=int,
        help="for the reports on one year; default: the last complete one",
    )
    report.set_defaults(command=_run_report)

    sql = commands.add_parser(
        "sql", parents=[project, output], help="query the published tables"
    )
    sql.add_argument("statement")
    sql.set_defaults(command=_run_sql)

    load = commands.add_parser(
        "load-warehouse",
        parents=[project],
        help="copy the published tables to a database",
    )
    load.set_defaults(command=_load_warehouse)

    unused = commands.add_parser(
        "unused", help="list the folders that stored tables no longer use"
    )
    unused.add_argument("tables", nargs="+", metavar="TABLE_FOLDER")
    unused.set_defaults(command=_print_unused_folders)
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each supported job parameter, inferring its type from the default value."""
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the inputs"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = date.today() if name == "as_of" else parameter.default
        if name == "project_dir":
            parser.add_argument(
                flag,
                help="where the job keeps its tables; default: a new shared folder",
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", type=_OPTION_PARSERS[type(default[0])], default=default
            )
        elif type(default) in _OPTION_PARSERS:
            parser.add_argument(
                flag,
                type=_OPTION_PARSERS[type(default)],
                default=default,
                help="default: %(default)s",
            )
