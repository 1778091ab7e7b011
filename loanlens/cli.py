"""The command line: load, build and check tables, advance a stream, or run a single query."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from loanlens import catalog
from loanlens.functions.dates import in_utc
from loanlens.marts.portfolio import Portfolio
from loanlens.plans.build import build, build_from_csv, check_stored_tables
from loanlens.quality.checks import CheckReport
from loanlens.session import get_spark_session
from loanlens.settings import DEFAULTS, Settings
from loanlens.sources.csv_files import load_csv_folder
from loanlens.sources.feeds import Feeds
from loanlens.streaming.payments import NsfTrend, PaymentIngest, ReturnRateWindows
from loanlens.streaming.replay import run_available
from loanlens.streaming.reporting import LiveReporting
from loanlens.streaming.statements import AccountDelinquencyStatus, DelinquencyTrend
from loanlens.streaming.watches import PendingResolution, ReturnBursts

CHECKS_FAILED = 3

_STREAMS = {
    job.name: job
    for job in (
        PaymentIngest,
        NsfTrend,
        ReturnRateWindows,
        PendingResolution,
        ReturnBursts,
        DelinquencyTrend,
        AccountDelinquencyStatus,
        LiveReporting,
    )
}


def _build_settings(arguments: argparse.Namespace) -> Settings:
    overrides = (override.partition("=") for override in arguments.set)
    cli_defaults = {"as_of": in_utc().date()}
    return DEFAULTS.overridden(
        cli_defaults | {name: value for name, _, value in overrides}
    )


def _exit_code(report: CheckReport) -> int:
    for check in report.failed:
        qualified_column = f"{check.table_name}.{check.column_name}"
        print(
            f"check {check.check_name} on {qualified_column} found {check.failures} failures"
        )
    print(f"{len(report.failed)} of {len(report.results)} checks failed")
    return 0 if report.all_passed else CHECKS_FAILED


def _list(_: argparse.Namespace) -> int:
    for name, query in catalog.queries().items():
        print(f"{name:34} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _load(arguments: argparse.Namespace) -> int:
    outcomes = load_csv_folder(
        get_spark_session(arguments.master), arguments.input, arguments.output
    )
    outcomes.groupBy("feed", "outcome").count().orderBy("feed", "outcome").show()
    return 0


def _build(arguments: argparse.Namespace) -> int:
    settings = _build_settings(arguments)
    options = {
        "select": arguments.select,
        "full_refresh": arguments.full_refresh,
        "apply_corrections": arguments.apply_corrections,
        "publish": arguments.publish,
    }
    spark = get_spark_session(arguments.master)
    if arguments.csv:
        result = build_from_csv(
            spark, arguments.input, arguments.output, settings, **options
        )
    else:
        result = build(
            Feeds(spark, arguments.input), arguments.output, settings, **options
        )
    result.overview().show(truncate=False)
    return _exit_code(result.checks)


def _check(arguments: argparse.Namespace) -> int:
    settings = _build_settings(arguments)
    feeds = Feeds(get_spark_session(arguments.master), arguments.input)
    return _exit_code(check_stored_tables(feeds, arguments.output, settings))


def _query(arguments: argparse.Namespace) -> int:
    query = catalog.queries()[arguments.name]
    options = {"settings": _build_settings(arguments)}
    if arguments.output:
        if "output_dir" not in inspect.signature(query).parameters:
            raise ValueError(
                f"{arguments.name} stores no tables; use --save to keep its result"
            )
        options["output_dir"] = arguments.output
    result = query(get_spark_session(arguments.master), arguments.input, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=40)
    return 0


def _stream(arguments: argparse.Namespace) -> int:
    job_class = _STREAMS[arguments.name]
    options = {"settings": _build_settings(arguments)}
    if job_class is LiveReporting and not arguments.input:
        raise ValueError(
            "this job needs --input for borrowers, accounts and risk bands"
        )
    spark = get_spark_session(arguments.master)
    if job_class is LiveReporting:
        options["accounts"] = Portfolio.open(
            spark, arguments.input, **options
        ).reportable_accounts
    run_available(job_class(spark, arguments.output, **options), arguments.landing)
    return 0


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    common.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override a setting",
    )
    parser = argparse.ArgumentParser(prog="loanlens", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    commands.add_parser("list", help="describe every query").set_defaults(run=_list)

    command = commands.add_parser(
        "load", parents=[common], help="load CSV files into raw tables"
    )
    command.add_argument("input", help="folder of CSV files")
    command.add_argument("output", help="folder for the raw tables")
    command.set_defaults(run=_load)

    command = commands.add_parser(
        "build", parents=[common], help="build and check the tables"
    )
    command.add_argument("input", help="folder of raw tables")
    command.add_argument("output", help="warehouse folder")
    command.add_argument("--csv", action="store_true", help="the input holds CSV files")
    command.add_argument(
        "--select", nargs="+", metavar="NAME", help="only these tables or layers"
    )
    command.add_argument(
        "--full-refresh", action="store_true", help="rebuild instead of merging"
    )
    command.add_argument(
        "--apply-corrections", action="store_true", help="use restated statements"
    )
    command.add_argument(
        "--publish", action="store_true", help="name the tables in the catalog"
    )
    command.set_defaults(run=_build)

    command = commands.add_parser(
        "check", parents=[common], help="check what has been built"
    )
    command.add_argument("input", help="folder of raw tables")
    command.add_argument("output", help="warehouse folder")
    command.set_defaults(run=_check)

    command = commands.add_parser("query", parents=[common], help="run one query")
    command.add_argument(
        "name", choices=catalog.queries(), metavar="name", help="see `list`"
    )
    command.add_argument("input", help="folder of raw tables")
    command.add_argument(
        "--output", help="folder for the tables or files that the query stores"
    )
    command.add_argument(
        "--save", help="write the result as Parquet instead of showing it"
    )
    command.set_defaults(run=_query)

    command = commands.add_parser(
        "stream", parents=[common], help="work off newly landed files"
    )
    command.add_argument("name", choices=_STREAMS)
    command.add_argument(
        "landing", help="folder with one subfolder of Parquet files per feed"
    )
    command.add_argument("output", help="warehouse folder")
    command.add_argument(
        "--input", help="folder of the raw tables that are not streamed"
    )
    command.set_defaults(run=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, `CHECKS_FAILED` if data quality checks fail."""
    parser = _parser()
    arguments = parser.parse_args(argv)
    try:
        return arguments.run(arguments)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
