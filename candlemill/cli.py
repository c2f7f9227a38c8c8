"""The ``candlemill`` command-line interface."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from candlemill.commands import COMMANDS
from candlemill.plans.reporting import DASHBOARD_VIEWS
from candlemill.queries.registry import all_queries
from candlemill.session import build_session
from candlemill.sources.export import write_csv

# Invalid paths, columns, options and SQL statements are reported without a stack trace.
_USER_INPUT_ERRORS = (AnalysisException, FileNotFoundError, ValueError)

_DATE_ARG_KWARGS = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}

# argparse settings keyed by parameter name, shared by all commands.
_OPTIONS = {
    "downloads": {"help": "the vendor's answers, as Parquet or JSON lines"},
    "symbols": {"help": "the monitored tickers and their companies, as Parquet or CSV"},
    "events": {"help": "storage notices, as Parquet or JSON lines"},
    "files": {"help": "a folder of CSV files"},
    "history": {"help": "a Parquet file or folder of raw rows"},
    "tables": {"help": "a folder of input tables"},
    "raw": {"help": "the raw layer's folder"},
    "sources": {
        "nargs": "+",
        "help": "raw folders; in a tie, the one named first wins",
    },
    "refined": {"help": "the refined layer's folder"},
    "rejects": {"help": "a folder in which to list what could not be landed"},
    "state": {"help": "a folder in which the job remembers its progress"},
    "into": {"help": "the folder below which to write"},
    "table": {"help": "the refined layer's name in the catalog (default: %(default)s)"},
    "by_ticker": {
        "action": "store_true",
        "help": "keep a folder per ticker below each day",
    },
    "days": {
        "type": int,
        "help": "calendar days that a download covers (default: %(default)s)",
    },
    "run_day": {**_DATE_ARG_KWARGS, "help": "land only the downloads made on this day"},
    "first_day": {**_DATE_ARG_KWARGS, "help": "the first trading day"},
    "last_day": {**_DATE_ARG_KWARGS, "help": "the last trading day"},
    "lock_seconds": {
        "type": int,
        "help": "when a run's lock expires (default: %(default)s)",
    },
    "every": {"help": "keep running at an interval such as '5 minutes'"},
    "ticker": {"help": "the ticker to show in detail"},
    "view": {
        "choices": DASHBOARD_VIEWS,
        "help": "what to compute (default: %(default)s)",
    },
    "compression": {
        "choices": ("none", "gzip"),
        "help": "how to save the daily view's files",
    },
    "statement": {"help": "a Spark SQL statement"},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "see 'candlemill list'",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a single command, creating a Spark session if none is provided."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in all_queries().items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return
    master, spark_conf, output_dir = (
        options.pop(name) for name in ("master", "conf", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    try:
        result = command(spark or build_session(master, dict(spark_conf)), **options)
    except _USER_INPUT_ERRORS as error:
        raise SystemExit(f"candlemill: {error}") from error
    if result is None:
        return
    if output_dir:
        print(write_csv(result, output_dir, options.get("name", command.__name__)))
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="candlemill",
        description="Land, refine, publish and analyse daily market bars.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    signature = inspect.signature(command)
    parser.set_defaults(command=command, output=None)
    for parameter in list(signature.parameters.values())[1:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            **_OPTIONS[parameter.name],
        )
    if signature.return_annotation is not None:
        parser.add_argument(
            "--output", help="save the whole result as CSV below this folder"
        )
    parser.add_argument(
        "--master", help="such as 'local[*]'; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as NAME=VALUE",
    )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
