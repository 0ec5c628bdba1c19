"""Command-line interface. Spark settings (master, memory, etc.) come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, Union, get_args, get_origin

from pyspark.sql import DataFrame

from coverbook.commands import COMMANDS
from coverbook.reports import discover_queries
from coverbook.session import build_session
from coverbook.storage.scratch import temporary_pins

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command or report. Print any result, or write it as Parquet if ``--out`` is given."""
    args = vars(build_parser().parse_args(argv))
    job, output_path, max_rows = (args.pop(name) for name in ("_job", "out", "rows"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coverbook").setLevel(logging.INFO)

    spark = build_session()
    with temporary_pins(spark):
        result = job(spark, **args)
        if result is None:
            return
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(max_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per warehouse command and a ``report`` subcommand per predefined query."""
    parser = argparse.ArgumentParser(
        "coverbook", description="A life insurer's data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_job_subcommand(subparsers, command)
    report_parser = subparsers.add_parser(
        "report",
        help="Run a ready-made query on a warehouse or a folder of raw tables.",
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="REPORT")
    for query in discover_queries().values():
        _add_job_subcommand(report_subparsers, query)
    return parser


def _add_job_subcommand(subparsers: Any, job: Callable[..., DataFrame | None]) -> None:
    """Add a subcommand for ``job``. Parameters after the session are positional, or options if they have a default."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__,
        help=description.partition("\n")[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        options = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            help_text = "default: %(default)s" if parameter.default else None
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                help=help_text,
                **options
            )
    parser.add_argument(
        "--out",
        help="write the whole result to this new Parquet folder instead of printing it",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print; default: %(default)s",
    )
    parser.set_defaults(_job=job)


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin in (Union, UnionType):
        return _get_argument_options(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is Sequence:
        return {"nargs": "+", **_get_argument_options(type_args[0])}
    if origin is Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": _CONVERTERS.get(annotation, annotation)}
