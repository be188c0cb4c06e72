"""Command-line interface: one subcommand per function in ``commands``, and ``job`` for those in ``plans``.

A function's parameters become options, and the first line of its docstring becomes the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from enum import Enum
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tidewatt import commands
from tidewatt.maintenance.migration import MigrationError
from tidewatt.plans.catalog import get_jobs, get_public_functions
from tidewatt.session import build_session

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def duration(text: str) -> timedelta:
    """Parse a duration with a unit suffix, such as ``15s``, ``20m``, ``3h`` or ``1d``."""
    if text[-1:] not in _DURATION_UNITS:
        raise ValueError(f"{text!r} has no unit")
    return timedelta(**{_DURATION_UNITS[text[-1]]: float(text[:-1])})


_CONVERTERS = {
    datetime: {"type": instant, "metavar": "TIME"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {"type": duration, "metavar": "15s|20m|3h"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds the ``function`` to call and its arguments."""
    parser = argparse.ArgumentParser(
        prog="tidewatt", description="Grid emission readings on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in get_public_functions(commands).items():
        _add_command(subparsers, name.replace("_", "-"), function)

    summary = "Run a report, audit or model over a data folder."
    job_subparsers = subparsers.add_parser(
        "job", help=summary, description=summary
    ).add_subparsers(required=True, metavar="JOB")
    for name, function in get_jobs().items():
        job_parser = _add_command(job_subparsers, name, function)
        job_parser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if ``spark`` is not provided."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidewatt").setLevel(logging.INFO)
    try:
        result = function(
            spark or build_session(f"tidewatt {function.__name__}"), **options
        )
        if output_path is not None:
            result.write.parquet(output_path)
        elif result is not None:
            result.show(truncate=40)
    except (
        AnalysisException,
        FileExistsError,
        MigrationError,
        commands.UsageError,
    ) as error:
        # Usually a missing input or an existing output, so a traceback would only obscure the message.
        raise SystemExit(f"tidewatt: error: {error}") from error


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_option_settings(parameter)
        )
    return parser


def _option_settings(parameter: inspect.Parameter) -> dict:
    param_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    if param_type is bool:
        return {"action": "store_true"}
    settings = _CONVERTERS.get(param_type, {"type": param_type})
    if issubclass(param_type, Enum):
        settings = settings | {"choices": list(param_type)}
    if parameter.default is parameter.empty:
        return settings | {"required": True}
    if parameter.default is None:
        return settings
    return settings | {"default": parameter.default, "help": "default: %(default)s"}
