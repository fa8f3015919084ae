"""Command-line interface, generated from the functions in :mod:`ridemeter.commands` and their parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ridemeter.commands import COMMANDS
from ridemeter.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its report or result rows as JSON."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ridemeter").setLevel(logging.INFO)
    try:
        result = command(spark or build_session(), **options)
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        parser.exit(2, f"ridemeter: {exc}\n")
    if isinstance(result, DataFrame):
        for row in result.selectExpr(
            "to_json(struct(*), map('ignoreNullFields', 'false'))"
        ).toLocalIterator():
            print(row[0])
    elif result is not None:
        print(json.dumps(result, default=str))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="ridemeter", description="Event-time trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument for ``parameter``, positional if it has no default. Sequence options take multiple values."""
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    converter: Callable = _instant if arg_type is datetime else arg_type
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, type=converter)
        return
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=converter,
        default=parameter.default,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        help="default: %(default)s",
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
