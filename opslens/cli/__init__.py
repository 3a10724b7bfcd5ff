"""Command-line interface: ``opslens <command> --option value ...``.

Each function registered in :mod:`opslens.cli.commands` is a subcommand, and its keyword-only
parameters are the options. Omitted options fall back to environment variables, e.g.
``--report-path`` to ``OPSLENS_REPORT_PATH``. Lists in environment variables are comma-separated.
"""

import argparse
import inspect
import logging
import os
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession

import opslens
from opslens.cli.commands import COMMANDS
from opslens.cli.options import OPTION_HELP

ENVIRONMENT_PREFIX = "OPSLENS_"

# Exit status for a request that cannot be executed; matches argparse's status for invalid options.
EXIT_USAGE_ERROR = 2

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


@dataclass(frozen=True)
class Program:
    """A named CLI program with its subcommands and option help text."""

    name: str
    description: str
    commands: Sequence[Callable]
    option_help: Mapping[str, str]


OPSLENS = Program("opslens", opslens.__doc__, COMMANDS, OPTION_HELP)


def main(argv: Sequence[str] | None = None, program: Program = OPSLENS) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser(os.environ, program).parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("opslens").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(program.name).config(
        "spark.ui.enabled", False
    )
    spark = builder.getOrCreate()
    try:
        return command(spark, **options) or 0
    except (ValueError, LookupError, FileExistsError, FileNotFoundError) as error:
        print(f"{program.name}: {error}", file=sys.stderr)
        return EXIT_USAGE_ERROR


def build_parser(
    environment: Mapping[str, str], program: Program = OPSLENS
) -> argparse.ArgumentParser:
    """Build the argument parser for all commands, with defaults from the environment."""
    parser = argparse.ArgumentParser(
        prog=program.name,
        description=program.description,
        epilog=f"Any option can be set in the environment, like {ENVIRONMENT_PREFIX}REPORT_PATH.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in program.commands:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    subparser,
                    parameter,
                    program.option_help[parameter.name],
                    environment,
                )
    return parser


def _add_option(
    parser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    help_text: str,
    environment: Mapping[str, str],
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    env_value = environment.get(ENVIRONMENT_PREFIX + parameter.name.upper())
    if parameter.annotation is bool:
        parser.add_argument(
            flag,
            action="store_true",
            default=env_value in ("1", "true"),
            help=help_text,
        )
        return
    convert = _get_converter(parameter.annotation)
    is_list = typing.get_origin(parameter.annotation) is Sequence
    default = parameter.default
    if env_value:
        default = (
            [convert(item) for item in env_value.split(",")] if is_list else env_value
        )
    parser.add_argument(
        flag,
        type=convert,
        nargs="+" if is_list else None,
        default=default,
        required=default is parameter.empty,
        help=help_text,
    )


def _get_converter(annotation: type) -> Callable[[str], object]:
    """Return the function that parses one value of ``T``, ``T | None`` or ``Sequence[T]``."""
    item_type, *_ = typing.get_args(annotation) or (annotation,)
    return _CONVERTERS.get(item_type, item_type)
