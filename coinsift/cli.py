"""CLI exposing each job and warehouse operation as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from coinsift import catalog
from coinsift.functions.times import utc
from coinsift.operators.anomalies import AnomalyRules
from coinsift.plans import AS_OF
from coinsift.runtime import build_session
from coinsift.sources.database import Database
from coinsift.sources.published import FORMATS, publish

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as 90s, 5m, 1.5h or 45d."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: float(match[1])})


def timestamp(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if no time zone is given."""
    return utc(datetime.fromisoformat(text))


_TYPE_PARSERS = {timedelta: duration, datetime: timestamp, Database: Database.from_file}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    hints = get_type_hints(function)
    return [
        param.replace(annotation=hints[name])
        for name, param in inspect.signature(function).parameters.items()
        if hints[name] is not SparkSession
    ]


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    for param in _get_cli_parameters(function):
        arg_type = param.annotation
        required = param.default is param.empty
        if arg_type is AnomalyRules:
            _add_arguments(parser, AnomalyRules)
            continue
        if get_origin(arg_type) is UnionType:
            arg_type = get_args(arg_type)[0]
        is_sequence = get_origin(arg_type) is Sequence
        arg_type = get_args(arg_type)[0] if is_sequence else arg_type
        options = {
            "type": _TYPE_PARSERS.get(arg_type, arg_type),
            "nargs": "*" if is_sequence else None,
        }
        if arg_type is bool:
            options = {"action": argparse.BooleanOptionalAction}
        if required and param.kind is not param.KEYWORD_ONLY:
            parser.add_argument(param.name, **options)
            continue
        if not required:
            default = datetime.now(UTC) if param.default is AS_OF else param.default
            options |= {"default": default, "help": "default: %(default)s"}
        parser.add_argument(
            f"--{param.name.replace('_', '-')}", required=required, **options
        )


def _build_kwargs(function: Callable, args: Mapping[str, object]) -> dict[str, object]:
    return {
        param.name: (
            AnomalyRules(**_build_kwargs(AnomalyRules, args))
            if param.annotation is AnomalyRules
            else args[param.name]
        )
        for param in _get_cli_parameters(function)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each warehouse operation and job."""
    parser = argparse.ArgumentParser(prog="coinsift")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in (catalog.get_operations() | catalog.get_jobs()).items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(function=function)
        _add_arguments(subparser, function)
        output_group = subparser.add_argument_group("the result")
        output_group.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        output_group.add_argument(
            "--save", metavar="DIR", help="publish all of it in this folder"
        )
        output_group.add_argument("--save-as", choices=FORMATS, default="parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and print or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coinsift").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    result_df = args.function(spark, **_build_kwargs(args.function, vars(args)))
    if result_df is None:
        return
    if args.save:
        result_df = publish(result_df, args.save, args.save_as)
    result_df.show(args.show, truncate=False)
