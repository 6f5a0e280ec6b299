"""Run a wardmetrics query or job on an input directory and write its output tables."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardmetrics.catalog import discover_commands
from wardmetrics.functions.charlson import CATEGORIES
from wardmetrics.functions.dates import year_range
from wardmetrics.session import build_session
from wardmetrics.sources.placeholders import (
    PLACEHOLDER_TABLE_SETTING,
    PLACEHOLDERS_SETTING,
)
from wardmetrics.storage.outputs import OutputFolder

# Parameters set by the options shared across all commands.
_COMMON_PARAMETERS = ("output_dir", "placeholders")

# argparse settings for each supported parameter type.
_OPTIONS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")},
    Sequence[str]: {"nargs": "+"},
    Mapping[int, int]: {"type": int, "nargs": len(CATEGORIES), "metavar": "N"},
    DataFrame | None: {"metavar": "PARQUET_PATH"},
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    commands: Mapping[str, Callable] | None = None,
) -> None:
    commands = commands or discover_commands()
    args = vars(_build_parser(commands).parse_args(argv))
    name = args["command"]
    function = commands[args["command"]]
    spark = spark or build_session()
    if args["placeholders"] is not None:
        spark.conf.set(PLACEHOLDERS_SETTING, ",".join(args["placeholders"]))
    if args["placeholder_table"] is not None:
        spark.conf.set(PLACEHOLDER_TABLE_SETTING, args["placeholder_table"])
    kwargs = _values(function, args, spark)
    if "output_dir" in inspect.signature(function).parameters:
        result_df = function(spark, args["input"], args["output"], **kwargs)
    else:
        result_df = function(spark, args["input"], **kwargs)
        result_df = OutputFolder(spark, args["output"]).replace(name, result_df)
    result_df.show(truncate=40)
    for folder in OutputFolder(spark, args["output"]).expired_copies():
        print(f"No longer needed: {folder}")


def _build_parser(commands: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardmetrics", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands.items():
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("--input", required=True, help="where to read")
        subparser.add_argument(
            "--output", required=True, help="the folder that gets the tables"
        )
        subparser.add_argument(
            "--placeholders", nargs="*", help="the ids of unknown patients"
        )
        subparser.add_argument(
            "--placeholder-table", metavar="PARQUET_PATH", help="more such ids"
        )
        _add_options(subparser, function)
    return parser


def _get_optional_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        p
        for p in parameters
        if p.default is not p.empty and p.name not in _COMMON_PARAMETERS
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI option for each optional parameter, expanding dataclasses into their fields."""
    for parameter in _get_optional_parameters(function):
        annotation = parameter.annotation
        default = parameter.default
        if dataclasses.is_dataclass(annotation):
            _add_options(parser, annotation)
            continue
        display_default = (
            f"{default[0]} {default[-1]}" if isinstance(default, range) else default
        )
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, help=f"default: {display_default}", **_OPTIONS_BY_TYPE[annotation]
        )


def _values(
    function: Callable, args: Mapping[str, object], spark: SparkSession
) -> dict:
    """Convert parsed CLI arguments into keyword arguments for ``function``."""
    kwargs = {}
    for parameter in _get_optional_parameters(function):
        annotation = parameter.annotation
        value = args.get(parameter.name)
        if dataclasses.is_dataclass(annotation):
            value = dataclasses.replace(
                parameter.default, **_values(annotation, args, spark)
            )
        elif value is None:
            continue
        elif annotation == Sequence[int]:
            value = year_range(*value)
        elif annotation == Mapping[int, int]:
            value = dict(zip(CATEGORIES, value, strict=True))
        elif annotation == DataFrame | None:
            value = spark.read.parquet(value)
        kwargs[parameter.name] = value
    return kwargs
