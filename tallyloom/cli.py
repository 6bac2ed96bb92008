"""Command-line interface, with commands and options generated from job and query signatures."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Iterator, Sequence
from typing import Any

from tallyloom.jobs.catalog import JOBS
from tallyloom.plans.catalog import QUERIES
from tallyloom.session import build_session
from tallyloom.sources.sinks import write_table


def _get_cli_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    parameters = inspect.signature(function, eval_str=True).parameters.values()
    return (parameter for parameter in parameters if parameter.name != "spark")


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add paths as positional arguments and settings as options, recursing into dataclasses."""
    for parameter in _get_cli_parameters(function):
        type_hint = parameter.annotation
        required = parameter.default is parameter.empty
        if dataclasses.is_dataclass(type_hint):
            _add_arguments(parser, type_hint)
        elif required and parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name)
        else:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=parameter.default,
                help="required" if required else "default: %(default)s",
                **_get_argparse_options(type_hint),
            )


def _get_argparse_options(type_hint: Any) -> dict[str, Any]:
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(type_hint) is Sequence:
        return {"type": typing.get_args(type_hint)[0], "nargs": "+"}
    return {"type": next(iter(typing.get_args(type_hint)), type_hint)}


def _build_call_kwargs(function: Callable, args: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for parameter in _get_cli_parameters(function):
        if dataclasses.is_dataclass(config_class := parameter.annotation):
            kwargs[parameter.name] = config_class(
                **_build_call_kwargs(config_class, args)
            )
        else:
            kwargs[parameter.name] = getattr(args, parameter.name)
    return kwargs


def build_parser(
    jobs: Sequence[Callable] = JOBS, queries: Sequence[Callable] = QUERIES
) -> argparse.ArgumentParser:
    """Build the argument parser for ``job NAME ...`` and ``query NAME ...``."""
    parser = argparse.ArgumentParser(
        "tallyloom", description="Run a job or a named query."
    )
    kind_parsers = parser.add_subparsers(dest="kind", required=True)
    for kind, functions, help_text in (
        ("job", jobs, "run a job from input paths into an output folder"),
        ("query", queries, "run a named query on a folder of Parquet tables"),
    ):
        subparsers = kind_parsers.add_parser(kind, help=help_text).add_subparsers(
            required=True, metavar="NAME"
        )
        for function in functions:
            description = inspect.getdoc(function).replace("``", "")
            summary = description.splitlines()[0].replace("%", "%%")
            command = subparsers.add_parser(
                function.__name__, help=summary, description=description
            )
            command.set_defaults(function=function)
            _add_arguments(command, function)
            command.add_argument(
                "--show", type=int, default=10, help="rows to print per table"
            )
            if kind == "query":
                command.add_argument(
                    "--output", help="a new folder to write the result to"
                )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the command and print the first rows of each output table."""
    args = (parser or build_parser()).parse_args(argv)
    name = args.function.__name__
    result = args.function(
        build_session(name), **_build_call_kwargs(args.function, args)
    )
    if args.kind == "query":
        result = {name: write_table(result, args.output) if args.output else result}
    for table_name, df in result.items() if args.show else ():
        print(table_name)
        df.show(args.show, truncate=60)
