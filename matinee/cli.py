"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from matinee.plans import (
    estimates,
    evaluation,
    exploration,
    facts,
    ingest,
    modelling,
    recommending,
    serving,
    splitting,
    study,
    taste,
)
from matinee.session import build_session
from matinee.sources.store import Store
from matinee.streaming import effects, feed, lines, sheets

STUDY_MODULES = (
    ingest,
    facts,
    splitting,
    exploration,
    estimates,
    modelling,
    evaluation,
    study,
)
SERVING_MODULES = (recommending, serving, taste)
STREAMING_MODULES = (lines, feed, effects, sheets)
JOB_MODULES = (*STUDY_MODULES, *SERVING_MODULES, *STREAMING_MODULES)
MAX_DISPLAY_ROWS = 20


def find_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Discover the public functions in ``modules`` that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _get_option_parser(option: inspect.Parameter) -> Callable[[str], object]:
    """Return the parser for an option: ``str`` for optional strings, JSON for everything else.

    For a named tuple option, a JSON object overrides individual fields of the default.
    """
    if option.annotation == str | None:
        return str

    def json_value(text: str):
        value = json.loads(text)
        if not hasattr(option.default, "_fields"):
            return value
        return (
            option.default._replace(**value)
            if isinstance(value, dict)
            else type(option.default)(*value)
        )

    return json_value


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="matinee", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--output",
            help="folder for what the job stores; by default nothing is kept",
        )
        command.add_argument(
            "--save-as",
            metavar="TABLE",
            help="also store the returned rows under --output",
        )
        command.add_argument(
            "--show",
            type=int,
            default=MAX_DISPLAY_ROWS,
            metavar="ROWS",
            help="rows to print",
        )
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            command.add_argument(
                flag,
                type=_get_option_parser(option),
                default=option.default,
                help="default: %(default)s",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and print the first rows of its result."""
    parser = build_parser(modules)
    args = parser.parse_args(argv)
    if args.save_as and not args.output:
        parser.error("--save-as needs --output")
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    if "output_dir" in inspect.signature(args.job).parameters:
        options["output_dir"] = args.output

    spark = build_session()
    result_df = args.job(spark, args.data, **options)
    if args.save_as:
        result_df = Store(spark, args.output).save(args.save_as, result_df)
    result_df.show(args.show, truncate=60)
