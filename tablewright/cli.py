"""Run any job from the command line: ``python -m tablewright <job> --data-dir ... --output-dir ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from tablewright.operators.clustering.model import KMeansModel
from tablewright.plans import cluster_charts, database, flowers, points, tables
from tablewright.plans.customers import prepare as prepare_customers
from tablewright.plans.customers import segments
from tablewright.plans.properties import acquire, explore, prepare
from tablewright.plans.roll import clean, extracts, profile, regions, single_units
from tablewright.plans.sales import errors, records
from tablewright.session import build_session
from tablewright.sources.jdbc import Database
from tablewright.sources.outputs import Outputs
from tablewright.streaming import customers, sales

JOB_MODULES = (
    *(acquire, prepare, explore),
    *(profile, clean, extracts, regions, single_units),
    *(records, errors),
    *(prepare_customers, segments),
    *(flowers, points, cluster_charts, tables),
    *(sales, customers),
)

# Jobs that read a file instead of a data directory, and import jobs, which populate a data directory.
FILE_INPUT_JOBS = (tables.prepare_table, points.explore_points_file)
IMPORT_JOBS = (
    database.import_properties,
    database.import_customers,
    flowers.import_flowers,
    points.import_points,
)

PREVIEW_ROWS = 20

_OPTION_HELP = {
    "data_dir": "the folder of source tables",
    "database": "a JSON file with url, user and password",
    "csv_path": "a CSV file or a folder of them",
    "source": "the file or folder of the table",
    "key": "the column that identifies a row",
    "interval": "keep running and look for new files this often, as in '1 minute'",
}


def discover_jobs(
    modules: Iterable[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose required parameters are ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def get_commands() -> dict[str, Callable]:
    """Return all jobs, including import jobs, keyed by name."""
    return {
        **{command.__name__: command for command in (*IMPORT_JOBS, *FILE_INPUT_JOBS)},
        **discover_jobs(),
    }


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's parameters."""
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run a job and store its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or get_commands()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        if inspect.signature(job).return_annotation == "DataFrame":
            subparser.add_argument(
                "--output-dir",
                required=True,
                help="the folder for the result and other deliveries",
            )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, param)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job, write its result under the job's name and show a preview."""
    options = vars(build_parser(offered).parse_args(argv))
    name = options.pop("job")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark = build_session(f"tablewright {name}")
    job = (offered or get_commands())[name]
    if options.get("model_from"):
        options["model"] = Outputs(spark, options["model_from"]).load_model(
            "segments", KMeansModel
        )
    result = job(
        spark,
        **{
            key: value
            for key, value in options.items()
            if key in inspect.signature(job).parameters
        },
    )
    if result is not None:
        Outputs(spark, options["output_dir"]).deliver(name, result).show(PREVIEW_ROWS)


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    option = f"--{param.name.replace('_', '-')}"
    default = param.default
    if default is param.empty:
        converter = {"Database": _read_database, "int": int}.get(param.annotation, str)
        parser.add_argument(
            option, required=True, type=converter, help=_OPTION_HELP.get(param.name)
        )
    elif param.annotation == "str | None" and param.name != "output_dir":
        parser.add_argument(option, help=_OPTION_HELP.get(param.name))
    elif isinstance(default, KMeansModel):
        parser.add_argument(
            "--model-from", help="the output folder of fit_segments, whose model to use"
        )
    elif isinstance(default, bool):
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, (int, float, str)):
        parser.add_argument(
            option, type=type(default), default=default, help="default: %(default)s"
        )
    elif param.annotation == "Sequence[str]":
        parser.add_argument(
            option,
            nargs="*",
            default=default,
            metavar="COLUMN",
            help="default: %(default)s",
        )
    elif param.annotation == "Sequence[int]":
        parser.add_argument(
            option, nargs="+", type=int, default=default, help="default: %(default)s"
        )
    elif param.annotation.startswith("Mapping[str, str]"):
        parser.add_argument(option, nargs="*", type=_read_pair, metavar="COLUMN=VALUE")


def _read_pair(text: str) -> tuple[str, str]:
    key, value = text.rsplit("=", 1)
    return key, value


def _read_database(path: str) -> Database:
    """Read credentials from a JSON file, since command-line arguments are visible to other users."""
    return Database(**json.loads(Path(path).read_text()))
