"""Run a job from the command line: `python -m wickline JOB DATA_DIR [options]`.

Options mirror the job function's parameters. Dataclasses such as `Strategy` get one flag per field.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from wickline.operators.metrics import round_for_display
from wickline.plans import (
    archive,
    backtests,
    downloads,
    features,
    labels,
    live,
    models,
    monitoring,
    research,
    scores,
    shared,
    trading,
)
from wickline.session import build_session

Job = Callable[..., DataFrame]

JOB_MODULES = (
    downloads,
    shared,
    archive,
    features,
    labels,
    models,
    scores,
    trading,
    backtests,
    research,
    monitoring,
    live,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_flag(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    value_type = (get_args(annotation) or [annotation])[0]
    if dataclasses.is_dataclass(annotation):
        for field in dataclasses.fields(annotation):
            _add_flag(parser, field.name, field.type, getattr(default, field.name))
    elif annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        parser.add_argument(
            flag,
            type=datetime.fromisoformat if value_type is datetime else value_type,
            nargs="+" if get_origin(annotation) is tuple else None,
            default=default,
            help="default: %(default)s",
        )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument("--save-as", help="a new Parquet folder for the result")
        for option in _get_job_options(job):
            _add_flag(subparser, option.name, option.annotation, option.default)
    return parser


def _resolve_option_value(
    args: dict[str, Any], name: str, annotation: Any, default: Any
) -> Any:
    if dataclasses.is_dataclass(annotation):
        fields = dataclasses.fields(annotation)
        return annotation(
            *(
                _resolve_option_value(args, field.name, field.type, field.default)
                for field in fields
            )
        )
    value = args.get(name, default)
    return tuple(value) if isinstance(value, list) else value


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the named job, and save its result or show its first rows."""
    jobs = discover_jobs(modules)
    args = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[args["job"]]
    options = {
        option.name: _resolve_option_value(
            args, option.name, option.annotation, option.default
        )
        for option in _get_job_options(job)
    }
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    result_df = job(
        build_session(f"wickline {args['job']}"), args["data_dir"], **options
    )
    if args["save_as"]:
        result_df.write.parquet(args["save_as"])
    else:
        round_for_display(result_df).show(truncate=False)
