"""Run a job from the command line or with spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from ebbline.plans import (
    engagement,
    estimates,
    ingest,
    journeys,
    lifetimes,
    marts,
    money,
    risk,
    runs,
    streams,
    training,
)
from ebbline.session import build_session

_JOB_MODULES = (
    runs,
    ingest,
    journeys,
    marts,
    training,
    risk,
    money,
    engagement,
    lifetimes,
    streams,
    estimates,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter of a supported type."""
    parser = argparse.ArgumentParser(prog="ebbline", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = discover_jobs(modules)[options.pop("job")]
    output_path = options.pop("save")
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=48)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    common_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in (str, int, float):
        parser.add_argument(flag, type=param_type, **common_kwargs)
    elif get_origin(param_type) is Sequence:
        parser.add_argument(
            flag, type=get_args(param_type)[0], nargs="+", **common_kwargs
        )
