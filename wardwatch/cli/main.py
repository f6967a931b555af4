"""Build the argument parser from the job functions and run the selected job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import Literal, Union, get_args, get_origin

from wardwatch.catalog import get_public_functions
from wardwatch.cli import batch, models, streams
from wardwatch.plans.quality import QualityError
from wardwatch.session import build_session


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions keyed by command name."""
    return {
        name.replace("_", "-"): job
        for name, job in get_public_functions(*modules).items()
    }


JOBS = discover_jobs(batch, models, streams)


def _get_argparse_kwargs(annotation: type) -> dict:
    """Return the ``add_argument`` keyword arguments for parsing a value of the annotated type."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin in (UnionType, Union):
        return _get_argparse_kwargs(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(type_args[0])}
    if origin is Literal:
        return {"choices": type_args}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add each job parameter after the session as an option if it has a default, otherwise as a positional argument."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        kwargs = _get_argparse_kwargs(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            option = f"--{parameter.name.replace('_', '-')}"
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                option, default=parameter.default, help=help_text, **kwargs
            )


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "wardwatch"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        program, description="Runs one job on Spark; each has its own --help."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "wardwatch",
) -> None:
    """Run one job. Exit with status 1 if a quality gate fails, so that a scheduler skips downstream tasks."""
    args = vars(build_parser(jobs, program).parse_args(argv))
    name = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardwatch").setLevel(logging.INFO)
    try:
        jobs[name](build_session(f"{program} {name}"), **args)
    except QualityError as exc:
        raise SystemExit(str(exc)) from exc
