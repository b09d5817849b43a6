"""Command-line interface: ``tradelens JOB SOURCE_DIR [options]``, with one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType
from typing import Any, get_args, get_origin

from tradelens.jobs import JobRegistry, get_all_jobs
from tradelens.session import build_session

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _get_converter(annotation: Any) -> Callable[[str], Any]:
    """Return a function that parses a string as the annotated type. For optional types, ``none`` parses to None."""
    if NoneType not in get_args(annotation):
        return _CONVERTERS[annotation]
    convert = _CONVERTERS[get_args(annotation)[0]]
    return lambda text: None if text == "none" else convert(text)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    is_list = get_origin(parameter.annotation) is Sequence
    is_required = parameter.default is inspect.Parameter.empty
    defaults = " ".join(map(str, parameter.default if is_list else [parameter.default]))
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_get_converter(
            get_args(parameter.annotation)[0] if is_list else parameter.annotation
        ),
        nargs="+" if is_list else None,
        required=is_required,
        default=argparse.SUPPRESS,
        help=None if is_required else f"default: {defaults}".replace("%", "%%"),
    )


def build_parser(jobs: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to all jobs that read an extract."""
    parser = argparse.ArgumentParser(
        prog="tradelens", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source_dir", help="the folder of input tables")
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder, and do not print it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, source_dir, output = map(options.pop, ("job", "source_dir", "output"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradelens").setLevel(logging.INFO)
    result = job(build_session(), source_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
