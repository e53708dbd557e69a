"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType

from tallyworks.registry import Job, all_jobs
from tallyworks.session import open_session

log = logging.getLogger(__name__)

_PARSERS: dict[type, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in ``argv`` and write or show its result. ``jobs`` defaults to all registered jobs."""
    jobs = jobs or all_jobs()
    options = vars(_build_argument_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    data_dir = options.pop("data_dir")
    output = options.pop("output")
    logging.basicConfig()
    logging.getLogger("tallyworks").setLevel(logging.INFO)

    for option in ("store", "target"):
        if options.get(option, "") is None:
            log.warning(
                "without --%s the files that this job writes are scratch data and will not be kept",
                option,
            )
    result_df = job(open_session(), data_dir, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _build_argument_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run a job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, show a few rows",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if argparse_options := _get_argparse_options(parameter.annotation):
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **argparse_options,
                )
    return parser


def _get_argparse_options(annotation: object) -> dict | None:
    """Return the ``add_argument`` kwargs for a type annotation, or None if the CLI does not support the type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType and type_args[1:] == (NoneType,):
        return _get_argparse_options(type_args[0])
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if origin is Sequence and type_args[0] in _PARSERS:
        return {"type": _PARSERS[type_args[0]], "nargs": "*"}
    if origin in (Sequence, Mapping):
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": _PARSERS[annotation]} if annotation in _PARSERS else None
