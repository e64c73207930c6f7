"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from appmarts.jobs import Job, discover_jobs
from appmarts.session import build_session


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="appmarts", description="Run one job of the library."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job_fn in jobs.items():
        doc = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job_fn)
        subparser.add_argument("input_dir", help="the folder that holds the inputs")
        _add_job_options(subparser, job_fn)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the result here as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job and save or print its result. ``jobs`` defaults to the job registry."""
    options = vars(build_parser(jobs or discover_jobs()).parse_args(argv))
    job_fn, master, save_dir, show_rows = map(
        options.pop, ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("appmarts").setLevel(logging.INFO)

    result_df = job_fn(build_session(master), **options)
    if save_dir:
        result_df.write.parquet(save_dir)
    elif show_rows:
        result_df.show(show_rows, truncate=False)


def _add_job_options(parser: argparse.ArgumentParser, job_fn: Job) -> None:
    _, _, *parameters = inspect.signature(job_fn).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            converter = date.fromisoformat if param_type is date else param_type
            help_text = f"default: {parameter.default}"
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )
