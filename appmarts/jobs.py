"""The catalogue of jobs that can be run by name.

A job is a function ``(spark, input_dir, **options) -> DataFrame`` that reads its inputs and hands
them to the DataFrame functions beside it. Jobs that store tables take an ``output_dir``.
"""

import functools
import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from appmarts.session import apply_defaults

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("ingest", "models", "plans", "sources", "streaming")

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """List a function in the catalogue and give its session the library's SQL defaults."""

    @functools.wraps(function)
    def run(spark: SparkSession, *args, **options) -> DataFrame:
        return function(apply_defaults(spark), *args, **options)

    _JOBS[function.__name__] = run
    return run


def discover_jobs() -> dict[str, Job]:
    """Every job of the ``JOB_PACKAGES``, by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"appmarts.{name}")
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
