"""Registry of jobs that the CLI can run by name.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame. Any
other parameters are keyword-only and have defaults. Jobs that write data take `folder`, the
directory for their outputs and checkpoints, which defaults to a new scratch directory.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("starledger.plans", "starledger.streaming", "starledger.models")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register `function` as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
