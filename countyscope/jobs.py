"""Job discovery.

A job is a function named ``run_<name>`` that takes a SparkSession and a data directory, followed
by options with defaults, and returns a DataFrame.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("sources", "quality", "plans", "analyses", "learning", "streaming")

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by package and module."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"countyscope.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    name.startswith("run_")
                    and getattr(member, "__module__", None) == module_info.name
                ):
                    jobs[name.removeprefix("run_")] = member
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
