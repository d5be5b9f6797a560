"""Jobs for the account and staff dimensions, composed from the generic operators.

Every job takes a Spark session and ``data_dir``, the directory containing the input tables as
``<name>.parquet``. Jobs that write tables create a new warehouse under ``spark.checkpoint.dir``
unless a ``warehouse`` is passed. Each module has a companion ``_sql`` module with independently
written DuckDB reference queries, which the tests compare the job results against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs by name. Jobs are the public functions of the modules under ``accounts`` and ``staff``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        in_subpackage = "." in module_info.name.removeprefix(f"{__name__}.")
        if in_subpackage and not module_info.name.endswith("_sql"):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: job
                for name, job in functions
                if job.__module__ == module_info.name and name[0] != "_"
            }
    return jobs
