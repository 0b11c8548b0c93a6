"""Registry of runnable jobs.

A job is a function ``(spark, data_dir) -> DataFrame``, where ``data_dir`` contains one ``<table>.parquet`` per table.
Jobs that write output also accept ``output_dir``, which defaults to a new scratch directory.
"""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_J = TypeVar("_J", bound=Job)

_JOB_PACKAGES = ("roadledger.plans", "roadledger.streaming")
_jobs: dict[str, Job] = {}


def job(function: _J) -> _J:
    """Register ``function`` as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, sorted by module."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda item: item[1].__module__))


def get_reference_sql(function: Job) -> str | None:
    """Return the job's DuckDB reference query, or None if it has no SQL equivalent."""
    package = function.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{function.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
