"""Job discovery. Each job takes a Spark session and the directory of recorded tables and returns its main result.

Jobs that write output also take ``output_dir``. Rerunning with the same directory overwrites or resumes
the job's tables. If it is omitted, the job uses a new directory under ``spark.checkpoint.dir``.

Jobs with exactly specified results have a reference implementation in an adjacent ``.sql`` file named after
the job, written in plain DuckDB SQL and not optimized for scale. Tests compare each job with its reference SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of each subpackage's ``jobs`` module, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{package.name}.jobs")
        for package in pkgutil.iter_modules(__path__)
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the reference SQL for a job with its default parameters, or None if there is none."""
    sql_file = (
        resources.files(inspect.getmodule(job).__package__) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
