"""Job discovery. A job is a public function in ``plans`` or ``streaming`` that takes ``(spark, input_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from trialframe import plans, streaming

Job = Callable[..., DataFrame]
_JOB_PARAMETERS = ["spark", "input_dir"]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    public_funcs = {
        name: obj
        for name, obj in vars(module).items()
        if inspect.isfunction(obj) and name[0] != "_"
    }
    return {
        name: func
        for name, func in public_funcs.items()
        if func.__module__ == module.__name__
        and list(inspect.signature(func).parameters)[:2] == _JOB_PARAMETERS
    }


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def qc_sql(job: Job) -> str | None:
    """Return the DuckDB query that reproduces the job's default output, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.qc_sql"), job.__name__.upper(), None
    )
