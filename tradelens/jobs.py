"""Job discovery. A job is a public function whose first parameters are ``(spark, source_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tradelens import plans, streaming

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType, dir_parameter: str = "source_dir") -> JobRegistry:
    """Return a module's jobs, keyed by function name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", dir_parameter]
        and not name.startswith("_")
    }


def get_all_jobs() -> JobRegistry:
    """Return all jobs that run on a source extract, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs
