"""Catalog of jobs that read from a data directory, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``plans`` and ``streaming``, keyed by name.

    A job is a public function whose first two parameters are ``(spark, data_dir)``.
    """
    jobs = {}
    for package in (streaming, plans):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                leading_params = list(inspect.signature(function).parameters)[:2]
                if is_public_definition and leading_params == ["spark", "data_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
