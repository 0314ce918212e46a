"""Catalog of built-in jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from ticklake import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each subpackage's ``jobs`` module, keyed by name."""
    subpackages = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{subpackage}.jobs")
        for subpackage in subpackages
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
