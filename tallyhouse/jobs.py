"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs defined under `plans` and `streaming`, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return find_jobs_in_modules(*modules)


def find_jobs_in_modules(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
