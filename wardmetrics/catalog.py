"""Discover the library's queries and jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wardmetrics import jobs, models, plans, streaming

# A command's signature starts with a SparkSession, then a table directory or a text source.
_LEADING_PARAMETERS = (["spark", "data_dir"], ["spark", "source"])


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that can be run on an input path, sorted by name."""
    commands = {}
    for package in (plans, jobs, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            commands |= get_module_commands(importlib.import_module(module.name))
    return dict(sorted(commands.items()))


def get_module_commands(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the commands defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] in _LEADING_PARAMETERS
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
