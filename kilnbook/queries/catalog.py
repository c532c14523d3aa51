"""Query discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from kilnbook import queries


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every function in :mod:`kilnbook.queries` with the signature ``(spark, data_dir)``, keyed by name."""
    modules = [
        import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
