"""Discover the built-in queries by name."""

import importlib
import inspect
from collections.abc import Callable
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import queries


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every function in this package with the signature `(spark, sf_dir)`, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for module in iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
