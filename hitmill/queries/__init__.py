"""Predefined queries over a dataset directory (see `hitmill.sources.dataset`).

Each takes `(spark, data_dir)` and returns a DataFrame. Queries expressible in plain SQL have a
matching `*_SQL` constant with a DuckDB reference query, and the tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
