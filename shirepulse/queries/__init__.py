"""Built-in queries: functions that take ``(spark, data_dir)`` and read a directory of the standard input tables.

Queries that write output read it back and return it. They overwrite ``target`` if given, and otherwise
write to a new directory under ``spark.checkpoint.dir``.
A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL; the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

# Modules whose public functions are exposed as queries.
_TOPICS = (
    "ingest",
    "models",
    "quality",
    "dashboard",
    "snapshots",
    "comparisons",
    "spatial",
    "streams",
    "learning",
)


def by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by name."""
    modules = [import_module(f"{__name__}.{module_name}") for module_name in _TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
