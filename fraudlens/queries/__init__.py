"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries never modify the directory: jobs that write tables run against a scratch warehouse. Each
module has a companion `<module>_sql` with the DuckDB reference SQL that the tests use to compute
expected results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "parsing",
    "quality",
    "history",
    "dashboard",
    "rules",
    "preparation",
    "training",
    "evaluation",
    "estimates",
    "streams",
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module`, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
