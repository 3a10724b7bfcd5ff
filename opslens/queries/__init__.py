"""Predefined queries over a directory of datasets. Each is a function of ``(spark, data_dir)``.

A query runs an operator or job with fixed parameters and directs any output to a new path in the
shared directory. Where the result can be expressed in SQL, a ``<NAME>_SQL`` constant next to the
query contains the DuckDB equivalent, over views named after the datasets. That SQL favors
readability over performance, and the tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "lb_table",
    "lb_lines",
    "cdn",
    "http",
    "storage",
    "metrics",
    "keyvalue",
    "cells",
    "audits",
    "repositories",
    "dns",
)


def named_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
