"""Predefined entry points. Each takes a session and a folder of tables and returns a DataFrame.

They call the operators and jobs with fixed parameters. Those that write data use a new store in
the shared folder, never modify the input tables, and return what they wrote.
The ``sql`` folder holds equivalent plain SQL queries, and the tests compare the results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playledger.queries import (
    business,
    catalog,
    measures,
    models,
    planning,
    quality,
    reports,
    sales,
    streams,
)

_QUERY_MODULES = (
    catalog,
    sales,
    quality,
    planning,
    business,
    measures,
    reports,
)
_QUERY_MODULES += (streams, models)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all entry points, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
