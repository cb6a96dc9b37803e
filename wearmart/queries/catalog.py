"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wearmart.queries import (
    audits,
    customers,
    devices,
    intake,
    mart,
    reports,
    serving,
    streams,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return discover_queries(
        mart, customers, intake, audits, reports, serving, usage, devices, streams
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
