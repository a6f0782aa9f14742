"""Registry of all ready-to-run queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.queries import (
    dashboard,
    drills,
    insights,
    loads,
    monitoring,
    quality,
    reports,
    storage,
    streams,
)

_MODULES = (
    loads,
    drills,
    storage,
    quality,
    reports,
    dashboard,
    monitoring,
    insights,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
