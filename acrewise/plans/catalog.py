"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from acrewise.plans import (
    deliveries,
    documents,
    features,
    models,
    preparation,
    side_tables,
    steps,
    streams,
)

_QUERY_MODULES = (
    deliveries,
    side_tables,
    documents,
    preparation,
    features,
    models,
    streams,
    steps,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
