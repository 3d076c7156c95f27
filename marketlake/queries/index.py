"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.queries import (
    analytics,
    bulk,
    catalog,
    checks,
    ingest,
    learning,
    streams,
    upkeep,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            bulk,
            upkeep,
            catalog,
            checks,
            analytics,
            learning,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
