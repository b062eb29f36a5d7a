"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from copydesk.queries import (
    features,
    ingest,
    lifecycle,
    quality,
    serving,
    splits,
    text,
    training,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]
_MODULES = (
    ingest,
    text,
    features,
    splits,
    training,
    serving,
    quality,
    trends,
    lifecycle,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
