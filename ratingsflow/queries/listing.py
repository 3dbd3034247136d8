"""Discovery of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratingsflow.queries import (
    catalog,
    collaborative,
    content,
    preparation,
    ratings,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public functions in the query modules that return a DataFrame, keyed by name."""
    return {
        name: func
        for module in (preparation, catalog, ratings, content, collaborative, streams)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and func.__annotations__["return"] == "DataFrame"
    }
