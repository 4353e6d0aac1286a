"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from timegrid.plans import (
    collection,
    documents,
    errors,
    fleet,
    gaps,
    learning,
    market,
    monitoring,
    storage,
    streams,
)

QUERY_MODULES = (
    collection,
    documents,
    storage,
    fleet,
    gaps,
    monitoring,
    market,
    errors,
    streams,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by function name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
