"""Run a query by name with caller-supplied settings."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession


class RequestError(ValueError):
    """Raised for an unknown query name or an unsupported setting."""


def run_by_name(
    queries: Mapping[str, Callable[..., DataFrame]],
    spark: SparkSession,
    data_dir: str,
    name: str,
    **settings: object,
) -> DataFrame:
    """Run the query ``name`` from ``queries``. Settings that are None fall back to the query's defaults."""
    if name not in queries:
        raise RequestError(f"There is no query {name}.")
    overrides = {
        setting: value for setting, value in settings.items() if value is not None
    }
    if unknown := sorted(
        set(overrides) - set(inspect.signature(queries[name]).parameters)
    ):
        raise RequestError(f"{name} does not take {', '.join(unknown)}.")
    return queries[name](spark, data_dir, **overrides)
