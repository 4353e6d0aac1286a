"""SQL views that add derived columns to the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from timegrid.analytics.backfill import progress_percentage
from timegrid.analytics.errors import summarize_unresolved_errors
from timegrid.analytics.gaps import with_duration
from timegrid.functions.prices import spread, total_volume


def build_sql_views(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the tables by name with their derived columns, plus ``error_summary`` if the error log is present."""
    views = dict(tables)
    if "prices" in views:
        views["prices"] = views["prices"].withColumns(
            {"spread": spread(), "total_volume": total_volume()}
        )
    if "data_gaps" in views:
        views["data_gaps"] = with_duration(views["data_gaps"])
    if "backfill_progress" in views:
        views["backfill_progress"] = views["backfill_progress"].withColumn(
            "progress_percentage", progress_percentage()
        )
    if "collection_errors" in views:
        views["error_summary"] = summarize_unresolved_errors(views["collection_errors"])
    return views
