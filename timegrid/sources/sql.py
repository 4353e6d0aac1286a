"""Run ad hoc and dashboard SQL queries against the tables, with bound parameters."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from timegrid.functions.errors import CATEGORY_SQL
from timegrid.functions.times import ensure_utc

# Maps dashboard time range macros to their SQL expansions.
TIME_MACROS = {
    r"\$__timeFrom\(\)": ":time_from",
    r"\$__timeTo\(\)": ":time_to",
    r"\$__timeFilter\(([\w.`]+)\)": r"(\1 BETWEEN :time_from AND :time_to)",
}

# SQL UDFs that are registered in the session when a query references them. Spark inlines their bodies.
SQL_FUNCTIONS = {
    "time_bucket": """(width INTERVAL DAY TO SECOND, moment TIMESTAMP) RETURNS TIMESTAMP RETURN timestamp_micros(
        unix_micros(moment) - pmod(unix_micros(moment), bigint(CAST(width AS decimal(19,6)) * 1000000)))""",
    "categorize_error": f"(error_message STRING) RETURNS STRING RETURN {CATEGORY_SQL}",
}


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
    time_range: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Run a query that can reference ``tables`` by name, without leaving temporary views in the session.

    ``parameters`` are bound to ``:name`` markers and ``time_range`` to the dashboard macros. Values are never
    interpolated into the SQL text.
    """
    bind_params = dict(parameters or {})
    if time_range:
        bind_params["time_from"], bind_params["time_to"] = map(ensure_utc, time_range)
        for macro, replacement in TIME_MACROS.items():
            query = re.sub(macro, replacement, query)
    for name, definition in SQL_FUNCTIONS.items():
        if name in query.lower():
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
    if not tables:
        return spark.sql(query, bind_params)
    table_ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {table_ctes} (\n{escaped_query}\n)", bind_params, **tables)
