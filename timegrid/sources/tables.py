"""Batch and streaming readers for Parquet tables in a data directory, using their declared schemas."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timegrid.functions.times import ensure_utc, to_timestamp_column
from timegrid.schemas import INTERVAL_PAYLOADS, TableSpec, to_ddl


@dataclass(frozen=True)
class DataFolder:
    """A directory that stores each table as ``<name>.parquet``, either a single file or a directory of files.

    ``files_per_batch`` sets ``maxFilesPerTrigger``, so a stream splits a large backlog into several micro-batches.
    """

    spark: SparkSession
    root: str
    files_per_batch: int | None = None

    def path_of(self, spec: TableSpec) -> str:
        """Return the path of a table."""
        return f"{self.root}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table. Declared columns that are missing from its files are null."""
        return self.spark.read.schema(to_ddl(spec.columns)).parquet(self.path_of(spec))

    def read_requested(self, start: datetime, end: datetime) -> DataFrame:
        """Read the five-minute responses with ``requested_ts`` between ``start`` and ``end``, inclusive."""
        return self.read(INTERVAL_PAYLOADS).filter(
            F.col("requested_ts").between(
                to_timestamp_column(start), to_timestamp_column(end)
            )
        )

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read a table as a stream that also picks up files added later."""
        reader = self.spark.readStream.schema(to_ddl(spec.columns))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
        return reader.parquet(f"{self.root}/{{{spec.name}.parquet}}")


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select exactly ``columns``, cast to their declared types. Columns missing from ``df`` are null."""
    existing_columns = set(df.columns)
    exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in columns
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a few metadata rows without starting Python workers. Omitted values are null."""
    rows_json = json.dumps(rows, default=lambda ts: ensure_utc(ts).isoformat())
    parsed_rows = F.from_json(
        F.lit(rows_json), f"array<struct<{to_ddl(columns)}>>", {"mode": "FAILFAST"}
    )
    literal_df = spark.range(1, numPartitions=1).select(F.inline(parsed_rows))
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins and unions with it.
    return literal_df if rows else literal_df.limit(0)
