"""Landing zone for raw API responses, stored as JSON Lines with one line per request and the body as a string."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timegrid.functions.json_values import JSON_TIMESTAMP_OPTIONS
from timegrid.functions.times import ensure_utc, to_timestamp_column, utc_day
from timegrid.schemas import INTERVAL_PAYLOADS, TableSpec, to_ddl

_DAY_PARTITION_COLUMN = "requested_day"
_HAS_REQUEST_METADATA = (
    "payload_id IS NOT NULL AND collector_name IS NOT NULL AND fetched_at IS NOT NULL"
)


@dataclass(frozen=True)
class LandingFolder:
    """A directory with one subdirectory of JSON Lines files per response type. Files must be moved in atomically.

    JSON has no statistics for file skipping, so five-minute responses should be partitioned by the UTC date of the
    requested time, such as ``requested_day=2024-01-15``. Files outside these partitions are always read.
    Readers drop corrupt lines that lack the metadata identifying their request.
    """

    spark: SparkSession
    root: str
    files_per_batch: int | None = None

    def land(self, spec: TableSpec, documents_df: DataFrame) -> None:
        """Append responses of the given type."""
        documents_df.write.mode("append").options(**JSON_TIMESTAMP_OPTIONS).json(
            f"{self.root}/{spec.name}"
        )

    def land_by_day(self, interval_documents_df: DataFrame) -> None:
        """Append five-minute responses, partitioned by the UTC date of ``requested_ts``."""
        partitioned_df = interval_documents_df.withColumn(
            _DAY_PARTITION_COLUMN, utc_day("requested_ts")
        ).hint("rebalance", _DAY_PARTITION_COLUMN)
        writer = (
            partitioned_df.write.mode("append")
            .partitionBy(_DAY_PARTITION_COLUMN)
            .options(**JSON_TIMESTAMP_OPTIONS)
        )
        writer.json(f"{self.root}/{INTERVAL_PAYLOADS.name}")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all responses of the given type."""
        reader = self.spark.read.schema(to_ddl(spec.columns))
        return reader.json(f"{self.root}/{spec.name}", recursiveFileLookup=True).filter(
            _HAS_REQUEST_METADATA
        )

    def read_requested(self, start: datetime, end: datetime) -> DataFrame:
        """Read the five-minute responses with ``requested_ts`` between ``start`` and ``end``, inclusive.

        Partitions for other days are pruned, so their files are not opened.
        """
        partition_day = F.regexp_extract(
            "_metadata.file_path",
            rf"/{_DAY_PARTITION_COLUMN}=(\d{{4}}-\d\d-\d\d)/[^/]+$",
            1,
        )
        partition_filter = (partition_day == "") | partition_day.between(
            *(ensure_utc(bound).date().isoformat() for bound in (start, end))
        )
        in_range = F.col("requested_ts").between(
            to_timestamp_column(start), to_timestamp_column(end)
        )
        return self.read(INTERVAL_PAYLOADS).filter(partition_filter).filter(in_range)

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read responses of the given type as a stream that also picks up newly landed files."""
        reader = self.spark.readStream.schema(to_ddl(spec.columns))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Unlike a literal path, a glob is allowed to match nothing, so the stream can start before any file lands.
        return reader.json(
            f"{self.root}/{{{spec.name}}}", recursiveFileLookup=True
        ).filter(_HAS_REQUEST_METADATA)
