"""A versioned Parquet table with atomic commits.

Plain Parquet has no MERGE, and overwriting a directory loses the table if the job fails partway. Instead, Spark writes
each change to a new directory, and a small versioned manifest lists the directories that make up the table::

    prices/data/<write id>/utc_day=2024-01-30/part-....parquet
    prices/versions/0000000007/manifest.json

Data files are never modified or deleted, so readers are isolated from writes and earlier versions can be restored.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timegrid.functions.times import (
    DAY,
    MAX_TIMESTAMP,
    ensure_utc,
    to_timestamp_column,
    utc_day,
)
from timegrid.operators.keyed import upsert, exclude_existing_keys
from timegrid.schemas import TableSpec, to_ddl
from timegrid.sources.tables import conform_to_schema, create_literal_df
from timegrid.store.files import Folder

# Partition value for rows with a null timestamp, and for all rows of an unpartitioned table.
UNDATED = "undated"
MAX_ATTEMPTS = 20
SMALL_WRITE_ROWS = 1_000_000

# ISO dates; None selects the whole table.
DayPartitions = Collection[str] | None
# Computes the rows to write from the existing rows. It is called again if a concurrent writer modifies them first.
Transform = Callable[[DataFrame], DataFrame]


class MicroBatch(NamedTuple):
    """Identifies a streaming micro-batch, so a table can detect a replay and keep writes idempotent."""

    stream: str
    number: int


class Part(NamedTuple):
    """A single directory of Parquet files."""

    folder: str
    day: str = UNDATED
    compacted: bool = False


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its parts after a commit, and the last batch committed by each stream."""

    number: int = 0
    parts: tuple[Part, ...] = ()
    batches: dict[str, int] = field(default_factory=dict)

    def parts_of(self, days: DayPartitions) -> list[Part]:
        """Return the parts in the given day partitions."""
        return [part for part in self.parts if days is None or part.day in days]


class ConcurrentModificationError(RuntimeError):
    """Raised when a commit runs out of retries because of conflicts with concurrent writers."""


class VerificationError(RuntimeError):
    """Raised when the written data does not match the source data."""


class Table:
    """A table in a store. Reads return no rows until the first write."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._newest = TableVersion()

    def version(self) -> TableVersion:
        """Return the current version. Its number is 0 if the table has not been created."""
        # Versions are contiguous, so an exponential search finds the latest without listing or reading other manifests.
        version, step = self._newest, 1
        version_number = version.number
        while self._folder.exists(_manifest_path(version_number + step)):
            version_number = version_number + step
            step = 2 * step
        while step := step // 2:
            version_number += (
                step
                if self._folder.exists(_manifest_path(version_number + step))
                else 0
            )
        if version_number != version.number:
            version = self._newest = self._load(version_number)
        return version

    def exists(self) -> bool:
        """Return True if the table has been created, even if it is empty."""
        return self.version().number > 0

    def days(self) -> list[str]:
        """Return the day partitions that contain rows, oldest first."""
        return sorted({part.day for part in self.version().parts})

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the day partitions that ``df`` would be written to."""
        if self.spec.split_by is None:
            return {UNDATED}
        days_df = df.select(utc_day(self.spec.split_by).alias("day")).distinct()
        return {
            day or UNDATED for (day,) in days_df.selectExpr("string(day)").collect()
        }

    def read(self, days: DayPartitions = None) -> DataFrame:
        """Read the current version, optionally limited to the given day partitions."""
        return self.read_parts(self.version().parts_of(days)).drop(
            *self.spec.provenance
        )

    def read_range(self, start: datetime, end: datetime = MAX_TIMESTAMP) -> DataFrame:
        """Read the rows between ``start`` and ``end``, inclusive, scanning only the partitions in that range."""
        start_day, end_day = (
            ensure_utc(bound).date().isoformat() for bound in (start, end)
        )
        df = self.read({day for day in self.days() if start_day <= day <= end_day})
        return df.filter(
            F.col(self.spec.split_by).between(
                to_timestamp_column(start), to_timestamp_column(end)
            )
        )

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts, such as those returned by a write, including their provenance columns."""
        if not parts:
            return create_literal_df(self.spark, self.spec.stored_columns, [])
        paths = [self._folder.locate(part.folder) for part in parts]
        return self.spark.read.schema(to_ddl(self.spec.stored_columns)).parquet(*paths)

    def create(self, source_path: str | None = None) -> None:
        """Create the table if it does not exist, either empty or from the Parquet file or directory ``source_path``.

        A partitioned table copies the data. An unpartitioned table reads it in place until the table is rewritten.
        """
        if self.exists():
            return
        if source_path is None:
            parts = []
        elif self.spec.split_by is None:
            parts = [Part(Folder(self.spark, source_path).qualified())]
        else:
            parts = self._write(
                self.spark.read.schema(to_ddl(self.spec.columns)).parquet(source_path)
            )
        self._claim(TableVersion(1, tuple(parts)))

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> list[Part]:
        """Append ``df`` without reading existing rows. This is a no-op if ``batch`` was already committed."""
        return self._change(lambda _: self._write(df), (), replace=False, batch=batch)

    def extend(
        self,
        transform: Transform,
        days: DayPartitions = None,
        expected_rows: float = math.inf,
    ) -> list[Part]:
        """Append the rows that ``transform`` computes from the existing rows in ``days``.

        ``expected_rows`` is a size hint for small writes. It only affects how the write is distributed across tasks.
        """

        def write_parts(existing_parts: list[Part]) -> list[Part]:
            return self._write(
                transform(self.read_parts(existing_parts)),
                is_small=expected_rows <= SMALL_WRITE_ROWS,
            )

        return self._change(write_parts, days, replace=False)

    def rewrite(
        self,
        transform: Transform,
        days: DayPartitions = None,
        batch: MicroBatch | None = None,
    ) -> list[Part]:
        """Overwrite ``days`` with ``transform`` applied to their rows, unless ``batch`` was already committed."""
        return self._change(
            lambda parts: self._write(transform(self.read_parts(parts))),
            days,
            replace=True,
            batch=batch,
        )

    def patch(
        self,
        find_stale_rows: Transform,
        transform: Transform,
        days: DayPartitions,
        added: DataFrame | None = None,
    ) -> None:
        """Rewrite only the parts of a partitioned table in which ``find_stale_rows`` finds a row.

        The rows in ``added`` are appended as separate parts in the same commit.
        """
        folder_col = F.regexp_extract(
            "_metadata.file_path", r"(data/\w+/[^/]+)/[^/]+$", 1
        )
        added_parts = [] if added is None else self._write(added)

        def write_parts(existing_parts: list[Part]) -> list[Part]:
            if not existing_parts:
                return added_parts
            stale_folders_df = (
                find_stale_rows(
                    self.read_parts(existing_parts).withColumn("_folder", folder_col)
                )
                .select("_folder")
                .distinct()
            )
            stale_folders = {row[0] for row in stale_folders_df.collect()}
            stale_parts = [
                part for part in existing_parts if part.folder in stale_folders
            ]
            unchanged_parts = [
                part for part in existing_parts if part.folder not in stale_folders
            ]
            return (
                unchanged_parts
                + (
                    self._write(transform(self.read_parts(stale_parts)))
                    if stale_parts
                    else []
                )
                + added_parts
            )

        self._change(write_parts, days, replace=True)

    def replace(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> list[Part]:
        """Overwrite the table. ``verify`` receives the written data before the commit and can raise to abort it."""
        written_parts = self._write(df)
        if verify:
            verify(self.read_parts(written_parts))
        return self._change(lambda _: written_parts, None, replace=True)

    def insert_missing(
        self, df: DataFrame, days: DayPartitions = None, expected_rows: float = math.inf
    ) -> list[Part]:
        """Insert the rows whose key does not already exist in ``days``. ``df`` must not contain duplicate keys."""
        return self.extend(
            lambda existing_df: exclude_existing_keys(df, existing_df, self.spec.key),
            days,
            expected_rows,
        )

    def upsert(self, df: DataFrame, days: DayPartitions = None) -> list[Part]:
        """Upsert ``df``, replacing rows in ``days`` that have the same key. ``df`` must not contain duplicate keys."""
        incoming_df = conform_to_schema(df, self.spec.stored_columns)

        def write_parts(existing_parts: list[Part]) -> list[Part]:
            return self._write(
                upsert(self.read_parts(existing_parts), incoming_df, self.spec.key)
                if existing_parts
                else incoming_df
            )

        return self._change(write_parts, days, replace=True)

    def compact(
        self, days: DayPartitions, sort_columns: Sequence[Column]
    ) -> list[Part]:
        """Compact ``days`` into a few well-compressed files, sorted by ``sort_columns`` within and across files."""
        return self._change(
            lambda parts: self._write(self.read_parts(parts), sort_columns),
            days,
            replace=True,
        )

    def drop_days(self, days: Collection[str]) -> None:
        """Drop the given day partitions without reading them."""
        self._change(lambda _: [], days, replace=True)

    def restore(self, version_number: int) -> None:
        """Restore the table's rows to an earlier version."""
        self._change(
            lambda _: list(self._load(version_number).parts), None, replace=True
        )

    def retired_folders(self, min_age: timedelta = DAY) -> list[str]:
        """Return the directories that the current version does not reference, which an operator may purge.

        Directories modified within ``min_age`` are excluded, because their writer may be about to commit them.
        """
        old_write_ids = self._folder.changed_before("data", datetime.now(UTC) - min_age)
        referenced_dirs = {part.folder for part in self.version().parts}
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced_dirs}
        candidate_dirs = set()
        for write_dir in (f"data/{write_id}" for write_id in old_write_ids):
            candidate_dirs |= (
                {f"{write_dir}/{day}" for day in self._folder.names_in(write_dir)}
                if write_dir in referenced_parents
                else {write_dir}
            )
        return sorted(map(self._folder.locate, candidate_dirs - referenced_dirs))

    def _change(
        self,
        write_parts: Callable[[list[Part]], list[Part]],
        days: DayPartitions,
        replace: bool,
        batch: MicroBatch | None = None,
    ) -> list[Part]:
        """Write and commit optimistically. A conflict on ``days`` redoes the write; any other only retries the commit."""
        existing_parts, written_parts = None, []
        for _ in range(MAX_ATTEMPTS):
            version = self.version()
            if batch and version.batches.get(batch.stream, -1) >= batch.number:
                return []
            if version.parts_of(days) != existing_parts:
                existing_parts = version.parts_of(days)
                written_parts = write_parts(existing_parts)
            replaced_parts = set(existing_parts) if replace else set()
            if version.number and set(written_parts) == replaced_parts and not batch:
                return []
            parts = (
                *(part for part in version.parts if part not in replaced_parts),
                *written_parts,
            )
            batches = (
                {**version.batches, batch.stream: batch.number}
                if batch
                else version.batches
            )
            if self._claim(TableVersion(version.number + 1, parts, batches)):
                return written_parts
        raise ConcurrentModificationError(
            f"Gave up changing {self.spec.name} after {MAX_ATTEMPTS} attempts."
        )

    def _write(
        self, df: DataFrame, sort_columns: Sequence[Column] = (), is_small: bool = False
    ) -> list[Part]:
        """Write ``df`` to a new directory without committing it."""
        self._folder.require_atomic_rename()
        write_dir = f"data/{uuid.uuid4().hex}"
        df = conform_to_schema(df, self.spec.stored_columns)
        partition_columns = ["utc_day"] if self.spec.split_by else []
        if partition_columns:
            df = df.withColumn("utc_day", utc_day(self.spec.split_by))
        if sort_columns:
            df = df.repartitionByRange(
                *partition_columns, *sort_columns
            ).sortWithinPartitions(*partition_columns, *sort_columns)
        elif partition_columns and is_small:
            # Opening one file per day dominates a small write, and a rebalance would put all that work in one task.
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_columns
            )
        elif partition_columns:
            # Unlike a repartition, a rebalance splits large day partitions across tasks and coalesces small ones.
            df = df.hint("rebalance", *partition_columns)
        df.write.partitionBy(*partition_columns).parquet(
            self._folder.locate(write_dir), compression="zstd" if sort_columns else None
        )
        if not partition_columns:
            return [Part(write_dir, compacted=bool(sort_columns))]
        return [
            Part(f"{write_dir}/{name}", _parse_partition_day(name), bool(sort_columns))
            for name in self._folder.names_in(write_dir)
        ]

    def _claim(self, version: TableVersion) -> bool:
        manifest = {"schema": to_ddl(self.spec.stored_columns), **asdict(version)}
        committed = self._folder.claim(
            _manifest_path(version.number), json.dumps(manifest)
        )
        if committed:
            self._newest = version
        return committed

    def _load(self, version_number: int) -> TableVersion:
        if version_number == 0:
            return TableVersion()
        manifest = json.loads(self._folder.read_text(_manifest_path(version_number)))
        return TableVersion(
            version_number,
            tuple(Part(*part) for part in manifest["parts"]),
            manifest["batches"],
        )


def _manifest_path(version_number: int) -> str:
    return f"versions/{version_number:010d}/manifest.json"


def _parse_partition_day(dir_name: str) -> str:
    day = dir_name.removeprefix("utc_day=")
    return UNDATED if day == "__HIVE_DEFAULT_PARTITION__" else day
