"""A store is a directory containing a market's tables and the checkpoints of the streams that write to them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from timegrid.schemas import STORE_TABLES, TableSpec
from timegrid.store.files import Folder
from timegrid.store.table import Table


class Store:
    """Provides access to the tables under ``root``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[str, Table] = {}

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it has been created."""
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(
                self.spark, f"{self.root}/{spec.name}", spec
            )
        return self._tables[spec.name]

    def find(self, name: str) -> Table | None:
        """Look up a standard table by name. Return None if it does not exist in this store."""
        spec = next((spec for spec in STORE_TABLES if spec.name == name), None)
        return (
            self.table(spec)
            if spec and Folder(self.spark, self.root).exists(f"{name}/versions")
            else None
        )

    def checkpoint_of(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/_streams/{stream_name}"
