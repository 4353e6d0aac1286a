"""Back up a store to a plain data folder and restore it. Both operations copy tables in parallel and verify them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.schemas import STORE_TABLES, TableSpec
from timegrid.session import run_concurrently
from timegrid.sources.tables import DataFolder
from timegrid.store import Store, VerificationError


def fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with the row count (``rows``) and an order-independent ``checksum`` of the values."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (1, null) from (null, 1).
    row_hash = F.expr(
        f"xxhash64({', '.join(f'`{name}` IS NULL, `{name}`' for name in df.columns)})"
    )
    checksum = F.coalesce(F.sum(row_hash.cast("decimal(19,0)")), F.lit(0)).cast(
        "string"
    )
    return df.agg(F.count("*").alias("rows"), checksum.alias("checksum"))


def back_up(
    store: Store, backup: DataFolder, specs: Sequence[TableSpec] = STORE_TABLES
) -> None:
    """Copy a snapshot of each table to a folder that does not already contain it.

    Collectors can keep writing during the backup. A backup is a regular data folder, so any report can run on it.
    """

    def back_up_table(spec: TableSpec, snapshot_df: DataFrame) -> None:
        snapshot_df.write.parquet(backup.path_of(spec))
        _verify_copy(spec, snapshot_df, backup.read(spec))

    run_concurrently(
        store.spark,
        *(partial(back_up_table, spec, store.table(spec).read()) for spec in specs),
    )


def restore(
    store: Store, backup: DataFolder, specs: Sequence[TableSpec] = STORE_TABLES
) -> None:
    """Restore the backup as the current version of each table. The replaced rows remain in earlier versions.

    Stream progress is not rolled back with the tables. Restore into a new store to make collectors replay their input.
    """

    def restore_table(spec: TableSpec) -> None:
        backup_df = backup.read(spec)
        store.table(spec).replace(backup_df, partial(_verify_copy, spec, backup_df))

    run_concurrently(store.spark, *(partial(restore_table, spec) for spec in specs))


def _verify_copy(spec: TableSpec, original: DataFrame, copy: DataFrame) -> None:
    expected, actual = (
        fingerprint(original).union(fingerprint(copy.select(*spec.columns))).collect()
    )
    if actual != expected:
        raise VerificationError(
            f"The copy of {spec.name} differs from the original: {actual} against {expected}."
        )
