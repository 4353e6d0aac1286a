"""Key salting to avoid skew from duplicate rows, which a content hash would always send to the same partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timegrid.llm.filtering import might_contain_key
from timegrid.staging import StagingArea, staged

# Duplicates of a key are numbered in window partitions of at most 2 ** _RUN_BITS rows.
_RUN_BITS = 16


def salt_duplicate_keys(
    df: DataFrame,
    key: str,
    planning_cols: Sequence[str],
    keep: StagingArea,
    mask: int = -1,
) -> tuple[DataFrame, DataFrame]:
    """Salt duplicate keys so that each row gets its own. No rows are dropped, and one row per key keeps the original.

    The salted keys depend only on the original key and its row count, not on partitioning. Rows whose key may be
    duplicated are materialized with their new keys, so a retried task sees the same key on the same row. Other rows
    are not shuffled.

    Args:
        df: Rows with a hashed, non-null ``key`` column.
        key: The name of the key column.
        planning_cols: The small set of columns that the caller needs for planning, including the key.
        keep: The staging area used to materialize those columns.
        mask: Bitmask of the key bits that salting may change.

    Returns:
        All rows, and a materialized table of their ``planning_cols``.
    """
    planning_df = keep(df.select(*planning_cols))
    duplicate_keys = keep(planning_df.groupBy(key).count().filter("count > 1"))
    if duplicate_keys.isEmpty():
        return df, planning_df

    maybe_duplicate = might_contain_key(key, duplicate_keys.select(key))
    salt = F.when(
        F.col("repeat") > 1, F.xxhash64(key, "repeat").bitwiseAND(mask)
    ).otherwise(0)
    numbered = _with_occurrence_number(df.filter(maybe_duplicate), key, keep)
    salted = staged(
        numbered.withColumn(key, F.col(key).bitwiseXOR(salt)).drop("repeat"), "repeats"
    )
    planning_df = keep(
        planning_df.filter(~maybe_duplicate).unionByName(salted.select(*planning_cols))
    )
    return df.filter(~maybe_duplicate).unionByName(salted), planning_df


def _with_occurrence_number(df: DataFrame, key: str, keep: StagingArea) -> DataFrame:
    """Add ``repeat``, a consecutive 1-based row number per key.

    To avoid skew, rows are numbered within small chunks (``run``), and only the chunk counts are shuffled by key alone.
    """
    chunked = keep(
        df.withColumn("run", F.shiftright(F.monotonically_increasing_id(), _RUN_BITS))
    )
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("run")) - F.col(
        "count"
    )
    chunk_offsets = (
        chunked.groupBy(key, "run").count().select(key, "run", offset.alias("before"))
    )
    occurrence = F.col("before") + F.row_number().over(
        Window.partitionBy(key, "run").orderBy("run")
    )
    return (
        chunked.join(keep(chunk_offsets), [key, "run"])
        .withColumn("repeat", occurrence)
        .drop("run", "before")
    )
