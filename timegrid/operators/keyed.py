"""Operators that deduplicate, upsert, join and number rows by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order_cols``, nulls first, with ``aggregates`` over all of the key's rows.

    This is an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    return _extreme_per_key(df, key_cols, order_cols, F.min, aggregates)


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Like ``first_per_key``, but return the last row per key. Nulls sort before all other values."""
    return _extreme_per_key(df, key_cols, order_cols, F.max, aggregates)


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``.

    The merge hint is needed because key columns compress so well that Spark, estimating from file sizes, would
    broadcast millions of keys. An anti join would give the same result, but the optimizer may push it below the
    aggregation that reduces the hot keys of ``df``.
    """
    existing_keys_df = existing_df.selectExpr(*key_cols, "true AS _is_stored").hint(
        "merge"
    )
    return (
        df.join(existing_keys_df, list(key_cols), "left")
        .filter("_is_stored IS NULL")
        .drop("_is_stored")
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``source_df`` plus the rows of ``target_df`` whose key is not in ``source_df``."""
    union_df = target_df.withColumn("_incoming", F.lit(False)).unionByName(
        source_df.withColumn("_incoming", F.lit(True))
    )
    return last_per_key(union_df, key_cols, ["_incoming"]).drop("_incoming")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    spread_by: str,
    salts: int = 16,
) -> DataFrame:
    """Inner join with salting, distributing each join key over ``salts`` tasks by a hash of ``spread_by``.

    ``lookup_df`` is replicated once per salt, so it should be the smaller side. Both sides are shuffled specifically
    for this join, which also lets adaptive query execution split any partition that is still skewed.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted_df.join(replicated_df, [*key_cols, "_salt"]).drop("_salt")


def with_serial_number(
    df: DataFrame, key_cols: Sequence[str], output_col: str, lanes: int = 65_536
) -> DataFrame:
    """Assign distinct, nearly contiguous IDs from 0 without a global sort. ``key_cols`` must be a unique key.

    Rows are hashed into ``lanes`` buckets, and each bucket assigns IDs with a stride of ``lanes``. The IDs are
    deterministic across task retries.
    """
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*key_cols))
        .cast("bigint")
        - 1
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*key_cols), lanes))
        .withColumn(output_col, row_index * lanes + F.col("_lane"))
        .drop("_lane")
    )


def _extreme_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    aggregated_df = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*order_cols, *value_cols)).alias("_row"), *aggregates
    )
    return aggregated_df.select(
        *key_cols, "_row.*", *aggregated_df.columns[len(key_cols) + 1 :]
    )
