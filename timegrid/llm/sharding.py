"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993; Solomonik and Kale, 2010).

Candidate splitters (probes) are broadcast, and each partition computes exact byte counts between them. A range that
contains an ideal split point is refined until a boundary is within tolerance. This adds at most a few hundred probes
per shard, regardless of corpus size. The search uses only keys and sizes, so the documents are shuffled only once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timegrid.llm.filtering import might_contain_key
from timegrid.llm.repeats import salt_duplicate_keys
from timegrid.llm.tables import pack_row, row_key, unpack_row
from timegrid.session import register_pickle_by_value
from timegrid.staging import StagingArea, scratch_tables, staged

register_pickle_by_value(__name__)

# The low bits of a sort key come from the row hash, and the high bits from the group hash.
_ROW_BITS = 24
_INITIAL_PROBE_BITS = 12
_REFINEMENT_PROBES = 32
# Number of low key bits that vary within a fine cell, and of high key bits shared by a stretch (consecutive cells).
_FINE_CELL_BITS, _STRETCH_BITS = 6, 16


class Histogram(NamedTuple):
    """Min key, max key, total bytes and max document size of each non-empty key range, in key order."""

    first: np.ndarray
    last: np.ndarray
    size: np.ndarray
    largest: np.ndarray


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    tolerance: float = 0.005,
    group_col: str = "text",
    seed: int = 0,
    cell_bytes: int = 256 << 20,
) -> DataFrame:
    """Range-partition documents by a hashed sort key into ``shards`` of nearly equal size.

    A document's size is its UTF-8 byte length plus one, so null or empty text has size 1. Each shard boundary is within
    ``tolerance`` of a shard's size, or half the largest document, of its ideal position. Rows with the same
    ``group_col`` value are adjacent, and are split across shards only if no group boundary is close enough. Any number
    of duplicate rows (same id and text) are treated as ordinary members of their group. Texts are never split. With
    fewer documents than shards, some shards are empty. Output columns overwrite input columns of the same name, and all
    other columns pass through.

    Args:
        docs: Rows with a nullable ``doc_id`` and ``text``.
        shards: The number of shards.
        tolerance: Maximum deviation of a boundary from its ideal position, as a fraction of the shard size.
        group_col: The column hashed to order the rows; use ``doc_id`` for a plain random shuffle.
        seed: Hash seed that determines the order.
        cell_bytes: Size limit for a cell (a key range). Rows are shuffled and numbered by cell rather than by shard.

    Returns:
        The documents with ``size``, ``shard`` and ``slot`` (a consecutive zero-based index within the shard).
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    row_mask = (1 << _ROW_BITS) - 1
    keyed_df = pack_row(
        docs,
        key=F.xxhash64(F.lit(seed), group_col)
        .bitwiseAND(~row_mask)
        .bitwiseOR(row_key().bitwiseAND(row_mask)),
        size=F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1,
        tie=row_key(),
    )
    with scratch_tables(docs.sparkSession) as stage:
        keyed_df, sizes_df = salt_duplicate_keys(
            keyed_df, "key", ["key", "size"], stage, mask=row_mask
        )
        splitters, histogram = _find_splitters(sizes_df, shards, tolerance)
        cell_cols = {
            "shard": _bucket_index(keyed_df, splitters),
            "cell": _cell_start_key(sizes_df, histogram, cell_bytes, stage),
        }
        offsets_df = staged(
            _with_slot_offsets(
                stage(sizes_df.withColumns(cell_cols).groupBy(*cell_cols).count())
            ),
            "shard-cells",
        )

    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy(*cell_cols).orderBy("key", "tie"))
        - 1
    )
    return unpack_row(
        keyed_df.withColumns(cell_cols)
        .join(offsets_df, list(cell_cols))
        .withColumn("slot", slot),
        "size",
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    sizes_df: DataFrame, shards: int, tolerance: float
) -> tuple[np.ndarray, Histogram]:
    """Return the start key of every shard after the first, and the final histogram."""
    probes = _split_range(-(2**63), 2**63 - 1, 1 << _INITIAL_PROBE_BITS)
    while True:
        histogram = _compute_histogram(sizes_df, np.unique(probes))
        cuts, bins_to_refine = _choose_cuts(histogram, shards, tolerance)
        key_ranges = [
            (int(histogram.first[i]), int(histogram.last[i])) for i in bins_to_refine
        ]
        new_probes = [
            probe
            for first, last in key_ranges
            if first < last
            for probe in _split_range(first, last, _REFINEMENT_PROBES)
        ]
        if not new_probes:
            return histogram.first[cuts[cuts < len(histogram.first)]], histogram
        probes = [*histogram.first.tolist(), *new_probes]


def _split_range(first: int, last: int, n_splits: int) -> list[int]:
    return [first + (last + 1 - first) * i // n_splits for i in range(n_splits)]


def _bucket_index(df: DataFrame, bounds: np.ndarray) -> Column:
    """Return the number of sorted ``bounds`` less than or equal to each row's key, using binary search."""
    broadcast_bounds = df.sparkSession.sparkContext.broadcast(bounds)

    @F.arrow_udf("int")
    def find_bucket(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(broadcast_bounds.value, keys.to_numpy(), side="right"),
            pa.int32(),
        )

    return find_bucket("key")


def _compute_histogram(sizes_df: DataFrame, probes: np.ndarray) -> Histogram:
    bins = sizes_df.groupBy(_bucket_index(sizes_df, probes).alias("probe"))
    bin_stats = bins.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.max("size")
    ).toArrow()
    return Histogram(
        *(column.to_numpy() for column in bin_stats.sort_by("probe").columns[1:])
    )


def _choose_cuts(
    histogram: Histogram, shards: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best bin to cut before for each shard boundary, and the bins to refine for cuts outside tolerance."""
    cum_bytes = np.append(0, np.cumsum(histogram.size))
    targets = cum_bytes[-1] / shards * np.arange(1, shards)
    max_error = max(
        tolerance * cum_bytes[-1] / shards, histogram.largest.max(initial=0) / 2
    )

    def find_nearest(boundaries: np.ndarray) -> np.ndarray:
        return boundaries[
            np.searchsorted(
                (cum_bytes[boundaries[:-1]] + cum_bytes[boundaries[1:]]) / 2, targets
            )
        ]

    is_group_boundary = np.ones(len(cum_bytes), bool)
    is_group_boundary[1:-1] = (
        histogram.last[:-1] >> _ROW_BITS != histogram.first[1:] >> _ROW_BITS
    )
    group_cuts = find_nearest(np.flatnonzero(is_group_boundary))
    cuts = np.where(
        abs(cum_bytes[group_cuts] - targets) <= max_error,
        group_cuts,
        find_nearest(np.arange(len(cum_bytes))),
    )
    return (
        np.sort(cuts),
        np.searchsorted(cum_bytes, targets[abs(cum_bytes[cuts] - targets) > max_error])
        - 1,
    )


def _cell_start_key(
    sizes_df: DataFrame, histogram: Histogram, cell_bytes: int, stage: StagingArea
) -> Column:
    """Return the start key of each row's cell. Cells are key prefixes, split more finely where a group causes skew."""
    total_bytes = int(histogram.size.sum())
    max_doc_bytes = int(histogram.largest.max(initial=0))
    prefix_bits = min(
        max((4 * total_bytes // cell_bytes).bit_length(), _INITIAL_PROBE_BITS),
        64 - _ROW_BITS,
    )
    prefix = F.col("key").bitwiseAND(-1 << (64 - prefix_bits))
    prefix_sizes_df = sizes_df.groupBy(F.xxhash64(prefix).alias("prefix")).agg(
        F.sum("size").alias("size")
    )
    skewed_df = stage(
        prefix_sizes_df.filter(
            F.col("size") > (4 * total_bytes >> prefix_bits) + max_doc_bytes
        ).select("prefix")
    )
    fine_prefix = F.col("key").bitwiseAND(-1 << _FINE_CELL_BITS)
    return F.when(
        might_contain_key(F.xxhash64(prefix), skewed_df), fine_prefix
    ).otherwise(prefix)


def _with_slot_offsets(cells_df: DataFrame) -> DataFrame:
    """Compute each cell's row offset in its shard with a two-level prefix sum: within stretches, then across them."""

    def exclusive_prefix_sum(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    cells_df = cells_df.withColumn("stretch", F.shiftright("cell", 64 - _STRETCH_BITS))
    stretch_cols = ["shard", "stretch"]
    totals_df = cells_df.groupBy(*stretch_cols).agg(F.sum("count").alias("count"))
    joined_df = cells_df.join(
        totals_df.select(
            *stretch_cols, exclusive_prefix_sum(["shard"], "stretch").alias("before")
        ),
        stretch_cols,
    )
    return joined_df.select(
        "shard",
        "cell",
        (F.col("before") + exclusive_prefix_sum(stretch_cols, "cell")).alias(
            "first_slot"
        ),
    )
