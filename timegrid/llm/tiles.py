"""Pairwise comparison within hash buckets, using tiles of bounded size so that no task holds an entire large bucket.

A bucket's *core* members are split into left blocks, and all of its members into right blocks. A tile pairs one left
block with one right block. A typical bucket fits in a single tile. Pairs are only materialized within a task; the
caller defines the output and is expected to emit a bounded number of rows per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.session import register_pickle_by_value
from timegrid.staging import StagingArea

register_pickle_by_value(__name__)

# The left and right row indices of each tile in a batch.
TileSides = Iterator[tuple[np.ndarray, np.ndarray]]

# Average number of members sampled per block when estimating bucket sizes.
_SAMPLES_PER_BLOCK = 32


def assign_tiles(
    members_df: DataFrame, block_load: int, stage: StagingArea
) -> DataFrame:
    """Assign tiles so that each core member is paired with every other member of its bucket in exactly one tile.

    Args:
        members_df: Distinct (``bucket``, ``member``) rows with ``is_core`` and ``load``, the member's processing cost.
        block_load: Average load of one side of a tile in a large bucket.
        stage: Materializes the bucket sizes, which lets adaptive query execution split the join on a skewed bucket.

    Returns:
        One copy of each row per assigned tile, with ``load`` dropped and ``tile``, ``is_left`` and ``is_right`` added.
    """
    grids_df = members_df.groupBy("bucket").agg(
        F.expr(f"ceil(sum(if(is_core, load, 0)) / {block_load}) AS height"),
        F.expr(f"ceil(sum(load) / {block_load}) AS width"),
        F.expr("count(*) > 1 AS has_pairs"),
    )
    grids_df = stage(grids_df.filter("has_pairs AND height > 0").drop("has_pairs"))
    return _replicate_to_tiles(members_df.drop("load").join(grids_df, "bucket"))


def assign_tiles_by_sampling(
    members_df: DataFrame, block_size: int, stage: StagingArea
) -> DataFrame:
    """Like ``assign_tiles``, for members of equal load where exact counting costs about as much as shuffling them.

    Bucket sizes are estimated from a hash-based sample, and only oversized buckets are stored. The estimate affects how
    a bucket is split, but never which pairs are compared: every member gets a tile, even in a singleton bucket.
    """
    stride = max(block_size // _SAMPLES_PER_BLOCK, 1)
    sample_df = members_df.filter(f"pmod(xxhash64('counted', member), {stride}) = 0")
    grids_df = sample_df.groupBy("bucket").agg(
        F.expr(
            f"greatest(ceil(count_if(is_core) * {stride} / {block_size}), 1) AS height"
        ),
        F.expr(f"ceil(count(*) * {stride} / {block_size}) AS width"),
    )
    large_buckets_df = stage(grids_df.filter("width > 1"))
    return _replicate_to_tiles(
        members_df.join(large_buckets_df, "bucket", "left").fillna(
            1, ["height", "width"]
        )
    )


def map_tiles(
    tiled_df: DataFrame,
    compare: Callable[[pa.RecordBatch, TileSides], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, avoiding a grouped map's per-call overhead on many tiny tiles."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield compare(batch, _iter_tile_sides(batch))

    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_partition, schema)
    )


def _replicate_to_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate each member across its column of the ``height`` x ``width`` grid, and core members across a row too."""
    column_cells = "sequence(x, x + (height - 1) * width, width)"
    row_cells = "sequence(y * width, y * width + width - 1)"
    cells = f"if(width = 1, array(0L), if(is_core, array_union({column_cells}, {row_cells}), {column_cells}))"
    return (
        members_df.selectExpr(
            "*",
            "pmod(xxhash64(member), width) AS x",
            "pmod(xxhash64(member), height) AS y",
        )
        .selectExpr("*", f"explode({cells}) AS cell")
        .selectExpr(
            "*",
            "xxhash64(bucket, cell) AS tile",
            "is_core AND cell div width = y AS is_left",
            "cell % width = x AS is_right",
        )
        .drop("height", "width", "x", "y", "cell")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, current_tile = [], None
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if tiles[-1] != current_tile and (buffered or last_tile_start):
            yield pa.concat_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
        current_tile = tiles[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def _iter_tile_sides(batch: pa.RecordBatch) -> TileSides:
    tiles = batch["tile"].to_numpy()
    bounds = np.concatenate(
        [[0], np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, [len(tiles)]]
    )
    left, right = (
        np.flatnonzero(batch[side].to_numpy(zero_copy_only=False))
        for side in ("is_left", "is_right")
    )
    left_bounds = np.searchsorted(left, bounds)
    right_bounds = np.searchsorted(right, bounds)
    tiles_with_pairs = np.flatnonzero(
        (np.diff(bounds) > 1) & (np.diff(left_bounds) > 0) & (np.diff(right_bounds) > 0)
    )
    for tile in tiles_with_pairs.tolist():
        yield left[left_bounds[tile] : left_bounds[tile + 1]], right[
            right_bounds[tile] : right_bounds[tile + 1]
        ]
