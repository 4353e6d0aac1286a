"""Find groups of items whose hourly returns are correlated, directly or transitively.

Each correlation uses only the hours that both items share, so no index can prune pairs and still be exact. Items
are therefore hashed into blocks of bounded size, and each task compares two blocks using matrix products. Instead of
all correlated pairs, a task emits one edge per item, to the smallest item ID in its local connected component. The
bound on output size is therefore the same for a fully correlated market as for a weakly correlated one.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timegrid.functions.times import HOUR, step_number
from timegrid.operators.components import connected_components, spanning_forest
from timegrid.operators.keyed import salted_join
from timegrid.session import cached, register_pickle_by_value

register_pickle_by_value(__name__)

# Every series is shuffled once per block, so blocks are large: BLOCK_SIZE items, or fewer if they reach
# BLOCK_RETURNS returns (100 MB). A task compares blocks in slices to bound the size of its matrices.
BLOCK_SIZE = 8192
BLOCK_RETURNS = 8_000_000
SLICE_SIZE = 1024
# Below this fraction of the sum of squares, a one-pass variance is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-7


def compute_hourly_returns(prices: DataFrame) -> DataFrame:
    """Compute the log return of each item's mean high price between consecutive clock hours that both have a price."""
    item_window = Window.partitionBy("item_id").orderBy("hour")
    previous_price = F.when(
        F.lag("hour").over(item_window) == F.col("hour") - 1,
        F.lag("price").over(item_window),
    )
    return (
        prices.filter("avg_high_price > 0")
        .groupBy("item_id", step_number("ts", HOUR).alias("hour"))
        .agg(F.avg("avg_high_price").alias("price"))
        .select(
            "item_id", "hour", F.ln(F.col("price") / previous_price).alias("log_return")
        )
        .filter("log_return IS NOT NULL")
    )


def find_comoving_groups(
    prices: DataFrame,
    min_correlation: float = 0.7,
    min_hours: int = 48,
    block_size: int = BLOCK_SIZE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return each correlated item with its ``group_id`` (the smallest item ID in the group) and ``group_size``."""
    # The collected list is bounded: one entry per hour, regardless of the item's row count.
    series = (
        compute_hourly_returns(prices)
        .groupBy("item_id")
        .agg(
            F.expr("collect_list((hour, log_return)) AS points"),
            F.expr("min(log_return) < max(log_return) AS varies"),
        )
        .filter(F.col("varies") & (F.size("points") >= min_hours))
        .selectExpr(
            "item_id",
            "CAST(points.hour AS array<int>) AS hours",
            "points.log_return AS returns",
        )
    )
    with cached(series):
        num_items, num_returns = series.selectExpr(
            "count(*)", "nvl(sum(size(hours)), 0)"
        ).first()
        num_blocks = max(
            math.ceil(num_items / block_size), math.ceil(num_returns / BLOCK_RETURNS), 1
        )
        edges = (
            series.withColumn("block", F.pmod(F.xxhash64("item_id"), num_blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
            .selectExpr(
                "*", "least(block, other) AS low", "greatest(block, other) AS high"
            )
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile: _find_tile_links(
                    tile, min_correlation, min_hours, slice_size
                ),
                "a long, b long",
            )
        )
        members = connected_components(edges).toDF("item_id", "group_id")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return salted_join(members, sizes, ["group_id"], spread_by="item_id").select(
        "item_id", "group_id", "group_size"
    )


def _find_tile_links(
    tile: pa.Table, min_correlation: float, min_hours: int, slice_size: int
) -> pa.Table:
    """Correlate two blocks (or one with itself) and link each item to the smallest item ID in its component."""
    item_ids, block, low, high = (
        tile[name].to_numpy() for name in ("item_id", "block", "low", "high")
    )
    hours = tile["hours"].combine_chunks()
    returns = tile["returns"].combine_chunks()
    distinct_hours = np.unique(hours.flatten().to_numpy())

    def split_rows(mask: np.ndarray) -> list[np.ndarray]:
        rows = np.flatnonzero(mask)
        return [
            rows[start : start + slice_size]
            for start in range(0, len(rows), slice_size)
        ]

    def to_dense(rows: np.ndarray) -> np.ndarray:
        item_hours = hours.take(rows)
        matrix = np.full((len(rows), len(distinct_hours)), np.nan)
        row_idx = np.repeat(np.arange(len(rows)), item_hours.value_lengths())
        matrix[row_idx, np.searchsorted(distinct_hours, item_hours.flatten())] = (
            returns.take(rows).flatten()
        )
        return matrix

    left_slices = split_rows(block == low)
    right_slices = split_rows(block == high)
    nodes = roots = item_ids[:0]
    for left, right in (
        combinations_with_replacement(left_slices, 2)
        if low[0] == high[0]
        else product(left_slices, right_slices)
    ):
        left_idx, right_idx = np.nonzero(
            _correlation_matrix(to_dense(left), to_dense(right), min_hours)
            >= min_correlation
        )
        nodes, roots = spanning_forest(
            np.append(nodes, item_ids[left[left_idx]]),
            np.append(roots, item_ids[right[right_idx]]),
        )
    return pa.table({"a": nodes, "b": roots})


def _correlation_matrix(
    left: np.ndarray, right: np.ndarray, min_hours: int
) -> np.ndarray:
    """Compute the pairwise-complete Pearson correlation of every left row with every right row; NaN if undefined."""
    left_mask, right_mask = (np.isfinite(side).astype(float) for side in (left, right))
    # Subtracting the median leaves correlations unchanged and avoids precision loss when drift dominates the variance.
    x, y = (
        np.nan_to_num(side - np.nanmedian(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    overlap = left_mask @ right_mask.T
    overlap[overlap < min_hours] = np.nan
    sum_x, sum_y = x @ right_mask.T, left_mask @ y.T
    sum_sq_x = x**2 @ right_mask.T
    sum_sq_y = left_mask @ (y**2).T
    sq_dev_x = sum_sq_x - sum_x**2 / overlap
    sq_dev_y = sum_sq_y - sum_y**2 / overlap
    with np.errstate(invalid="ignore", divide="ignore"):
        correlations = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(
            sq_dev_x * sq_dev_y
        )

    unstable_pairs = np.argwhere(
        (sq_dev_x < _CANCELLATION_TOLERANCE * sum_sq_x)
        | (sq_dev_y < _CANCELLATION_TOLERANCE * sum_sq_y)
    )
    for start in range(0, len(unstable_pairs), SLICE_SIZE):
        rows, columns = unstable_pairs[start : start + SLICE_SIZE].T
        correlations[rows, columns] = _rowwise_correlations(left[rows], right[columns])
    return correlations


def _rowwise_correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Correlate each left row with the corresponding right row, centring both on their shared hours only."""
    stacked = np.where(np.isfinite(left + right), np.stack([left, right]), np.nan)
    # Subtract one of the series' own values first, so a constant series becomes exactly 0.
    stacked -= np.nanmax(stacked, axis=2, keepdims=True)
    x, y = np.nan_to_num(stacked - np.nanmean(stacked, axis=2, keepdims=True))
    with np.errstate(invalid="ignore", divide="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))
