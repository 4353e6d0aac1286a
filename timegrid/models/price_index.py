"""An hourly market-wide price index that controls for which items traded in each hour.

The model is the time-product dummy regression: log price = item effect + hour effect. Each item's effect is its mean
log price minus the mean effect of its hours, so Spark eliminates the item effects per item. This leaves a linear
system with one unknown per hour, whose size depends only on the time range: about 90 MB for six months.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.functions.times import HOUR, step_number, step_start
from timegrid.session import cached, register_pickle_by_value

register_pickle_by_value(__name__)

# The system matrix is aggregated in square tiles with this many hours per side.
TILE_HOURS = 512
TOLERANCE = 1e-13

# Linear operator on per-hour values: averages them over each item's hours, then sums the means over each hour's items.
AveragingOperator = Callable[[np.ndarray], np.ndarray]


def price_index(prices: DataFrame, tile_hours: int = TILE_HOURS) -> DataFrame:
    """Compute the index and item count for each hour connected by shared items to the first hour (base 100)."""
    # The collected list is bounded: one entry per hour, regardless of the item's row count.
    histories = (
        prices.filter("avg_high_price > 0")
        .groupBy("item_id", step_number("ts", HOUR).alias("hour"))
        .agg(F.expr("ln(avg(avg_high_price)) AS log_price"))
        .groupBy("item_id")
        .agg(
            F.expr("collect_list((hour, log_price)) AS observations"),
            F.expr("avg(log_price) AS item_mean"),
        )
    )
    with cached(histories):
        hourly_stats = (
            histories.selectExpr("item_mean", "inline(observations)")
            .groupBy("hour")
            .agg(
                F.count("*").alias("items"),
                F.expr("sum(log_price - item_mean) AS deviation"),
            )
            .toArrow()
            .sort_by("hour")
        )
        hours, item_counts, deviations = (
            column.to_numpy() for column in hourly_stats.columns
        )
        operator = _build_averaging_operator(
            histories.selectExpr("observations.hour AS hours"), hours, tile_hours
        )
        reachable = _reachable_from_first_hour(operator, len(hours))
        effects = _solve_conjugate_gradient(
            operator,
            item_counts,
            deviations,
            free=reachable & (np.arange(len(hours)) > 0),
        )

    index = pa.table(
        {"hour": hours, "items": item_counts, "price_index": 100 * np.exp(effects)}
    ).filter(reachable)
    return prices.sparkSession.createDataFrame(index).withColumn(
        "hour", step_start("hour", HOUR)
    )


def _build_averaging_operator(
    item_hours: DataFrame, hours: np.ndarray, tile_hours: int
) -> AveragingOperator:
    """Aggregate the symmetric hour-by-hour matrix in one pass. A task holds one tile at a time for any time range."""
    blocks = [
        slice(start, start + tile_hours) for start in range(0, len(hours), tile_hours)
    ]

    def compute_partial_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["hours"].value_lengths().to_numpy()
            item_idx = np.repeat(np.arange(len(batch)), lengths)
            block_idx, offsets = np.divmod(
                np.searchsorted(hours, batch["hours"].flatten().to_numpy()), tile_hours
            )
            for row, column in combinations_with_replacement(np.unique(block_idx), 2):
                left, right = (
                    np.zeros((len(batch), len(hours[blocks[block]])))
                    for block in (row, column)
                )
                left[item_idx[block_idx == row], offsets[block_idx == row]] = 1
                right[item_idx[block_idx == column], offsets[block_idx == column]] = 1
                yield _serialize_tile(row, column, (left / lengths[:, None]).T @ right)

    def sum_tiles(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(cells.as_buffer())
            for batch in batches
            for cells in batch["cells"]
        )
        yield _serialize_tile(key[0].as_py(), key[1].as_py(), total)

    schema = "row bigint, column bigint, cells binary"
    summed = (
        item_hours.mapInArrow(compute_partial_tiles, schema)
        .groupBy("row", "column")
        .applyInArrow(sum_tiles, schema)
    )
    tiles = [
        (blocks[row], blocks[column], np.frombuffer(cells))
        for row, column, cells in summed.collect()
    ]

    def matvec(values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(hours))
        for rows, columns, cells in tiles:
            tile = cells.reshape(len(total[rows]), -1)
            total[rows] += tile @ values[columns]
            if rows != columns:
                total[columns] += values[rows] @ tile
        return total

    return matvec


def _serialize_tile(row: int, column: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"row": [row], "column": [column], "cells": [cells.tobytes()]}
    )


def _reachable_from_first_hour(
    operator: AveragingOperator, num_hours: int
) -> np.ndarray:
    """Return a mask of the hours reachable from the first hour through shared items."""
    reachable = np.arange(num_hours) == 0
    while not reachable.all():
        next_reachable = operator(reachable.astype(float)) > 0
        if (next_reachable == reachable).all():
            break
        reachable = next_reachable
    return reachable


def _solve_conjugate_gradient(
    operator: AveragingOperator,
    item_counts: np.ndarray,
    deviations: np.ndarray,
    free: np.ndarray,
) -> np.ndarray:
    """Solve ``item_counts * effects - operator(effects) = deviations`` for ``free`` hours by conjugate gradients."""
    effects = np.zeros(len(item_counts))
    residual = deviations * free
    direction = residual / item_counts
    error = initial_error = residual @ direction
    for _ in range(10 * len(item_counts) + 1):
        if error <= initial_error * TOLERANCE**2:
            return effects
        matrix_product = (item_counts * direction - operator(direction)) * free
        step_size = error / (direction @ matrix_product)
        effects += step_size * direction
        residual -= step_size * matrix_product
        previous_error = error
        error = residual @ (residual / item_counts)
        direction = residual / item_counts + error / previous_error * direction
    raise ArithmeticError("The hour effects did not converge.")
