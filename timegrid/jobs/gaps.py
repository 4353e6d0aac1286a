"""Maintain the gaps table: register gaps found in the price history and backfill open gaps from the feed."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.analytics.gap_coverage import filter_rows_in_gaps, with_missing_counts
from timegrid.analytics.gaps import find_unregistered_gaps
from timegrid.functions.times import to_timestamp_column
from timegrid.jobs.history import (
    WRITE_ORDER,
    insert_earliest_records,
    convert_feed_to_history_rows,
    get_time_range,
)
from timegrid.jobs.metrics import WriteMetricsRecorder, ResponseCounts
from timegrid.operators.grid import Grid
from timegrid.operators.keyed import first_per_key, with_serial_number
from timegrid.schemas import DATA_GAPS, PRICES
from timegrid.session import checkpointed, run_concurrently
from timegrid.store import UNDATED, Footprint, Store, Table

GAP_DETECTOR_NAME = "gap_detection"
GAP_FILLER_NAME = "gap_refill"

# New gap ids are allocated from one block of 2**48 ids. With 65,536 blocks, collecting each block's max id is cheap.
_ID_BLOCK_BITS = 48


def register_gaps(
    store: Store, prices_df: DataFrame, grid: Grid, now: datetime
) -> DataFrame:
    """Insert per-item gaps that are not yet in the gaps table with status open, and return the inserted rows."""

    def build_new_gaps(registered_df: DataFrame) -> DataFrame:
        gaps_df = with_serial_number(
            find_unregistered_gaps(prices_df, registered_df, grid),
            ["item_id", "gap_start"],
            "number",
        )
        return gaps_df.withColumns(
            {
                "gap_id": F.col("number") + _find_free_id_block(registered_df),
                "gap_end": F.expr(
                    "if(gap_end > gap_start, gap_end, raise_error('A gap must end after it starts.'))"
                ),
                "detected_at": to_timestamp_column(now),
                "detected_by": F.lit(GAP_DETECTOR_NAME),
                "status": F.lit("open"),
                "fill_attempts": F.lit(0),
            }
        )

    gaps_table = store.table(DATA_GAPS)
    return gaps_table.read_parts(gaps_table.extend(build_new_gaps))


def refill_gaps(store: Store, feed_df: DataFrame, now: datetime) -> DataFrame:
    """Backfill the history with feed records that fall within open gaps, and mark each gap filled or unfillable.

    Records one metrics row for the write, counting duplicate keys once.

    Returns:
        The previously open gaps after the update, with their ``expected_intervals``, ``missing_before`` and
        ``missing_after``.
    """
    history_table = store.table(PRICES)
    gaps_table = store.table(DATA_GAPS)
    open_gaps_df = gaps_table.read().filter("status IN ('open', 'in_progress')")
    start, end = (
        bound or now
        for bound in get_time_range(
            open_gaps_df.selectExpr("explode(array(gap_start, gap_end)) AS ts")
        )
    )
    incoming_df = Footprint.between(start, end).cut(
        convert_feed_to_history_rows(feed_df)
    )
    is_filled = F.expr("missing_after = 0")
    updated_gaps_df = with_missing_counts(
        open_gaps_df, history_table.read_range(start, end), incoming_df
    ).withColumns(
        {
            "status": F.when(is_filled, "filled").otherwise("unfillable"),
            "filled_at": F.when(is_filled, to_timestamp_column(now)),
            "filled_by": F.when(is_filled, GAP_FILLER_NAME),
            "fill_attempts": F.expr("coalesce(fill_attempts, 0) + 1"),
        }
    )

    def insert_backfill_records() -> None:
        meter = WriteMetricsRecorder(GAP_FILLER_NAME, GAP_FILLER_NAME)
        footprint = Footprint.of(incoming_df)
        if footprint.spans:
            # Deduplicating limits skew: even an item delivered in every batch has at most 64 rows per join key.
            earliest_df = first_per_key(incoming_df, PRICES.key, WRITE_ORDER)
            backfill_df = filter_rows_in_gaps(
                earliest_df, open_gaps_df, *footprint.extent
            )
            meter.timed(
                lambda: insert_earliest_records(
                    history_table, backfill_df, footprint, meter=meter
                )
            )
            meter.record(store, ResponseCounts(), meter.counts(), now)

    # Write the gaps table last so that no gap is marked filled before its rows are stored.
    updated_gaps_df, _ = run_concurrently(
        store.spark, partial(checkpointed, updated_gaps_df), insert_backfill_records
    )
    gaps_table.upsert(updated_gaps_df, _get_gap_partitions(gaps_table, updated_gaps_df))
    return updated_gaps_df


def mark_filled(
    store: Store, gap_ids: Collection[int], filled_by: str, now: datetime
) -> None:
    """Mark manually resolved gaps as filled."""
    filled_values = {
        "status": F.lit("filled"),
        "filled_at": to_timestamp_column(now),
        "filled_by": F.lit(filled_by),
    }
    is_target = F.col("gap_id").isin(*gap_ids)
    updates = {
        name: F.when(is_target, value).otherwise(F.col(name))
        for name, value in filled_values.items()
    }
    gaps_table = store.table(DATA_GAPS)
    gaps_table.rewrite(
        lambda gaps_df: gaps_df.withColumns(updates),
        _get_gap_partitions(gaps_table, gaps_table.read().filter(is_target)),
    )


def _get_gap_partitions(gaps_table: Table, gaps_df: DataFrame) -> set[str]:
    """Return the gaps' start days plus the undated partition, which holds all rows of a table written unpartitioned."""
    return {UNDATED, *gaps_table.days_of(gaps_df)}


def _find_free_id_block(registered_df: DataFrame) -> int:
    """Return the start of a large range of unused ids, normally the maximum id plus one."""
    max_id_by_block = dict(
        registered_df.groupBy(F.shiftright("gap_id", _ID_BLOCK_BITS))
        .max("gap_id")
        .collect()
    )
    for block in range(2 ** (63 - _ID_BLOCK_BITS)):
        block_start = block << _ID_BLOCK_BITS
        max_used_id = max_id_by_block.get(block, block_start)
        if max_used_id - block_start < 2 ** (_ID_BLOCK_BITS - 1):
            return max_used_id + 1
    raise OverflowError("The gap register has no free stretch of ids.")
