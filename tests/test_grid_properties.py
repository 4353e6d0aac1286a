"""Compare grid reports with brute-force results on grids with unusual starts, steps and lengths."""

import random

import pytest

from tests.builders import at, create_df, price, values
from timegrid.analytics import gap_coverage, gaps, health, series
from timegrid.functions.times import EPOCH, HOUR, MINUTE, SECOND, SLOT, MICROSECOND
from timegrid.operators.grid import Grid
from timegrid.schemas import DATA_GAPS, PRICES

GRIDS = [
    pytest.param(
        Grid(at("00:00:07"), at("23:00"), 7 * MINUTE), id="odd start and step"
    ),
    pytest.param(
        Grid(EPOCH - 62 * HOUR, EPOCH + 61 * HOUR, HOUR), id="across the epoch"
    ),
    pytest.param(Grid(at("10:00"), at("10:00")), id="one slot"),
]


def grid_times(grid):
    return [grid.start + slot * grid.step for slot in range(grid.size)]


def generate_sparse_prices(grid, seed=0):
    """Generate price rows of varying density per item, with on-grid, off-grid and out-of-range timestamps."""
    rng = random.Random(seed)
    timestamps = [grid.start + slot * grid.step for slot in range(-3, grid.size + 3)]
    densities = [1, 0.97, 0.5, 0.02]
    keys = {
        (ts, item_id)
        for item_id, density in enumerate(densities)
        for ts in timestamps
        if rng.random() < density
    }
    keys |= {
        (
            rng.choice(timestamps) + rng.choice([MICROSECOND, -MICROSECOND, SECOND]),
            rng.randrange(6),
        )
        for _ in range(40)
    }
    return [
        price(
            ts,
            item_id,
            rng.choice([None, 0, 5, 9]),
            inserted_at=ts + rng.choice([-6, 0, 4, 70]) * MINUTE,
        )
        for ts, item_id in sorted(keys)
    ]


@pytest.mark.parametrize("grid", GRIDS)
def test_gaps_are_maximal_ranges_of_missing_slots(spark, grid):
    rows = generate_sparse_prices(grid)
    item_ids = {row["item_id"] for row in rows if grid.start <= row["ts"] <= grid.end}
    missing = {(item_id, ts) for item_id in item_ids for ts in grid_times(grid)}
    missing -= {(row["item_id"], row["ts"]) for row in rows}

    prices_df = create_df(spark, PRICES, rows)
    assert values(
        gaps.find_item_missing_slots(prices_df, grid), "item_id", "gap_start"
    ) == sorted(missing)
    ranges = values(gaps.find_item_gaps(prices_df, grid))
    covered = [
        (item_id, start + slot * grid.step)
        for item_id, start, _, length in ranges
        for slot in range(length)
    ]
    assert covered == sorted(missing)
    assert not any((item_id, end) in missing for item_id, _, end, _ in ranges)


@pytest.mark.parametrize("grid", GRIDS)
def test_fill_forward_uses_last_non_null_price(spark, grid):
    rows, expected = generate_sparse_prices(grid), []
    for item_id in range(6):
        for ts in grid_times(grid):
            as_of_rows = [
                row for row in rows if row["item_id"] == item_id and row["ts"] <= ts
            ]
            known_prices = [
                None,
                *(
                    row["avg_high_price"]
                    for row in as_of_rows
                    if row["avg_high_price"] is not None
                ),
            ]
            if as_of_rows:
                expected.append(
                    (item_id, ts, known_prices[-1], as_of_rows[-1]["ts"] == ts)
                )
    filled_df = series.fill_forward(create_df(spark, PRICES, rows), grid)
    assert values(filled_df, "item_id", "slot_ts", "high_price", "observed") == expected


@pytest.mark.parametrize("grid", GRIDS)
def test_replayed_health_checks_count_rows_as_of_check_time(spark, grid):
    rows, expected = generate_sparse_prices(grid), []
    for check_time in grid_times(grid):
        visible_timestamps = [
            row["ts"] for row in rows if row["inserted_at"] <= check_time
        ]
        counts = (
            sum(ts > check_time - lookback for ts in visible_timestamps)
            for lookback in (SLOT, HOUR)
        )
        expected.append((check_time, max(visible_timestamps, default=None), *counts))
    checks_df = health.replay_health_checks(create_df(spark, PRICES, rows), grid)
    assert (
        values(
            checks_df,
            "check_time",
            "latest_timestamp",
            "records_last_5min",
            "records_last_hour",
        )
        == expected
    )


def test_rows_in_overlapping_gaps_match_brute_force_range_join(spark):
    grid = Grid(EPOCH - 12 * HOUR, EPOCH + 12 * HOUR)
    rng = random.Random(1)
    rows = generate_sparse_prices(grid)
    timestamps = grid_times(grid)
    gap_rows = [
        {
            "item_id": rng.choice([None, 0, 1, 1, 2]),
            "gap_start": start,
            "gap_end": start + length * MINUTE,
        }
        for start in (
            rng.choice(timestamps) + rng.choice([0, 0, 1]) * MICROSECOND
            for _ in range(25)
        )
        for length in rng.sample([-5, 0, 5, 11, 30, 400], 2)
    ]
    expected = {
        (row["ts"], row["item_id"])
        for row in rows
        for gap in gap_rows
        if row["ts"] in timestamps and gap["item_id"] in (None, row["item_id"])
        if gap["gap_start"] <= row["ts"] < gap["gap_end"]
    }
    prices_df = create_df(spark, PRICES, rows)
    gaps_df = create_df(spark, DATA_GAPS, gap_rows)
    assert (
        set(
            values(
                gap_coverage.filter_rows_in_gaps(
                    prices_df, gaps_df, grid.start, grid.end
                ),
                "ts",
                "item_id",
            )
        )
        == expected
    )


def test_recent_missing_slots_start_on_hour_boundary(spark):
    actual = values(
        gaps.find_recent_missing_slots(create_df(spark, PRICES, []), at("10:17")),
        "missing_timestamp",
    )
    assert (actual[0], actual[-1], len(actual)) == ((at("09:00"),), (at("10:15"),), 16)
