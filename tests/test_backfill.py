"""Tests for backfill step planning, landing zone reads and cancellation."""

import json
import os
import signal
import time
from threading import Event, Timer

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import at, collector, create_df, price, response, values
from timegrid.analytics.backfill import BackfillPlan
from timegrid.collectors import run_collector
from timegrid.functions.times import DAY, MINUTE, SLOT
from timegrid.schemas import COLLECTOR_STATE, INTERVAL_PAYLOADS, PRICES
from timegrid.settings import Settings
from timegrid.sources.landing import LandingFolder
from timegrid.stopping import run_cancellable

NOW, TARGET = at("2024-01-16"), at("2023-12-16")
REQUESTED_TIMES = [
    at("2024-01-14 12:00"),
    at("2024-01-02 12:00"),
    at("2023-12-16 00:05"),
]
RESPONSES = [
    response(
        payload_id,
        {"data": {"1": {"avgHighPrice": 7}}},
        mode="backfill",
        requested_ts=ts,
    )
    for payload_id, ts in enumerate(REQUESTED_TIMES)
]
EXPECTED_HISTORY = sorted((ts,) for ts in (*REQUESTED_TIMES, at("10:00")))


def make_settings(step=7 * DAY, **overrides):
    return Settings(backfill_months=1, backfill_step=step, fixed_time=NOW, **overrides)


def stored(store, spec, *columns):
    return values(store.table(spec).read(), *columns)


def read_backfill_state(store):
    state_df = (
        store.table(COLLECTOR_STATE)
        .read()
        .filter("collector_name = 'backfill_collector'")
    )
    [(status, position, metadata)] = values(
        state_df, "status", "last_processed_timestamp", "metadata"
    )
    return status, position, json.loads(metadata)["completed"]


@pytest.fixture
def documents(spark, store):
    """Seed the store with one price row and return the backfill responses as a DataFrame."""
    store.table(PRICES).append(create_df(spark, PRICES, [price("10:00")]))
    return create_df(spark, INTERVAL_PAYLOADS, RESPONSES)


@pytest.fixture
def inbox(spark, documents, tmp_path):
    """Return a landing zone containing the responses as JSON, partitioned by requested day."""
    landing = LandingFolder(spark, str(tmp_path / "inbox"))
    landing.land_by_day(documents)
    return landing


@given(
    st.integers(1, 3000),
    st.integers(0, 60),
    st.integers(5, 2000),
    st.none() | st.integers(-10, 3100),
)
def test_steps_cover_each_planned_slot_once_and_never_split_within_overlap(
    span, overlap, step, pause
):
    plan = BackfillPlan(TARGET + span * MINUTE, TARGET, overlap * MINUTE, step * MINUTE)
    steps = plan.steps(None if pause is None else TARGET + pause * MINUTE)
    earliest_minute = pause if pause is not None and pause > overlap else 1
    expected_slots = [
        TARGET + minute * MINUTE
        for minute in range(span, earliest_minute - 1, -5)
        if span > overlap
    ]
    assert [
        s.last - offset * SLOT
        for s in steps
        for offset in range((s.last - s.first) // SLOT + 1)
    ] == expected_slots
    assert all(
        s.first > TARGET + plan.overlap and s.last - s.first < plan.step
        for s in steps[:-1]
    )


def test_timestamps_are_assigned_to_their_containing_step(spark):
    plan = BackfillPlan(TARGET + 203 * MINUTE, TARGET, 40 * MINUTE, 17 * MINUTE)
    slots_df = plan.grid.times(spark, "ts")
    step_starts_df = slots_df.groupBy(plan.step_of("ts")).agg({"ts": "min"})
    assert values(step_starts_df) == [
        (step.number, step.first) for step in plan.steps()
    ]


def test_landing_zone_reads_only_requested_partitions_and_unpartitioned_files(
    spark, inbox, tmp_path
):
    inbox.land(
        INTERVAL_PAYLOADS,
        create_df(spark, INTERVAL_PAYLOADS, [{**RESPONSES[1], "payload_id": 7}]),
    )
    # Deliberately copy a response into the wrong day's partition to detect whether that partition is pruned.
    table_dir = tmp_path / "inbox" / INTERVAL_PAYLOADS.name
    [source_file] = (table_dir / "requested_day=2024-01-02").glob("*.json")
    (table_dir / "requested_day=2024-01-14" / "misfiled.json").write_text(
        source_file.read_text()
    )
    assert values(
        inbox.read_requested(at("2024-01-01"), at("2024-01-03")), "payload_id"
    ) == [(1,), (7,)]
    assert inbox.read(INTERVAL_PAYLOADS).count() == 5


def test_realtime_collector_reads_landing_zone_partitioned_by_day(spark, store, inbox):
    inbox.land_by_day(
        create_df(
            spark, INTERVAL_PAYLOADS, [response(9, {"data": {"2": {"avgLowPrice": 1}}})]
        )
    )
    run_collector("realtime", store, inbox, make_settings())
    assert stored(store, PRICES, "item_id") == [(1,), (2,)]


def test_stop_event_cancels_running_spark_job(spark):
    stop_event, start_time = Event(), time.monotonic()
    Timer(1, stop_event.set).start()
    assert (
        run_cancellable(
            spark,
            stop_event,
            spark.range(10**13).selectExpr("max(xxhash64(id))").collect,
        )
        is None
    )
    assert time.monotonic() - start_time < 30
    assert run_cancellable(spark, Event(), spark.range(3).count) == 3


def test_rejects_step_shorter_than_one_slot():
    with pytest.raises(ValueError, match="at least five minutes"):
        make_settings(MINUTE)
