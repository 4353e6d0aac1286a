"""Tests for late-arriving backfill responses and requests pending retry."""

from dataclasses import replace

import pytest

from tests.builders import write_table_file, at, create_df, price, response, values
from timegrid.cli import main
from timegrid.collectors import run_collector
from timegrid.functions.times import MINUTE, SLOT
from timegrid.operators.grid import Grid
from timegrid.routines import maintain_store
from timegrid.schemas import (
    BACKFILL_RECEIPTS,
    COLLECTION_ERRORS,
    COLLECTOR_STATE,
    INTERVAL_PAYLOADS,
    PRICES,
    WRITE_METRICS,
)
from timegrid.settings import Settings
from timegrid.sources.landing import LandingFolder
from timegrid.sources.tables import DataFolder
from timegrid.streaming import catch_up
from timegrid.streaming.runner import await_all

SETTINGS = Settings(
    backfill_months=1, backfill_catch_up=True, fixed_time=at("2024-01-16")
)
TARGET = at("2023-12-16")
OLD = at("2023-12-20 12:00")
RECENT = at("2024-01-14 12:00")
STORED = at("10:00")


def answer(payload_id, requested_ts, high=7, **overrides):
    body = {"data": {"1": {"avgHighPrice": high}}}
    return response(
        payload_id, body, mode="backfill", requested_ts=requested_ts, **overrides
    )


def read_catch_up_metrics(store):
    metrics_df = (
        store.table(WRITE_METRICS).read().filter(f"operation = '{catch_up.OPERATION}'")
    )
    return values(
        metrics_df,
        "responses",
        "unusable_responses",
        "records_inserted",
        "records_updated",
        "records_skipped",
    )


@pytest.fixture
def inbox(spark, store, tmp_path):
    """Seed the store with one price row and return an empty input folder."""
    store.table(PRICES).append(create_df(spark, PRICES, [price(STORED)]))
    return DataFolder(spark, str(tmp_path))


def land_and_collect(store, inbox, *responses, settings=SETTINGS):
    write_table_file(inbox.root, INTERVAL_PAYLOADS, responses)
    run_collector("backfill", store, inbox, settings)
    return values(store.table(PRICES).read(), "ts", "avg_high_price")


def test_earlier_fetch_takes_precedence_at_resume_position(store, inbox):
    land_and_collect(store, inbox, answer(1, OLD))
    assert land_and_collect(
        store, inbox, answer(2, OLD, high=5, fetched_at="10:00")
    ) == [(OLD, 5), (STORED, 100)]


def test_catch_up_defers_unprocessed_slots_to_next_run(store, inbox):
    paused_settings = replace(SETTINGS, backfill_pause_at=at("2024-01-01"))
    land_and_collect(store, inbox, settings=paused_settings)
    assert catch_up.get_processed_grids(store) == [Grid(at("2024-01-01"), STORED)]

    unplanned = [
        answer(3, STORED + SLOT),
        answer(4, RECENT + MINUTE),
        answer(5, None),
        answer(6, TARGET),
    ]
    write_table_file(
        inbox.root, INTERVAL_PAYLOADS, [answer(1, RECENT), answer(2, OLD), *unplanned]
    )
    await_all(catch_up.start_catch_up(store, inbox.stream(INTERVAL_PAYLOADS), SETTINGS))
    assert values(store.table(PRICES).read(), "ts") == [(RECENT,), (STORED,)]

    assert land_and_collect(store, inbox) == [(OLD, 7), (RECENT, 7), (STORED, 100)]
    assert catch_up.get_processed_grids(store) == [Grid(TARGET + SLOT, STORED)]


def test_late_response_does_not_recreate_expired_partition(store, inbox):
    land_and_collect(store, inbox, answer(1, OLD), answer(2, RECENT))
    later_settings = replace(SETTINGS, fixed_time=at("2024-02-01"))
    maintain_store(store, later_settings, retention_months=1)
    assert land_and_collect(store, inbox, answer(3, OLD), settings=later_settings) == [
        (RECENT, 7),
        (STORED, 100),
    ]
    assert values(store.table(BACKFILL_RECEIPTS).read(), "payload_id") == [(2,)]


def test_catch_up_loads_nothing_when_history_is_empty(spark, store, tmp_path):
    assert (
        land_and_collect(store, DataFolder(spark, str(tmp_path)), answer(1, RECENT))
        == []
    )


def test_cli_lists_failed_request_and_loads_its_retry(spark, store, inbox, capsys):
    landing = LandingFolder(spark, f"{inbox.root}/landing")
    time_args = ["--months", "1", "--now", SETTINGS.now().isoformat()]

    def collect_and_list_retries(*responses):
        landing.land_by_day(create_df(spark, INTERVAL_PAYLOADS, responses))
        main(
            ["collect", store.root, landing.root, "backfill", "--catch-up", *time_args]
        )
        main(["retries", store.root, *time_args])
        return capsys.readouterr().out

    assert "rate_limited" in collect_and_list_retries(
        answer(1, OLD), answer(2, RECENT, http_status=429)
    )
    assert "rate_limited" not in collect_and_list_retries(answer(3, RECENT))
    assert values(store.table(PRICES).read(), "ts") == [(OLD,), (RECENT,), (STORED,)]
