"""Streaming results match batch results regardless of input order, micro-batch boundaries and failures."""

import itertools
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    write_table_file,
    at,
    collector,
    collector_event,
    create_df,
    record,
    response,
    values,
)
from tests.comparison import assert_same_rows, run_sql
from tests.odd_market import EdgeCaseMarket
from timegrid.functions.times import DAY, HOUR, SECOND, SLOT
from timegrid.jobs import backup
from timegrid.plans import collection_sql, documents_sql, streams_sql
from timegrid.plans.collection import concurrent_collectors
from timegrid.plans.defaults import AS_OF, build_reporting_grid, create_working_store
from timegrid.routines import maintain_store
from timegrid.schemas import (
    CATALOG_PAYLOADS,
    CATALOG_VERSIONS,
    COLLECTION_ERRORS,
    COLLECTOR_EVENTS,
    COLLECTOR_STATE,
    INTERVAL_COUNTS,
    INTERVAL_PAYLOADS,
    ITEM_CATALOG,
    LATEST_PAYLOADS,
    LATEST_PRICES,
    PRICE_FEED,
    PRICES,
)
from timegrid.settings import Settings
from timegrid.sources.tables import DataFolder
from timegrid.store import Store
from timegrid.streaming import deliveries, errors, feed, live, runner, windows
from timegrid.streaming.runner import await_all

SETTINGS = Settings(fixed_time=AS_OF)


@pytest.fixture
def crash_in_second_batch(monkeypatch):
    """Fail one stream once, after it writes its second batch but before the commit, to force a replay."""
    attempt_counter = itertools.count()

    def start_stream(store, name, df, process_batch, *args):
        def process_and_crash(batch_df, batch):
            process_batch(batch_df, batch)
            if batch.number == 1 and next(attempt_counter) == 0:
                raise RuntimeError("made-up crash")

        return runner.start_stream(store, name, df, process_and_crash, *args)

    for module in (errors, feed, live, windows):
        monkeypatch.setattr(module, "start_stream", start_stream)


@pytest.fixture
def rough_delivery(spark, tmp_path, crash_in_second_batch):
    """Stream shuffled tables in three batches, crashing in the second, and return the store and data directory."""

    def run_streams(streamed_specs, initial_specs, start_queries):
        market = EdgeCaseMarket(seed=4)
        data = DataFolder(spark, market.write(tmp_path, without=streamed_specs))
        root = create_working_store(spark, data.root, *initial_specs).root
        for batch_index in range(3):
            for spec in streamed_specs:
                write_table_file(
                    tmp_path, spec, market.tables[spec.name][batch_index::3]
                )
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    await_all(*start_queries(Store(spark, root), data))
            else:
                await_all(*start_queries(Store(spark, root), data))
        return Store(spark, root), data.root

    return run_streams


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert_same_rows(df.select(expected.column_names).toArrow(), expected)


def test_price_ingest(rough_delivery):
    store, data_dir = rough_delivery(
        [INTERVAL_PAYLOADS],
        [PRICES],
        lambda store, data: [
            live.start_price_ingest(store, data.stream(INTERVAL_PAYLOADS), SETTINGS)
        ],
    )
    assert_matches_sql(
        store.table(PRICES).read(), data_dir, collection_sql.LIVE_PRICE_INGEST
    )
    invalid_responses_sql = f"""WITH {documents_sql.INTERVAL_PARSING}
        SELECT collector_name, fetched_at AS error_timestamp FROM interval_documents
        WHERE mode = 'live'
          AND (http_status = 200 AND is_well_formed AND form NOT IN ('naive', 'invalid')) IS NOT TRUE"""
    assert_matches_sql(
        store.table(COLLECTION_ERRORS).read(), data_dir, invalid_responses_sql
    )


def test_snapshot_refresh(rough_delivery):
    def start_queries(store, data):
        intervals_df = data.stream(INTERVAL_PAYLOADS)
        latest_df = data.stream(LATEST_PAYLOADS)
        return [live.start_snapshot_refresh(store, intervals_df, latest_df, SETTINGS)]

    store, data_dir = rough_delivery(
        [INTERVAL_PAYLOADS, LATEST_PAYLOADS],
        [ITEM_CATALOG, LATEST_PRICES],
        start_queries,
    )
    assert_matches_sql(
        store.table(LATEST_PRICES).read(),
        data_dir,
        collection_sql.LIVE_SNAPSHOT_REFRESH,
    )


def test_error_ingest(rough_delivery):
    store, data_dir = rough_delivery(
        [COLLECTION_ERRORS],
        [],
        lambda store, data: errors.start_error_ingest(
            store, data.stream(COLLECTION_ERRORS)
        ),
    )
    assert_matches_sql(
        store.table(errors.HOURLY_ERROR_COUNTS).read(),
        data_dir,
        streams_sql.STREAM_ERROR_INTAKE,
    )
    assert_matches_sql(
        store.table(COLLECTION_ERRORS).read(),
        data_dir,
        "SELECT error_id FROM collection_errors",
    )


def test_error_counts_are_stateless_and_migrate_unpartitioned_table(
    spark, store, tmp_path
):
    spec = errors.HOURLY_ERROR_COUNTS
    data = DataFolder(spark, str(tmp_path))
    table = store.table(spec)
    error_ids = itertools.count()

    def ingest_and_get_written_days(*timestamps):
        parts_before = set(table.version().parts)
        write_table_file(
            tmp_path,
            COLLECTION_ERRORS,
            [{"error_id": next(error_ids), "error_timestamp": ts} for ts in timestamps],
        )
        queries = errors.start_error_ingest(store, data.stream(COLLECTION_ERRORS))
        await_all(*queries)
        assert all(query.lastProgress["stateOperators"] == [] for query in queries)
        return {part.day for part in set(table.version().parts) - parts_before}

    existing_counts = [
        {"error_category": "UNKNOWN", "error_hour": at(hour), "error_count": 1}
        for hour in ("2024-01-01", "10")
    ]
    Store(spark, store.root).table(replace(spec, split_by=None, provenance={})).append(
        create_df(spark, spec, existing_counts)
    )
    assert ingest_and_get_written_days(at("10:30"), None) == {
        "2024-01-01",
        "2024-01-15",
    }
    assert ingest_and_get_written_days(at("10:20")) == {"2024-01-15"}
    actual = values(table.read(), "error_hour", "error_count", "last_occurrence")
    assert actual == [(at("2024-01-01"), 1, None), (at("10:00"), 2, at("10:30"))]


@pytest.mark.usefixtures("many_partitions")
def test_error_state(rough_delivery):
    store, data_dir = rough_delivery(
        [COLLECTOR_EVENTS],
        [COLLECTOR_STATE],
        lambda store, data: [
            errors.start_error_state(store, data.stream(COLLECTOR_EVENTS))
        ],
    )
    assert_matches_sql(
        store.table(COLLECTOR_STATE).read(),
        data_dir,
        streams_sql.STREAM_COLLECTOR_ERROR_STATE,
    )


def test_interval_counts(rough_delivery):
    store, data_dir = rough_delivery(
        [PRICE_FEED],
        [],
        lambda store, data: [
            deliveries.start_interval_counts(store, data.stream(PRICE_FEED))
        ],
    )
    for window_size, sql in (
        (SLOT, streams_sql.EXACT_INTERVAL_COUNTS),
        (DAY, streams_sql.EXACT_DAILY_DELIVERIES),
    ):
        actual = (
            deliveries.get_delivery_counts(store, window_size)
            .toArrow()
            .sort_by("window_start")
        )
        expected = run_sql(data_dir, sql).sort_by("window_start")
        assert_same_rows(
            actual.drop_columns("unique_items"), expected.drop_columns("unique_items")
        )
        np.testing.assert_allclose(
            actual["unique_items"], expected["unique_items"], rtol=0.05
        )


def test_interval_counts_are_stateless_and_rewrite_only_affected_partitions(
    spark, store, tmp_path
):
    table = store.table(INTERVAL_COUNTS)

    def ingest_and_get_rewritten_days(*records):
        parts_before = set(table.version().parts)
        write_table_file(tmp_path, PRICE_FEED, records)
        query = deliveries.start_interval_counts(
            store, DataFolder(spark, str(tmp_path)).stream(PRICE_FEED)
        )
        await_all(query)
        assert query.lastProgress["stateOperators"] == [] and query.lastProgress[
            "numInputRows"
        ] == len(records)
        return {part.day for part in parts_before ^ set(table.version().parts)}

    ingest_and_get_rewritten_days(
        record(1, "2024-01-01", received_at="2024-01-01 00:20"), record(2, "11:55")
    )
    assert ingest_and_get_rewritten_days(
        record(3, "11:56"), record(4, "11:57", item_id=2)
    ) == {"2024-01-15"}
    assert ingest_and_get_rewritten_days(record(5, "2024-01-01", item_id=3)) == {
        "2024-01-01"
    }
    assert values(deliveries.get_delivery_counts(store)) == [
        (at("2024-01-01"), 1, 1, 1),
        (at("11:55"), 3, 0, 2),
    ]
    assert values(deliveries.get_delivery_counts(store, HOUR, since=at("11:59"))) == [
        (at("11:00"), 3, 0, 2)
    ]
    maintain_store(store, Settings(fixed_time=at("2024-02-10")), retention_months=1)
    assert values(deliveries.get_delivery_counts(store)) == [(at("11:55"), 3, 0, 2)]


def test_feed_replay_after_restore_does_not_double_count(spark, store, tmp_path):
    old_record = record(1, "11:45")
    recent_record = record(2, "11:55")
    restored_store = Store(spark, str(tmp_path / "restored"))
    backup_folder = DataFolder(spark, str(tmp_path / "backup"))

    def run_interval_counts(target_store, feed_dir, records):
        write_table_file(feed_dir, PRICE_FEED, records)
        await_all(
            deliveries.start_interval_counts(
                target_store, DataFolder(spark, str(feed_dir)).stream(PRICE_FEED)
            )
        )

    run_interval_counts(store, tmp_path / "feed", [old_record, recent_record])
    backup.back_up(store, backup_folder, [INTERVAL_COUNTS])
    backup.restore(restored_store, backup_folder, [INTERVAL_COUNTS])
    run_interval_counts(
        restored_store, tmp_path / "purged_feed", [recent_record, record(3, "11:56")]
    )
    assert values(deliveries.get_delivery_counts(restored_store)) == [
        (at("11:45"), 1, 0, 1),
        (at("11:55"), 2, 0, 1),
    ]


def test_skipped_intervals(rough_delivery):
    def start_queries(store, data):
        return [
            feed.start_skipped_intervals(
                store, data.stream(PRICE_FEED), build_reporting_grid(AS_OF)
            )
        ]

    store, data_dir = rough_delivery([PRICE_FEED], [], start_queries)
    assert_matches_sql(
        store.table(feed.SKIPPED_INTERVALS).read(),
        data_dir,
        streams_sql.STREAM_SKIPPED_INTERVALS,
    )


def test_hourly_trend(rough_delivery):
    store, data_dir = rough_delivery(
        [PRICE_FEED],
        [],
        lambda store, data: [feed.start_hourly_trend(store, data.stream(PRICE_FEED))],
    )
    assert_matches_sql(
        store.table(feed.HOURLY_TREND).read(), data_dir, streams_sql.STREAM_HOURLY_TREND
    )


def test_item_inactivity_alerts(rough_delivery):
    store, data_dir = rough_delivery(
        [PRICE_FEED],
        [],
        lambda store, data: [
            feed.start_item_inactivity_tracking(store, data.stream(PRICE_FEED))
        ],
    )
    assert_matches_sql(
        feed.get_inactivity_alerts(store, AS_OF),
        data_dir,
        streams_sql.STREAM_ITEM_SILENCES,
    )


@pytest.mark.parametrize("is_odd", [False, True])
def test_concurrent_live_ingest_and_backfill_write_each_key_exactly_once(
    spark, sample_dir, tmp_path, is_odd
):
    data_dir = EdgeCaseMarket(seed=2).write(tmp_path) if is_odd else sample_dir
    expected_keys_sql = f"""SELECT ts, item_id FROM ({collection_sql.LIVE_PRICE_INGEST})
               UNION SELECT ts, item_id FROM ({collection_sql.HISTORICAL_BACKFILL})"""
    assert_matches_sql(
        concurrent_collectors(spark, data_dir), data_dir, expected_keys_sql
    )


def test_late_record_retracts_alert_and_on_time_record_does_not_rewrite_earlier_partitions(
    spark, store, tmp_path
):
    def run_batch(*timestamps, now="12:30"):
        write_table_file(tmp_path, PRICE_FEED, [record(0, ts) for ts in timestamps])
        await_all(
            feed.start_item_inactivity_tracking(
                store, DataFolder(spark, str(tmp_path)).stream(PRICE_FEED)
            )
        )
        return values(
            feed.get_inactivity_alerts(store, at(now)), "last_seen", "resumed_at"
        )

    assert run_batch("07:00", "10:00", "12:00") == [
        (at("07:00"), at("10:00")),
        (at("10:00"), at("12:00")),
    ]
    assert run_batch("11:00") == [(at("07:00"), at("10:00"))]
    parts_before = (
        store.table(feed.ACTIVITY_SESSIONS).version().parts_of(["2024-01-15"])
    )
    alerts = run_batch("2024-01-17", now="2024-01-17 00:30")
    assert alerts == [(at("07:00"), at("10:00")), (at("12:00"), at("2024-01-17"))]
    assert (
        store.table(feed.ACTIVITY_SESSIONS).version().parts_of(["2024-01-15"])
        == parts_before
    )


def test_late_success_event_clears_error_status(spark, store, tmp_path):
    def run_batch(events):
        write_table_file(tmp_path, COLLECTOR_EVENTS, events)
        await_all(
            errors.start_error_state(
                store, DataFolder(spark, str(tmp_path)).stream(COLLECTOR_EVENTS)
            )
        )
        return values(
            store.table(COLLECTOR_STATE).read(), "status", "consecutive_errors"
        )

    store.table(COLLECTOR_STATE).append(
        create_df(spark, COLLECTOR_STATE, [collector(consecutive_errors=3)])
    )
    assert run_batch(
        [collector_event(hour, "error", f"{hour}:00") for hour in (10, 11, 12)]
    ) == [("error", 6)]
    assert run_batch([collector_event(1, "success", "10:30")]) == [("running", 2)]


def test_last_processed_timestamp_is_monotonic(spark, store, tmp_path):
    for payload_id, requested_time in enumerate(["10:05", "10:00"]):
        body = {
            "data": {"1": {"avgHighPrice": 7}},
            "timestamp": at(requested_time).timestamp(),
        }
        write_table_file(
            tmp_path,
            INTERVAL_PAYLOADS,
            [response(payload_id, body, requested_ts=at(requested_time))],
        )
        await_all(
            live.start_price_ingest(
                store,
                DataFolder(spark, str(tmp_path)).stream(INTERVAL_PAYLOADS),
                SETTINGS,
            )
        )
        assert values(
            store.table(COLLECTOR_STATE).read(), "last_processed_timestamp"
        ) == [(at("10:05"),)]


def test_periodic_catalog_refresh_picks_up_new_responses(spark, store, tmp_path):
    write_table_file(tmp_path, CATALOG_PAYLOADS, [response(1, {"1": {"name": "Old"}})])
    payloads_df = DataFolder(spark, str(tmp_path)).stream(CATALOG_PAYLOADS)
    query = live.start_catalog_refresh(store, payloads_df, SETTINGS, every=0.2 * SECOND)
    try:
        query.processAllAvailable()
        write_table_file(
            tmp_path,
            CATALOG_PAYLOADS,
            [response(2, {"1": {"name": "New"}}, fetched_at="11:00")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    catalog_df = store.table(ITEM_CATALOG).read()
    assert values(catalog_df, "name", "created_at", "updated_at") == [
        ("New", at("10:01"), at("11:00"))
    ]


def test_catalog_refresh(rough_delivery):
    settings = Settings(keep_item_versions=True, fixed_time=AS_OF)
    store, data_dir = rough_delivery(
        [CATALOG_PAYLOADS],
        [ITEM_CATALOG],
        lambda store, data: [
            live.start_catalog_refresh(store, data.stream(CATALOG_PAYLOADS), settings)
        ],
    )
    assert_matches_sql(
        store.table(ITEM_CATALOG).read(), data_dir, collection_sql.CATALOG_REFRESH
    )
    assert_matches_sql(
        store.table(CATALOG_VERSIONS).read(),
        data_dir,
        collection_sql.CATALOG_CHANGE_HISTORY,
    )


def test_late_or_duplicate_catalog_response_does_not_overwrite_newer_data(
    spark, store, tmp_path
):
    def run_batch(payload):
        write_table_file(tmp_path, CATALOG_PAYLOADS, [payload])
        payloads_df = DataFolder(spark, str(tmp_path)).stream(CATALOG_PAYLOADS)
        await_all(live.start_catalog_refresh(store, payloads_df, SETTINGS))
        return values(
            store.table(ITEM_CATALOG).read(), "name", "created_at", "updated_at"
        )

    old_response = response(1, {"1": {"name": "Old"}}, fetched_at="19:00")
    new_response = response(
        2, [{"id": 1, "name": "First"}, {"id": 1, "name": "Last"}], fetched_at="23:00"
    )
    assert (
        run_batch(new_response)
        == run_batch(new_response)
        == [("First", at("23:00"), at("23:00"))]
    )
    assert (
        run_batch(old_response)
        == run_batch(old_response)
        == [("Last", at("19:00"), at("23:00"))]
    )


def test_future_dated_record_is_ignored_until_its_timestamp_has_passed(
    spark, store, tmp_path
):
    for timestamps in (["08:00", "11:15", "12:05"], ["12:50"]):
        write_table_file(tmp_path, PRICE_FEED, [record(0, ts) for ts in timestamps])
        await_all(
            feed.start_item_inactivity_tracking(
                store, DataFolder(spark, str(tmp_path)).stream(PRICE_FEED)
            )
        )
    assert values(feed.get_inactivity_alerts(store, at("11:15"))) == [
        (1, at("08:00"), None, 195)
    ]
    for now in ("12:00", "13:00"):
        assert values(feed.get_inactivity_alerts(store, at(now))) == [
            (1, at("08:00"), at("11:15"), 195)
        ]


def test_on_time_batch_does_not_rewrite_other_trend_hours(spark, store, tmp_path):
    parts_by_batch = []
    for timestamps in (["09:00", "10:00"], ["10:05"], ["10:10"]):
        write_table_file(tmp_path, PRICE_FEED, [record(0, ts) for ts in timestamps])
        await_all(
            feed.start_hourly_trend(
                store, DataFolder(spark, str(tmp_path)).stream(PRICE_FEED)
            )
        )
        parts_by_batch.append(set(store.table(feed.HOURLY_TREND).version().parts))
    trend_table = store.table(feed.HOURLY_TREND)
    assert values(trend_table.read(), "hour", "intervals") == [
        (at("09:00"), 1),
        (at("10:00"), 3),
    ]
    assert values(
        trend_table.read_parts([*parts_by_batch[1] & parts_by_batch[2]]), "hour"
    ) == [(at("09:00"),)]


def test_errors_accumulate_across_days_and_new_collectors_are_monitored(
    spark, store, tmp_path
):
    def run_batch(events):
        write_table_file(tmp_path, COLLECTOR_EVENTS, events)
        await_all(
            errors.start_error_state(
                store, DataFolder(spark, str(tmp_path)).stream(COLLECTOR_EVENTS)
            )
        )
        return values(state_table.read(), "collector_name", "consecutive_errors")

    state_table = store.table(COLLECTOR_STATE)
    state_table.append(create_df(spark, COLLECTOR_STATE, [collector("a")]))
    assert run_batch(
        [
            collector_event(1, "error", "2024-01-13"),
            collector_event(2, "error", "2024-01-14"),
        ]
    ) == [("a", 2)]
    state_table.append(
        create_df(spark, COLLECTOR_STATE, [collector("b", consecutive_errors=1)])
    )
    assert run_batch(
        [
            collector_event(3, "error", "10:00"),
            collector_event(4, "error", "10:00", "b"),
        ]
    ) == [("a", 3), ("b", 2)]
    # A batch without late data does not depend on earlier daily partitions.
    store.table(errors.HOURLY_OUTCOMES).drop_days(["2024-01-13", "2024-01-14"])
    assert run_batch([collector_event(5, "error", "11:00")]) == [("a", 4), ("b", 2)]
