"""Tests for batch job output and idempotency."""

import json
import logging

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    at,
    collector,
    collector_event,
    create_df,
    item,
    price,
    record,
    response,
    values,
)
from tests.comparison import assert_same_rows, run_sql
from tests.odd_market import EdgeCaseMarket
from timegrid import schemas
from timegrid.analytics.backfill import progress
from timegrid.functions.times import SLOT
from timegrid.jobs import (
    backup,
    bootstrap,
    catalog,
    errors,
    gaps,
    history,
    maintenance,
    quarantine,
    snapshot,
    state,
)
from timegrid.jobs.restart import replay_with_overlap
from timegrid.jobs.summaries import record_batch_metrics
from timegrid.operators.grid import Grid
from timegrid.plans.gaps import gap_register_update
from timegrid.plans.gaps_sql import UNREGISTERED_GAPS
from timegrid.schemas import (
    COLLECTION_ERRORS,
    COLLECTOR_EVENTS,
    COLLECTOR_STATE,
    DATA_GAPS,
    INTERVAL_PAYLOADS,
    ITEM_CATALOG,
    LATEST_PRICES,
    PRICE_FEED,
    PRICES,
)
from timegrid.settings import Settings
from timegrid.sources.tables import DataFolder
from timegrid.store import Footprint, Store, VerificationError

NOW = at("2024-01-16")
SINGLE_PRICE_BODY = {"data": {"1": {"avgHighPrice": 7}}}


def append_rows(store, spec, rows):
    store.table(spec).append(create_df(store.spark, spec, rows))


def stored(store, spec, *columns):
    return values(store.table(spec).read(), *columns)


def test_merge_feed_keeps_first_record_per_key_and_quarantines_null_keys(spark, store):
    append_rows(store, PRICES, [price("10:00", high=1)])
    records = [
        record(1, "10:00", high=2),
        record(3, "10:05", high=4),
        record(2, "10:05", high=3),
        record(4, None),
    ]
    feed_df = create_df(
        spark, PRICE_FEED, [*records, record(5, "10:10", high=None, low=None)]
    )
    assert history.merge_feed(store, feed_df) == history.MergeCounts(
        received=5, inserted=1, skipped=3, refused=1
    )
    assert history.merge_feed(store, feed_df).inserted == 0
    assert stored(store, PRICES, "ts", "avg_high_price") == [
        (at("10:00"), 1),
        (at("10:05"), 3),
    ]
    [(rule, row)] = stored(store, quarantine.QUARANTINED_ROWS, "rule", "row")
    assert (rule, json.loads(row)["record_id"]) == ("feed_ts", 4)


def test_upsert_earliest_replaces_only_same_source_rows_and_preserves_other_parts(
    spark, store
):
    table = store.table(PRICES)

    def upsert_and_get_parts(*records):
        history_df = history.convert_feed_to_history_rows(
            create_df(spark, PRICE_FEED, list(records))
        )
        history.upsert_earliest_records(table, history_df, Footprint.of(history_df))
        return set(table.version().parts)

    append_rows(store, PRICES, [price("10:00", high=1, inserted_at=NOW)])
    unaffected_parts = upsert_and_get_parts(record(7, "10:10", high=7))
    upsert_and_get_parts(record(8, "10:05", high=8), record(9, "10:05", 2, high=9))
    assert (
        upsert_and_get_parts(
            record(2, "10:00", high=2),
            record(3, "10:05", high=3),
            record(10, "10:10", high=10),
        )
        > unaffected_parts
    )
    assert stored(store, PRICES, "avg_high_price") == [(1,), (3,), (7,), (9,)]


def test_snapshot_upsert_is_last_write_wins_and_skips_uncatalogued_items(spark, store):
    append_rows(store, LATEST_PRICES, [price("10:05", high=1, updated_at=NOW)])
    feed_df = create_df(
        spark, PRICE_FEED, [record(1, "10:00", high=2), record(2, "10:00", item_id=9)]
    )
    assert snapshot.upsert_from_feed(store, feed_df) == snapshot.UpsertCounts(
        upserted_items=0, uncatalogued_records=2
    )
    assert stored(store, LATEST_PRICES, "item_id", "ts", "avg_high_price") == [
        (1, at("10:05"), 1)
    ]
    append_rows(store, ITEM_CATALOG, [item(1)])
    assert snapshot.upsert_from_feed(store, feed_df) == snapshot.UpsertCounts(
        upserted_items=1, uncatalogued_records=1
    )
    assert stored(store, LATEST_PRICES, "item_id", "ts", "avg_high_price") == [
        (1, at("10:00"), 2)
    ]
    snapshot.repair_snapshot(
        store, create_df(spark, PRICES, [price("10:05", high=3)]), NOW
    )
    assert stored(store, LATEST_PRICES, "item_id", "ts", "avg_high_price") == [
        (1, at("10:05"), 3)
    ]


def test_batch_metrics_are_recorded_once(spark, store):
    for batch_ids in ([1], [1, 2]):
        feed_df = create_df(
            spark,
            PRICE_FEED,
            [record(batch_id, "10:00", batch_id=batch_id) for batch_id in batch_ids],
        )
        record_batch_metrics(store, feed_df, create_df(spark, PRICES, []))
    assert stored(
        store, schemas.COLLECTION_METRICS, "batch_id", "records_inserted"
    ) == [(1, 1), (2, 0)]


def test_rejected_documents_are_quarantined_once_with_body_and_reason(spark, store):
    # The HTML body simulates an error page.
    responses = [
        response(1, SINGLE_PRICE_BODY),
        response(2, "<html>"),
        response(2, "<html>"),
        response(3, "", http_status=429),
    ]
    for _ in range(2):
        quarantine.validate_documents(
            store, create_df(spark, INTERVAL_PAYLOADS, responses)
        )
    actual = stored(
        store, quarantine.QUARANTINED_DOCUMENTS, "payload_id", "body", "reason"
    )
    assert actual == [(2, "<html>", "invalid_json"), (3, "", "rate_limited")]


def test_initialize_store_creates_only_missing_tables_and_warns_on_non_utc_time_zone(
    store, caplog
):
    append_rows(store, PRICES, [price("10:00")])
    append_rows(
        store,
        COLLECTOR_STATE,
        [
            collector(state.REALTIME_COLLECTOR),
            collector(bootstrap.INIT_MARKER, "paused"),
        ],
    )
    with caplog.at_level(logging.WARNING):
        bootstrap.initialize_store(store, NOW)
    assert "America/St_Johns" in caplog.text
    assert (
        all(store.table(spec).exists() for spec in schemas.STORE_TABLES)
        and len(stored(store, PRICES)) == 1
    )
    assert stored(
        store,
        COLLECTOR_STATE,
        "collector_name",
        "status",
        "last_processed_timestamp",
        "updated_at",
    ) == [
        ("backfill_collector", "stopped", None, NOW),
        ("database_init", "paused", None, NOW),
        ("metadata_collector", "stopped", None, NOW),
        ("realtime_collector", "running", None, at("00:00")),
    ]
    state_after_first_run = stored(store, COLLECTOR_STATE)
    bootstrap.initialize_store(store, NOW)
    assert stored(store, COLLECTOR_STATE) == state_after_first_run


def test_only_running_status_clears_error_state(spark, store):
    append_rows(
        store,
        COLLECTOR_STATE,
        [collector(name, "error", consecutive_errors=6) for name in "ab"],
    )
    updates = [
        collector_event(1, "update", "10:00", status="stopped"),
        collector_event(2, "update", "10:00", "b", status="running"),
    ]
    state.update_states(store, create_df(spark, COLLECTOR_EVENTS, updates))
    assert stored(store, COLLECTOR_STATE, "status", "consecutive_errors") == [
        ("error", 6),
        ("running", 0),
    ]


def test_rejected_save_events_are_deduplicated_before_counting(spark, store):
    save_events = [
        collector_event(1, "save", "10:00", status="running"),
        collector_event(2, "save", "10:00", status="done", position_ts=NOW),
    ]
    assert (
        state.save_states(store, create_df(spark, COLLECTOR_EVENTS, save_events * 2))
        == 2
    )
    assert stored(store, COLLECTOR_STATE) == []


def test_sixth_consecutive_failure_sets_error_state_and_success_clears_it(store):
    append_rows(
        store,
        COLLECTOR_STATE,
        [collector(consecutive_errors=4, metadata='{"type":"x","runs":1}')],
    )
    for expected in (("stopped", 5), ("error", 6)):
        state.record_failure(store, "a", "made-up failure", NOW)
        assert stored(store, COLLECTOR_STATE, "status", "consecutive_errors") == [
            expected
        ]
    state.record_success(store, "a", "running", NOW, details={"runs": 2})
    [(status, error_count, metadata)] = stored(
        store, COLLECTOR_STATE, "status", "consecutive_errors", "metadata"
    )
    assert (status, error_count, json.loads(metadata)) == (
        "running",
        0,
        {"type": "x", "runs": 2},
    )


def test_refresh_catalog_reports_counts_and_logs_invalid_input(spark, store):
    append_rows(store, ITEM_CATALOG, [item(1), item(5, "Untouched")])
    entries = [
        {"id": item_id, "name": name}
        for item_id in (1, 2)
        for name in ("First", "Last")
    ]
    responses = [response(1, [*entries, {"id": 3}]), response(2, [{"cost": "x"}])]
    documents_df = create_df(spark, schemas.CATALOG_PAYLOADS, responses)
    assert catalog.refresh_catalog(store, documents_df, NOW) == catalog.RefreshCounts(
        items_added=1, items_updated=1
    )
    assert stored(store, ITEM_CATALOG, "item_id", "name", "created_at") == [
        (1, "Last", at("00:00")),
        (2, "First", at("10:01")),
        (5, "Untouched", at("00:00")),
    ]
    assert stored(store, COLLECTOR_STATE, "metadata") == [
        ('{"items_added":1,"items_updated":1}',)
    ]
    assert (
        stored(store, COLLECTION_ERRORS, "api_endpoint", "error_category")
        == [("mapping", "API")] * 2
    )


def test_restart_replays_overlap_without_inserting_duplicates(spark, store):
    append_rows(store, PRICES, [price("10:00")])
    append_rows(
        store, COLLECTOR_STATE, [collector(last_processed_timestamp=at("11:00"))]
    )
    responses = [
        response(
            payload_id,
            {**SINGLE_PRICE_BODY, "timestamp": at(ts).timestamp()},
            requested_ts=at(ts),
        )
        for payload_id, ts in enumerate(["09:55", "10:00", "10:05"])
    ]
    documents_df = create_df(spark, INTERVAL_PAYLOADS, responses)
    reports = [
        values(replay_with_overlap(store, documents_df, Settings(fixed_time=NOW)))
        for _ in range(2)
    ]
    assert reports == [
        [("a", at("09:55"), 2, 1, 1, at("10:05"))],
        [("a", at("10:00"), 1, 0, 1, at("10:05"))],
    ]
    assert stored(store, COLLECTOR_STATE, "last_processed_timestamp", "status") == [
        (at("10:05"), "stopped")
    ]


def test_gaps_are_registered_once_and_refilled_from_matching_records(spark, store):
    append_rows(store, PRICES, [price("10:00"), price("10:10"), price("10:25")])
    for expected_count in (2, 0):
        new_gaps_df = gaps.register_gaps(
            store, store.table(PRICES).read(), Grid(at("10:00"), at("10:25")), NOW
        )
        assert new_gaps_df.count() == expected_count
    market_gap = {
        "gap_id": -1,
        "gap_start": at("09:00"),
        "gap_end": at("09:05"),
        "status": "in_progress",
    }
    append_rows(
        store,
        DATA_GAPS,
        [
            market_gap,
            {**market_gap, "gap_id": -2, "gap_start": at("08:00"), "status": "filled"},
        ],
    )

    matching = [
        record(2, "10:05", 1, 2),
        record(1, "10:05", 1, 1),
        record(3, "10:15", 1, 3),
        record(4, "09:00", 7, 4),
    ]
    unmatched = [
        record(5, "10:05", 2, 5),
        record(6, "10:30", high=6),
        record(7, "08:00", high=7),
    ]
    gaps.refill_gaps(store, create_df(spark, PRICE_FEED, matching + unmatched), NOW)
    assert values(
        store.table(PRICES).read().filter("avg_high_price < 100"), "avg_high_price"
    ) == [(1,), (3,), (4,)]
    assert stored(store, DATA_GAPS, "gap_start", "status", "fill_attempts") == [
        (at("08:00"), "filled", None),
        (at("09:00"), "filled", 1),
        (at("10:05"), "filled", 1),
        (at("10:15"), "unfillable", 1),
    ]


def test_gap_can_be_marked_filled_manually(store):
    append_rows(
        store, DATA_GAPS, [{"gap_id": gap_id, "status": "open"} for gap_id in (1, 2)]
    )
    gaps.mark_filled(store, [2], "operator", NOW)
    actual = stored(store, DATA_GAPS, "gap_id", "status", "filled_by", "filled_at")
    assert actual == [(1, "open", None, None), (2, "filled", "operator", NOW)]


@pytest.mark.parametrize("is_odd", [False, True])
def test_gap_register_update_adds_unregistered_gaps_with_unique_ids(
    spark, sample_dir, tmp_path, is_odd
):
    data_dir = EdgeCaseMarket(seed=3).write(tmp_path) if is_odd else sample_dir
    new_gaps = gap_register_update(spark, data_dir).toArrow()
    assert_same_rows(
        new_gaps.drop_columns("gap_id"), run_sql(data_dir, UNREGISTERED_GAPS)
    )
    gap_ids = (
        new_gaps["gap_id"].to_pylist()
        + run_sql(data_dir, "FROM data_gaps")["gap_id"].to_pylist()
    )
    assert None not in gap_ids and len(set(gap_ids)) == len(gap_ids)


def test_legacy_error_log_is_upgraded_and_summarised(spark, store):
    # Synthetic error message.
    rows = [
        {
            "error_id": 1,
            "error_timestamp": at("10:20"),
            "error_message": "out of memory",
        }
    ]
    legacy_log_df = create_df(spark, COLLECTION_ERRORS, rows).select(*rows[0])
    for _ in range(2):
        errors.upgrade_error_log(store, legacy_log_df, NOW)
    assert stored(
        store, COLLECTION_ERRORS, "error_id", "error_category", "retry_count"
    ) == [(1, "RESOURCE", None)]
    assert stored(store, errors.ERROR_SUMMARY, "error_hour", "sample_messages") == [
        (at("10:00"), ["out of memory"])
    ]


def test_retention_keeps_partition_containing_cutoff(store):
    append_rows(store, PRICES, [price("2024-01-14 23:55"), price("00:00")])
    assert maintenance.apply_retention(store.table(PRICES), at("2024-07-15 12:00")) == [
        "2024-01-14"
    ]
    assert (
        maintenance.apply_retention(store.table(PRICES), at("2024-07-15 12:00")) == []
    )
    assert stored(store, PRICES, "ts") == [(at("00:00"),)]


def test_compaction_sorts_old_partitions_preserves_rows_and_is_invalidated_by_late_data(
    store,
):
    table, now = store.table(PRICES), at("2024-01-23")
    for slot in range(3):
        append_rows(
            store,
            PRICES,
            [price(at("10:00") + slot * SLOT, item_id) for item_id in (2, 1)],
        )
    append_rows(store, PRICES, [price("2024-01-16 00:00")])
    rows_before = stored(store, PRICES)

    assert [maintenance.compact_old_days(table, now) for _ in range(2)] == [
        ["2024-01-15"],
        [],
    ]
    assert stored(store, PRICES) == rows_before
    assert [
        (len(df.inputFiles()), df.count()) for df in map(table.read, zip(table.days()))
    ] == [(1, 6), (1, 1)]
    keys_in_file_order = [
        (row["item_id"], row["ts"].minute)
        for row in table.read(["2024-01-15"]).toArrow().to_pylist()
    ]
    assert keys_in_file_order == [(1, 10), (1, 5), (1, 0), (2, 10), (2, 5), (2, 0)]
    append_rows(store, PRICES, [price("23:00")])
    assert maintenance.get_compacted_days(table) == set()


def test_migration_is_idempotent_and_not_committed_on_row_loss(
    spark, store, monkeypatch
):
    prices_df = create_df(
        spark, PRICES, [price("2024-01-10 10:00", high=70), price("10:00")]
    )
    for _ in range(2):
        migrated_table = maintenance.migrate_history(store, prices_df)
    monkeypatch.setattr(maintenance, "with_derived_columns", lambda df: df.limit(1))
    with pytest.raises(VerificationError):
        maintenance.migrate_history(store, prices_df)
    assert values(
        migrated_table.read(), "avg_high_price", "spread", "price_change_24h"
    ) == [(70, -20, None), (100, 10, 30)]


def test_backup_restores_into_new_store_and_cannot_be_overwritten(
    spark, store, tmp_path
):
    append_rows(store, PRICES, [price("10:00", low=None), price("2024-01-10 10:00")])
    backup_folder = DataFolder(spark, str(tmp_path / "backup"))
    restored = Store(spark, str(tmp_path / "restored"))
    backup.back_up(store, backup_folder, [PRICES, DATA_GAPS])
    backup.restore(restored, backup_folder, [PRICES, DATA_GAPS])
    assert (
        stored(restored, PRICES) == stored(store, PRICES)
        and stored(restored, DATA_GAPS) == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        backup.back_up(store, backup_folder, [PRICES])


def test_fingerprint_detects_value_swapped_with_adjacent_null_column(spark):
    high_only = price("10:00", high=5, low=None)
    low_only = price("10:00", high=None, low=5)
    first, second = (
        values(backup.fingerprint(create_df(spark, PRICES, [row])))
        for row in (high_only, low_only)
    )
    assert first != second


def test_mark_filled_does_not_rewrite_other_partitions(store):
    gap_starts = {1: at("2024-01-14"), 2: at("10:00")}
    append_rows(
        store,
        DATA_GAPS,
        [
            {"gap_id": gap_id, "gap_start": start, "status": "open"}
            for gap_id, start in gap_starts.items()
        ],
    )
    unaffected_parts = store.table(DATA_GAPS).version().parts_of(["2024-01-14"])
    gaps.mark_filled(store, [2], "operator", NOW)
    assert stored(store, DATA_GAPS, "gap_id", "status") == [(1, "open"), (2, "filled")]
    assert (
        store.table(DATA_GAPS).version().parts_of(["2024-01-14"])
        == unaffected_parts
        != []
    )
