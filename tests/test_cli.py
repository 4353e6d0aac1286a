"""End-to-end tests for the collectors and the CLI."""

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    write_table_file,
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
from timegrid.cli import main
from timegrid.collectors import run_collector
from timegrid.plans.defaults import WORK_DIR_CONF_KEY
from timegrid.plans.market import most_active_items
from timegrid.schemas import (
    CATALOG_PAYLOADS,
    COLLECTION_ERRORS,
    COLLECTION_METRICS,
    COLLECTOR_EVENTS,
    COLLECTOR_STATE,
    DATA_GAPS,
    INTERVAL_PAYLOADS,
    ITEM_CATALOG,
    LATEST_PAYLOADS,
    LATEST_PRICES,
    PRICE_FEED,
    PRICES,
)
from timegrid.settings import Settings
from timegrid.sources.landing import LandingFolder
from timegrid.store import Store
from timegrid.streaming.feed import SKIPPED_INTERVALS


def run(*args):
    main([*map(str, args), "--now", "2024-01-15T12:00:00Z"])


def test_collect_backup_restore_and_query_end_to_end(spark, store, tmp_path, capsys):
    landing = LandingFolder(spark, str(tmp_path / "inbox"))
    price_body = {
        "data": {"1": {"avgHighPrice": 7, "highPriceVolume": 3}},
        "timestamp": "2024-01-15 10:00:00",
    }
    responses = [
        (CATALOG_PAYLOADS, response(1, [{"id": 1, "name": "Widget"}])),
        (LATEST_PAYLOADS, response(1, {"data": {"1": {"high": 8}}})),
        (INTERVAL_PAYLOADS, response(1, price_body)),
        (
            INTERVAL_PAYLOADS,
            response(2, price_body, mode="backfill", requested_ts=at("2023-11-01")),
        ),
        (
            INTERVAL_PAYLOADS,
            response(3, price_body, mode="backfill", requested_ts=at("2024-01-01")),
        ),
    ]
    for spec, row in responses:
        landing.land(spec, create_df(spark, spec, [row]))

    for collector_type in ("metadata", "realtime", "backfill", "realtime"):
        run("collect", store.root, landing.root, collector_type, "--lenient-time-zones")
    assert store.table(PRICES).days() == ["2023-11-01", "2024-01-01", "2024-01-15"]
    run("maintain", store.root, "--retention-months", 1)
    run("backup", store.root, tmp_path / "backup")
    restored = Store(spark, str(tmp_path / "restored"))
    run("restore", restored.root, tmp_path / "backup")
    assert values(restored.table(PRICES).read(), "ts") == [
        (at("2024-01-01"),),
        (at("10:00"),),
    ]
    assert values(restored.table(LATEST_PRICES).read(), "avg_high_price") == [(8,)]

    run("query", restored.root, "most_active_items", "--output", tmp_path / "report")
    assert values(
        spark.read.parquet(str(tmp_path / "report")), "name", "total_volume"
    ) == [("Widget", 3)]
    capsys.readouterr()
    run(
        "sql",
        restored.root,
        "SELECT name FROM item_catalog WHERE item_id = :item",
        "--parameter",
        "item",
        1,
    )
    assert "Widget" in capsys.readouterr().out


def test_realtime_collector_starts_with_empty_landing_zone(spark, store, tmp_path):
    run("collect", store.root, tmp_path / "inbox", "realtime")
    assert store.table(PRICES).exists() and store.table(PRICES).days() == []


def test_check_detects_gap_and_next_load_fills_it(spark, store, tmp_path):
    store.table(ITEM_CATALOG).append(create_df(spark, ITEM_CATALOG, [item(1)]))
    store.table(PRICES).append(
        create_df(spark, PRICES, [price("11:45"), price("11:55")])
    )
    old_error = {"error_id": 1, "error_timestamp": at("2024-01-10"), "retry_count": 3}
    store.table(COLLECTION_ERRORS).append(
        create_df(spark, COLLECTION_ERRORS, [old_error])
    )

    run("check", store.root, "--hours", 0.25)
    assert values(store.table(DATA_GAPS).read(), "gap_start", "status") == [
        (at("11:50"), "open")
    ]
    assert values(store.table(LATEST_PRICES).read(), "ts") == [(at("11:55"),)]
    assert values(store.table(COLLECTION_ERRORS).read(), "resolved_timestamp") == [
        (at("12:00"),)
    ]

    write_table_file(tmp_path, PRICE_FEED, [record(1, "11:50"), record(2, "12:00")])
    run("load", store.root, tmp_path)
    assert values(store.table(DATA_GAPS).read(), "status") == [("filled",)]
    assert values(store.table(COLLECTION_METRICS).read(), "records_inserted") == [(2,)]
    assert store.table(PRICES).read().count() == 4


def test_feed_and_error_monitors_run_on_same_store(spark, store, tmp_path):
    store.table(PRICES).append(create_df(spark, PRICES, [price("11:35")]))
    store.table(COLLECTOR_STATE).append(
        create_df(spark, COLLECTOR_STATE, [collector()])
    )
    write_table_file(tmp_path, PRICE_FEED, [record(1, "11:40"), record(2, "11:50")])
    write_table_file(tmp_path, COLLECTOR_EVENTS, [collector_event(1, "error", "10:00")])
    write_table_file(tmp_path, COLLECTION_ERRORS, [{"error_id": 1}])
    for monitor_type in ("feed", "errors"):
        run("monitor", store.root, tmp_path, monitor_type)
    assert values(store.table(SKIPPED_INTERVALS).read()) == [
        (at("11:35"), None, 0),
        (at("11:40"), at("12:00"), 1),
    ]
    assert values(store.table(COLLECTOR_STATE).read(), "consecutive_errors") == [(1,)]


def test_rejects_unknown_collector_type_before_writing(spark, store, tmp_path):
    with pytest.raises(ValueError, match="Unknown collector type"):
        run_collector("prices", store, LandingFolder(spark, str(tmp_path)), Settings())
    assert not store.table(COLLECTOR_STATE).exists()


def test_collector_failure_increments_consecutive_errors(spark, store, tmp_path):
    with pytest.raises(AnalysisException):
        run_collector(
            "backfill",
            store,
            LandingFolder(spark, str(tmp_path / "missing")),
            Settings(),
        )
    failed_df = (
        store.table(COLLECTOR_STATE)
        .read()
        .filter("last_error_message LIKE '%missing%'")
    )
    assert values(failed_df, "collector_name", "consecutive_errors") == [
        ("backfill_collector", 1)
    ]


def test_rejects_naive_timestamp(capsys):
    with pytest.raises(SystemExit):
        main(["init", "unused", "--now", "2024-01-15T12:00:00"])
    assert "no time zone" in capsys.readouterr().err


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "The five newest rows of the history." in capsys.readouterr().out


def test_query_accepts_item_hours_limit_and_work_folder_options(spark, store, tmp_path):
    store.table(ITEM_CATALOG).append(create_df(spark, ITEM_CATALOG, [item(1), item(2)]))
    rows = [
        price("08:00", 2, 5),
        price("11:00", 2, 7),
        *(price(f"11:{minute}0", 1) for minute in range(3)),
    ]
    store.table(PRICES).append(create_df(spark, PRICES, rows))
    run(
        "query",
        store.root,
        "item_price_trend",
        "--item",
        2,
        "--hours",
        2,
        "--output",
        tmp_path / "trend",
    )
    assert values(spark.read.parquet(str(tmp_path / "trend")), "avg_price") == [(7.0,)]
    run(
        "query",
        store.root,
        "most_active_items",
        "--limit",
        1,
        "--output",
        tmp_path / "top",
    )
    assert values(spark.read.parquet(str(tmp_path / "top")), "item_id") == [(1,)]
    with pytest.raises(SystemExit, match="does not take item_id"):
        run("query", store.root, "store_totals", "--item", 2)
    try:
        run(
            "query",
            store.root,
            "trading_hour_clusters",
            "--work-folder",
            tmp_path / "work",
        )
    finally:
        spark.conf.unset(WORK_DIR_CONF_KEY)
    assert len(list(tmp_path.glob("work/*/cluster_profiles"))) == 1


def test_query_uses_default_reference_time_unless_overridden(
    spark, sample_dir, tmp_path
):
    main(["query", sample_dir, "most_active_items", "--output", str(tmp_path / "own")])
    assert (
        values(spark.read.parquet(str(tmp_path / "own")))
        == values(most_active_items(spark, sample_dir))
        != []
    )
    main(
        [
            "query",
            sample_dir,
            "most_active_items",
            "--current",
            "--output",
            str(tmp_path / "current"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "current")).isEmpty()
