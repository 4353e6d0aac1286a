"""Collectors compute metrics once per write, as part of the write, and batch replays leave the metrics unchanged."""

from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.builders import (
    write_table_file,
    at,
    create_df,
    item,
    price,
    record,
    response,
    values,
)
from timegrid.cli import main
from timegrid.functions.times import SECOND
from timegrid.jobs.metrics import WriteMetricsRecorder
from timegrid.operators.tally import ObservedMetrics
from timegrid.routines import load_feed
from timegrid.schemas import (
    CATALOG_PAYLOADS,
    DATA_GAPS,
    INTERVAL_PAYLOADS,
    ITEM_CATALOG,
    LATEST_PAYLOADS,
    LATEST_PRICES,
    PRICE_FEED,
    PRICES,
    WRITE_METRICS,
)
from timegrid.settings import Settings
from timegrid.sources.tables import DataFolder
from timegrid.streaming import live
from timegrid.streaming.runner import await_all

SETTINGS = Settings(fixed_time=at("10:30"))
OUTCOME_COLUMNS = (
    "batch_id",
    "items_processed",
    "records_inserted",
    "records_updated",
    "records_skipped",
)
PRICE_ENTRY = {"avgHighPrice": 9, "avgLowPrice": 8, "highPriceVolume": 1}


def interval_response(payload_id, entries, **overrides):
    return response(
        payload_id, {"data": entries, "timestamp": at("10:00").timestamp()}, **overrides
    )


def read_metrics(store, *columns):
    return values(store.table(WRITE_METRICS).read(), *columns)


@pytest.fixture
def data(spark, tmp_path):
    return DataFolder(spark, str(tmp_path))


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Run a stream three times: fail after the write, fail after recording metrics, then succeed."""
    original_record = WriteMetricsRecorder.record

    def crash(*_):
        raise RuntimeError("made-up crash")

    def run(start_query):
        for failing_record in (crash, lambda *args: crash(original_record(*args))):
            with monkeypatch.context() as patcher, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patcher.setattr(WriteMetricsRecorder, "record", failing_record)
                await_all(start_query())
        await_all(start_query())

    return run


def test_ingest_counts_inserted_updated_and_skipped_records(
    spark, store, data, run_with_crashes, tmp_path
):
    def start_query():
        return live.start_price_ingest(store, data.stream(INTERVAL_PAYLOADS), SETTINGS)

    store.table(PRICES).append(create_df(spark, PRICES, [price("10:00")]))
    first_response = interval_response(
        1,
        {"1": PRICE_ENTRY, "2": PRICE_ENTRY, "3": {"avgLowPrice": 1}, "4": {}},
        response_ms=10,
    )
    write_table_file(
        data.root,
        INTERVAL_PAYLOADS,
        [first_response, response(2, None, http_status=503, response_ms=30)],
    )
    run_with_crashes(start_query)
    write_table_file(
        data.root,
        INTERVAL_PAYLOADS,
        [
            first_response,
            interval_response(3, {"2": PRICE_ENTRY}, fetched_at="10:00:30"),
        ],
    )
    await_all(start_query())
    write_table_file(data.root, INTERVAL_PAYLOADS, [response(4, "")])
    await_all(start_query())

    assert read_metrics(store, *OUTCOME_COLUMNS) == [
        (0, 3, 2, 0, 1),
        (1, 4, 0, 1, 3),
        (2, 0, 0, 0, 0),
    ]
    quality_columns = (
        "items_with_null_prices",
        "items_with_zero_volume",
        "timestamp_lag_minutes",
    )
    assert read_metrics(
        store,
        "batch_id",
        "responses",
        "unusable_responses",
        "mean_response_ms",
        *quality_columns
    ) == [
        (0, 2, 1, 20.0, 1, 1, 30),
        (1, 2, 0, 10.0, 1, 1, 30),
        (2, 1, 1, None, 0, 0, None),
    ]
    assert all(
        write_ms <= total_ms
        for write_ms, total_ms in read_metrics(store, "write_ms", "total_ms")
    )

    main(
        [
            "activity",
            store.root,
            "writes",
            "--now",
            "2024-01-15T12:00:00Z",
            "--output",
            str(tmp_path / "report"),
        ]
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert values(report_df, "period_start", "batches", "records_inserted") == [
        (at("10:00"), 3, 2)
    ]


def test_snapshot_refresh_counts_unknown_items_and_superseded_quotes_as_skipped(
    spark, store, data, run_with_crashes
):
    store.table(ITEM_CATALOG).append(
        create_df(spark, ITEM_CATALOG, [item(1), item(2), item(5)])
    )
    store.table(LATEST_PRICES).append(
        create_df(spark, LATEST_PRICES, [{"item_id": 1}, {"item_id": 5}])
    )
    write_table_file(
        data.root, INTERVAL_PAYLOADS, [interval_response(1, {"1": PRICE_ENTRY})]
    )
    write_table_file(
        data.root,
        LATEST_PAYLOADS,
        [response(1, {"data": dict.fromkeys("123", {"high": 7})})],
    )
    streams = (data.stream(INTERVAL_PAYLOADS), data.stream(LATEST_PAYLOADS))
    run_with_crashes(lambda: live.start_snapshot_refresh(store, *streams, SETTINGS))
    assert read_metrics(
        store, *OUTCOME_COLUMNS, "items_with_null_prices", "items_with_zero_volume"
    ) == [(0, 4, 1, 1, 2, 3, None)]


def test_catalog_refresh_counts_inserted_and_updated_items(
    spark, store, data, run_with_crashes
):
    store.table(ITEM_CATALOG).append(create_df(spark, ITEM_CATALOG, [item(1), item(5)]))
    write_table_file(
        data.root,
        CATALOG_PAYLOADS,
        [response(1, [{"id": item_id, "name": "New"} for item_id in (1, 2, 2, 3)])],
    )
    run_with_crashes(
        lambda: live.start_catalog_refresh(
            store, data.stream(CATALOG_PAYLOADS), SETTINGS
        )
    )
    assert read_metrics(store, *OUTCOME_COLUMNS) == [(0, 4, 2, 1, 1)]


def test_graceful_stop_finishes_current_batch(store, data, monkeypatch):
    stop_event = Event()
    original_timed = WriteMetricsRecorder.timed
    monkeypatch.setattr(
        WriteMetricsRecorder,
        "timed",
        lambda recorder, write: stop_event.set() or original_timed(recorder, write),
    )
    write_table_file(
        data.root, INTERVAL_PAYLOADS, [interval_response(1, {"1": PRICE_ENTRY})]
    )
    await_all(
        live.start_price_ingest(
            store, data.stream(INTERVAL_PAYLOADS), SETTINGS, 600 * SECOND
        ),
        stop=stop_event,
    )
    assert read_metrics(store, *OUTCOME_COLUMNS) == [(0, 1, 1, 0, 0)]


def test_observed_metrics_do_not_rescan_input(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    metrics = ObservedMetrics(
        spark.range(10).mapInArrow(count_rows, "id bigint"), F.sum("id").alias("total")
    )
    metrics.rows.filter("id > 7").hint("rebalance", "id").write.parquet(
        str(tmp_path / "some")
    )
    assert metrics.result() == {"total": 45} and rows_read.value == 10


def test_observed_metrics_are_available_after_empty_write(spark, tmp_path):
    metrics = ObservedMetrics(
        spark.range(10).groupBy("id").count(), F.sum("count").alias("total")
    )
    metrics.rows.filter("count > 1").hint("rebalance", "id").write.partitionBy(
        "id"
    ).parquet(str(tmp_path / "none"))
    assert metrics.result() == {"total": 10}


def test_observed_metrics_are_exact_when_lost_shuffle_output_is_recomputed(spark):
    observation = Observation()
    total = F.sum("id").alias("total")
    metrics = ObservedMetrics(
        spark.range(10, numPartitions=3).observe(observation, total), total
    )
    counts_df = metrics.rows.groupBy(F.col("id") % 2).count()
    # Run the shuffle map stage, then unregister its output to simulate executor loss.
    counts_df._jdf.queryExecution().executedPlan().execute()
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    assert sorted(counts_df.collect()) == [(0, 5), (1, 5)]
    assert observation.get == {"total": 90} and metrics.result() == {"total": 45}
