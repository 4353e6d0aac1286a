"""Test that table writes are atomic, including with concurrent writers."""

from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import write_table_file, at, collector, create_df, price, values
from timegrid.functions.times import HOUR
from timegrid.routines import maintain_store
from timegrid.schemas import COLLECTION_ERRORS, COLLECTOR_STATE, PRICES
from timegrid.session import run_concurrently, get_shared_dir, work_folder
from timegrid.settings import Settings
from timegrid.sources.tables import DataFolder
from timegrid.staging import scratch_tables, staged
from timegrid.store import UNDATED, Footprint, MicroBatch, Store
from timegrid.store.files import Folder

THREE_DAY_PRICES = [
    price("2024-01-14 23:55"),
    price("2024-01-15 00:00"),
    price("2024-01-16 12:00"),
]


@pytest.fixture
def history(spark, store):
    table = store.table(PRICES)
    table.append(create_df(spark, PRICES, THREE_DAY_PRICES))
    return table


def test_new_table_reads_as_empty_with_declared_schema(spark, store):
    table = store.table(PRICES)
    assert not table.exists() and store.find(PRICES.name) is None
    table.create()
    assert store.find(PRICES.name) is table
    assert (
        table.read().dtypes == list(PRICES.columns.items()) and table.read().isEmpty()
    )


def test_read_range_prunes_utc_day_partitions(history):
    assert history.days() == ["2024-01-14", "2024-01-15", "2024-01-16"]
    df = history.read_range(at("00:00"), at("23:00"))
    assert values(df, "ts") == [(at("00:00"),)]
    assert {Path(file).parent.name for file in df.inputFiles()} == {
        "utc_day=2024-01-15"
    }


def test_null_timestamps_are_written_to_undated_partition(spark, store):
    errors_table = store.table(COLLECTION_ERRORS)
    df = create_df(spark, COLLECTION_ERRORS, [{"error_id": 1}])
    for _ in range(2):
        errors_table.insert_missing(df, errors_table.days_of(df))
    assert errors_table.days() == [UNDATED] and values(
        errors_table.read(), "error_id"
    ) == [(1,)]


def test_failed_write_leaves_table_unchanged(spark, store, history):
    original_rows = values(history.read())
    failing_expr = F.expr(
        "if(ts > TIMESTAMP '2024-01-16 00:00:00Z', raise_error('made-up failure'), 0)"
    )
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        history.rewrite(
            lambda existing_df: existing_df.withColumn("avg_high_price", failing_expr)
        )
    assert values(Store(spark, store.root).table(PRICES).read()) == original_rows


def test_snapshots_remain_readable_and_restorable_after_commit(history):
    snapshot_df = history.read()
    first_version = history.version().number
    history.drop_days(["2024-01-14"])
    assert (history.read().count(), snapshot_df.count()) == (2, 3)
    assert history.retired_folders() == [], "a write in flight would look the same"
    assert [Path(folder).name for folder in history.retired_folders(timedelta(0))] == [
        "utc_day=2024-01-14"
    ]
    history.restore(first_version)
    assert history.read().count() == 3 and history.retired_folders(timedelta(0)) == []


def test_append_is_idempotent_for_replayed_micro_batch(spark, history):
    df = create_df(spark, PRICES, [price("10:00")])
    for batch in (
        MicroBatch("a", 0),
        MicroBatch("a", 0),
        MicroBatch("a", 1),
        MicroBatch("b", 0),
    ):
        history.append(df, batch)
    assert history.read().count() == len(THREE_DAY_PRICES) + 3


@pytest.mark.parametrize(
    ("rival_time", "expected_attempts"), [("10:00", 2), ("2024-01-16 10:00", 1)]
)
def test_write_is_retried_only_on_partition_conflict(
    spark, store, history, rival_time, expected_attempts
):
    attempts = []

    def build_new_rows(existing_df):
        if not attempts:
            Store(spark, store.root).table(PRICES).append(
                create_df(spark, PRICES, [price(rival_time, high=1)])
            )
        attempts.append(existing_df)
        return create_df(spark, PRICES, [price("10:00", high=2)]).join(
            existing_df, list(PRICES.key), "left_anti"
        )

    history.extend(build_new_rows, ["2024-01-15"])
    assert len(attempts) == expected_attempts
    inserted_df = history.read().filter("avg_high_price < 100")
    assert values(inserted_df, "ts", "avg_high_price") == sorted(
        {at("10:00"): 2, at(rival_time): 1}.items()
    )


def test_concurrent_writers_do_not_lose_or_duplicate_keys(spark, store):
    def write(writer_id):
        df = create_df(
            spark,
            PRICES,
            [price("10:00", item_id) for item_id in range(writer_id, writer_id + 3)],
        )
        Store(spark, store.root).table(PRICES).insert_missing(df)

    run_concurrently(spark, *(partial(write, writer_id) for writer_id in range(4)))
    assert values(store.table(PRICES).read(), "item_id") == [
        (item_id,) for item_id in range(6)
    ]


def test_exactly_one_concurrent_claim_on_a_path_succeeds(spark, tmp_path):
    directory = Folder(spark, str(tmp_path))
    succeeded = run_concurrently(
        spark,
        *(
            partial(directory.claim, "versions/1/note.txt", str(writer_id))
            for writer_id in range(8)
        ),
    )
    assert succeeded.count(True) == 1
    assert directory.read_text("versions/1/note.txt") == str(succeeded.index(True))
    assert not list(tmp_path.rglob(".draft-*"))


def test_seed_files_are_never_modified_or_retired(spark, store, tmp_path):
    write_table_file(tmp_path, COLLECTOR_STATE, [collector()])
    data_folder = DataFolder(spark, str(tmp_path))
    state_table = store.table(COLLECTOR_STATE)
    state_table.create(data_folder.path_of(COLLECTOR_STATE))
    state_table.upsert(create_df(spark, COLLECTOR_STATE, [collector(status="paused")]))
    state_table.create(data_folder.path_of(COLLECTOR_STATE))
    assert values(state_table.read(), "status") == [("paused",)]
    assert values(data_folder.read(COLLECTOR_STATE), "status") == [("running",)]
    assert state_table.retired_folders(timedelta(0)) == []


def test_footprint_tracks_one_time_range_per_day(spark):
    footprint = Footprint.of(
        create_df(
            spark, PRICES, [price("10:20"), price("10:05"), price("2024-01-02 08:00")]
        )
    )
    assert footprint.days == {"2024-01-02", "2024-01-15"}
    prices_df = create_df(
        spark,
        PRICES,
        [price("10:00"), price("10:10"), price("11:00"), price("2024-01-10 10:10")],
    )
    assert values(footprint.cut(prices_df), "ts") == [(at("10:10"),)]
    assert values(footprint.widened(HOUR).cut(prices_df), "ts") == [
        (at("10:00"),),
        (at("10:10"),),
    ]
    assert (
        len(Footprint.between(at("23:00"), at("23:00") + timedelta(hours=25)).days) == 3
    )


def test_explicit_spark_config_overrides_recommended_defaults(spark):
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"


def test_work_folder_uses_checkpoint_dir_which_is_required_on_a_cluster(spark):
    assert work_folder(spark, "test").startswith(spark.conf.get("spark.checkpoint.dir"))
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=yarn_context, conf={}))


def test_store_maintenance_reads_only_latest_manifest(
    spark, store, history, monkeypatch
):
    versions_dir = Path(store.root, PRICES.name, "versions")
    manifest = (versions_dir / "0000000001" / "manifest.json").read_text()
    for version in range(2, 2001):
        (versions_dir / f"{version:010d}").mkdir()
        (versions_dir / f"{version:010d}" / "manifest.json").write_text(manifest)
    read_paths, read_text = [], Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: read_paths.append(name) or read_text(folder, name),
    )
    maintain_store(Store(spark, store.root), Settings(fixed_time=at("2024-01-17")))
    assert read_paths == ["versions/0000002000/manifest.json"]


def test_rejects_file_system_without_atomic_rename(spark, history, monkeypatch):
    object_store = SimpleNamespace(
        getUri=lambda: SimpleNamespace(getScheme=lambda: "s3a"), exists=lambda _: False
    )
    monkeypatch.setattr(history._folder, "_system", object_store)
    for operation in (
        partial(history.append, create_df(spark, PRICES, [])),
        partial(history.drop_days, ["2024-01-14"]),
    ):
        with pytest.raises(OSError, match="no atomic folder rename"):
            operation()


def test_scratch_tables_are_deleted_on_exit_and_staged_tables_remain(spark):
    with scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        staged_df = staged(scratch_df.selectExpr("id * 2 AS id"), "test")
    assert not any(
        Path(uri.removeprefix("file://")).exists() for uri in scratch_df.inputFiles()
    )
    assert values(staged_df) == [(0,), (2,), (4,)]
