"""Tests for catalog item version history (SCD Type 2) and point-in-time joins."""

import random
from itertools import groupby

import pytest

from tests.builders import at, create_df, item, price, response, values
from timegrid.analytics.item_versions import with_item_version
from timegrid.jobs import catalog
from timegrid.operators.scans import collapse_runs
from timegrid.schemas import (
    CATALOG_MENTIONS,
    CATALOG_PAYLOADS,
    CATALOG_VERSIONS,
    ITEM_CATALOG,
    PRICES,
)


def refresh_and_read_versions(store, *responses):
    catalog.refresh_catalog(
        store,
        create_df(store.spark, CATALOG_PAYLOADS, responses),
        at("2024-01-20"),
        keep_versions=True,
    )
    return values(
        store.table(CATALOG_VERSIONS).read(),
        "item_id",
        "version",
        "name",
        "valid_from",
        "valid_to",
    )


def catalog_response(payload_id, fetched_at, *names, item_id=1):
    return response(
        payload_id,
        [{"id": item_id, "name": name} for name in names],
        fetched_at=fetched_at,
    )


def test_late_response_splits_version_and_rerun_is_idempotent(spark, store):
    store.table(ITEM_CATALOG).append(create_df(spark, ITEM_CATALOG, [item(1, "Given")]))
    on_time_responses = (
        catalog_response(1, "2024-01-10", "Axe"),
        catalog_response(2, "2024-01-14", "Passed over", "Axe"),
    )
    initial_version = (1, 1, "Given", at("00:00"), at("2024-01-10"))
    assert refresh_and_read_versions(store, *on_time_responses) == [
        initial_version,
        (1, 2, "Axe", at("2024-01-10"), None),
    ]

    late_response = catalog_response(3, "2024-01-12", "axe ")
    expected = [
        initial_version,
        (1, 2, "Axe", at("2024-01-10"), at("2024-01-12")),
        (1, 3, "axe ", at("2024-01-12"), at("2024-01-14")),
        (1, 4, "Axe", at("2024-01-14"), None),
    ]
    assert (
        refresh_and_read_versions(store, late_response)
        == refresh_and_read_versions(store, late_response, *on_time_responses)
        == expected
    )
    assert store.table(CATALOG_MENTIONS).read().count() == 3


def test_first_duplicate_entry_wins_only_in_earliest_response_for_item(store):
    assert refresh_and_read_versions(
        store, catalog_response(2, "2024-01-14", "First", "Last")
    ) == [(1, 1, "First", at("2024-01-14"), None)]
    assert refresh_and_read_versions(
        store, catalog_response(1, "2024-01-10", "Last")
    ) == [(1, 1, "Last", at("2024-01-10"), None)]


@pytest.mark.usefixtures("many_partitions")
def test_collapse_runs_across_partitions_matches_sequential_scan(spark):
    rng = random.Random(3)
    series = {
        1: [
            value
            for _ in range(40)
            for value in [rng.choice(["a", "b", None])] * rng.choice([1, 1, 2, 90])
        ],
        2: [None] * 500,
        3: ["a"],
    }
    rows = [
        (key, *pair, 7 if (key, pair[0]) == (1, 0) else None)
        for key in series
        for pair in enumerate(series[key])
    ]
    df = spark.createDataFrame(rows, "key int, turn int, value string, number int")
    runs_df = collapse_runs(df, ["key"], ["turn"], "value", "number")

    expected = []
    for key, items in series.items():
        starts = [
            next(run) for _, run in groupby(enumerate(items), key=lambda pair: pair[1])
        ]
        ends = [*(position for position, _ in starts[1:]), None]
        expected += [
            (key, *starts[n], n + (7 if key == 1 else 1), ends[n])
            for n in range(len(starts))
        ]
    assert (
        values(runs_df, "key", "turn", "value", "number", "next_run.turn") == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_joins_rows_to_version_valid_at_their_timestamp(spark):
    version_starts = enumerate(map(at, ["23:00", "10:00", "11:00", "11:00"]), start=1)
    versions = [
        {"item_id": 1, "version": version, "valid_from": ts, "name": f"v{version}"}
        for version, ts in version_starts
    ]
    rows = [
        *map(price, ["09:59", "10:00", "10:00", "11:00", "23:30", None]),
        price("10:00", 2),
    ]
    joined_df = with_item_version(
        create_df(spark, PRICES, rows), create_df(spark, CATALOG_VERSIONS, versions)
    )
    assert [name for *_, name in values(joined_df, "item_id", "ts", "name")] == [
        None,
        "v1",
        "v2",
        "v2",
        "v4",
        "v4",
        None,
    ]
