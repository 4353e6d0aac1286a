"""Test the generic DataFrame operators against expected results built in plain Python."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import at, collector_event, create_df, values
from timegrid.functions.times import MINUTE, SECOND
from timegrid.operators.components import connected_components
from timegrid.operators.grid import Grid
from timegrid.operators.keyed import (
    first_per_key,
    last_per_key,
    salted_join,
    upsert,
    with_serial_number,
)
from timegrid.operators.scans import with_nearest_non_null
from timegrid.schemas import COLLECTOR_EVENTS


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = spark.sql(
        "VALUES (1, 2, 'b'), (1, 1, NULL), (1, 1, NULL), (NULL, 5, 'c') AS t(key, turn, value)"
    )
    assert values(first_per_key(df, ["key"], ["turn"])) == [
        (None, 5, "c"),
        (1, 1, None),
    ]
    assert values(last_per_key(df, ["key"], ["turn"])) == [(None, 5, "c"), (1, 2, "b")]


def test_upsert_overwrites_existing_values_with_nulls(spark):
    existing_df = spark.sql("VALUES (1, 'old'), (2, 'old') AS t(key, value)")
    updates_df = spark.sql("VALUES (2, NULL), (3, 'new') AS t(key, value)")
    assert values(upsert(existing_df, updates_df, ["key"])) == [
        (1, "old"),
        (2, None),
        (3, "new"),
    ]


def test_salted_join_matches_plain_join(spark):
    skewed_df = spark.range(500).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 7, 6)) AS key"
    )
    lookup_df = spark.range(4).selectExpr("id AS key", "id * 10 AS value")
    assert values(salted_join(skewed_df, lookup_df, ["key"], "id")) == values(
        skewed_df.join(lookup_df, "key")
    )


def test_serial_numbers_are_distinct_dense_and_independent_of_partitioning(spark):
    numbered_rows = values(
        with_serial_number(spark.range(5000), ["id"], "number", lanes=16)
    )
    numbers = {number for _, number in numbered_rows}
    assert len(numbers) == 5000 and min(numbers) == 0 and max(numbers) < 6000
    assert (
        values(
            with_serial_number(
                spark.range(5000, numPartitions=3), ["id"], "number", lanes=16
            )
        )
        == numbered_rows
    )


def test_grid_slot_lookup_handles_unaligned_timestamps(spark):
    grid = Grid(at("10:02"), at("10:13"))
    assert values(grid.times(spark, "time")) == [
        (at("10:02"),),
        (at("10:07"),),
        (at("10:12"),),
    ]
    timestamps_df = spark.createDataFrame(
        pa.table({"time": [at("10:01"), at("10:07"), at("10:07") + SECOND]})
    )
    actual = values(
        timestamps_df,
        grid.slot_of("time"),
        grid.first_slot_from("time"),
        grid.holds("time"),
    )
    assert actual == [(-1, 0, False), (1, 1, True), (1, 2, False)]
    assert Grid(at("10:00"), at("09:59")).size == 0


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.usefixtures("many_partitions")
def test_nearest_non_null_fills_across_partitions_but_not_keys(spark, backward):
    rng = random.Random(3)
    events = [
        collector_event(
            event_id,
            "save",
            at("10:00") + rng.randrange(90) * MINUTE,
            rng.choice("ab"),
            run_id=run_id,
        )
        for event_id, run_id in enumerate(rng.choices([None] * 20 + [1, 2, 3], k=300))
    ]
    expected, last_run_ids = {}, {}
    for row in sorted(
        events, key=lambda row: (row["occurred_at"], row["event_id"]), reverse=backward
    ):
        expected[row["event_id"]] = last_run_ids.get(row["collector_name"])
        if row["run_id"]:
            last_run_ids[row["collector_name"]] = row["run_id"]

    events_df = create_df(spark, COLLECTOR_EVENTS, events)
    order_cols = ["occurred_at", "event_id"]
    filled_df = with_nearest_non_null(
        events_df, "carried", F.col("run_id"), ["collector_name"], order_cols, backward
    )
    assert dict(values(filled_df, "event_id", "carried")) == expected


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(5).sample(range(-20, 20), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2**62, leaf) for leaf in range(100, 160)),
        (50, 51),
        (51, 52),
        (52, 50),
    ]
    edges += [(52, 50), (70, 70), (None, 71)]
    edge_table = pa.table(dict(zip("ab", zip(*edges, strict=True), strict=True)))
    components = [path_nodes, [*range(100, 160), 2**62], [50, 51, 52]]
    expected = {node: min(component) for component in components for node in component}
    assert values(connected_components(spark.createDataFrame(edge_table))) == sorted(
        expected.items()
    )
