"""Validate the models against reference implementations, synthetic patterns and held-out data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import write_table_file, at, create_df, price, values
from tests.comparison import assert_same_rows, run_sql
from timegrid.functions.times import (
    DAY,
    HOUR,
    SLOT,
    to_timestamp_column,
    floor_datetime,
)
from timegrid.jobs.history import get_time_range
from timegrid.models import trading_hours
from timegrid.models.comovement import find_comoving_groups
from timegrid.models.error_categories import learn_categories
from timegrid.models.gap_suspicion import score_gaps
from timegrid.models.price_index import TILE_HOURS, price_index
from timegrid.models.trading_hours import cluster_items
from timegrid.models.volume_forecast import forecast_volumes
from timegrid.operators.grid import Grid
from timegrid.plans.defaults import AS_OF
from timegrid.plans.learning import suspicious_gap_scores
from timegrid.plans.learning_sql import COMOVING_ITEM_GROUPS
from timegrid.plans.shared_sql import VOLUME
from timegrid.schemas import COLLECTION_ERRORS, DATA_GAPS, PRICES
from timegrid.sources.tables import DataFolder

MIDNIGHT = at("00:00")
FORECAST_START = AS_OF - 2 * DAY


@pytest.fixture(scope="module")
def sample_prices(spark, sample_dir):
    return DataFolder(spark, sample_dir).read(PRICES)


@pytest.fixture(scope="module")
def forecast(sample_prices):
    return forecast_volumes(sample_prices, FORECAST_START)


@pytest.mark.parametrize("tile_hours", [TILE_HOURS, 3])
def test_price_index_matches_least_squares_over_connected_hours(spark, tile_hours):
    rng = random.Random(1)
    item_hours = [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 0),
        (2, 3),
        (3, 3),
        (3, 5),
        (4, 5),
    ]
    connected_prices = {
        item_hour: rng.randrange(1, 10 ** (item_hour[0] + 2))
        for item_hour in item_hours
    }
    rows = [
        price(MIDNIGHT + hour * HOUR, item_id, high)
        for (item_id, hour), high in connected_prices.items()
    ]
    disconnected_rows = [
        price("04:00", 8),
        price("07:00", 8),
        price("04:00", 0, high=0),
        price("07:00", 1, high=None),
    ]

    hours = [0, 1, 2, 3, 5]
    design_matrix = [
        [*np.equal(item_id, range(5)), *np.equal(hour, hours[1:])]
        for item_id, hour in item_hours
    ]
    solution, *_ = np.linalg.lstsq(
        np.array(design_matrix, dtype=float), np.log(list(connected_prices.values()))
    )
    index_rows = values(
        price_index(create_df(spark, PRICES, rows + disconnected_rows), tile_hours)
    )
    assert [(hour, item_count) for hour, item_count, _ in index_rows] == [
        (MIDNIGHT + hour * HOUR, item_count)
        for hour, item_count in zip(hours, [2, 2, 1, 3, 2], strict=True)
    ]
    assert [level for *_, level in index_rows] == pytest.approx(
        [100, *(100 * np.exp(solution[5:]))], rel=1e-9
    )


def test_price_index_residuals_sum_to_zero_per_hour(sample_prices, sample_dir):
    observed = run_sql(
        sample_dir,
        """SELECT item_id, date_trunc('hour', ts) AS hour, ln(avg(avg_high_price)) AS log_price
           FROM prices WHERE avg_high_price > 0 GROUP BY ALL""",
    ).to_pandas()
    index_by_hour = dict(values(price_index(sample_prices), "hour", "price_index"))
    adjusted = observed.log_price - np.log(observed.hour.map(index_by_hour))
    residuals = adjusted - adjusted.groupby(observed.item_id).transform("mean")
    assert (
        residuals.notna().all()
        and residuals.groupby(observed.hour).sum().abs().max() < 1e-9
    )


def test_comoving_groups_are_independent_of_block_size(sample_prices, sample_dir):
    groups_df = find_comoving_groups(sample_prices, block_size=7, slice_size=3)
    assert_same_rows(groups_df.toArrow(), run_sql(sample_dir, COMOVING_ITEM_GROUPS))


def test_comoving_groups_are_transitive_and_ignore_constant_returns(spark):
    random_walk = np.exp(np.cumsum(np.random.default_rng(0).normal(0, 0.05, 120)))

    def make_series(item_id, hours, price_fn):
        return [
            price(MIDNIGHT + hour * HOUR, item_id, int(price_fn(hour)))
            for hour in hours
        ]

    rows = [
        *make_series(5, range(49), lambda hour: 1e6 * random_walk[hour]),
        *make_series(7, range(120), lambda hour: 1e9 * random_walk[hour]),
        *make_series(3, range(70, 120), lambda hour: 1e4 * random_walk[hour]),
        *make_series(4, range(48), lambda hour: 1e6 * random_walk[hour]),
        *make_series(6, range(120), lambda hour: 1e6 / random_walk[hour]),
        # Both prices double every hour where the series overlap, so their returns vary only outside the overlap.
        *make_series(8, range(200, 252), lambda hour: 2 ** max(hour - 201, 0)),
        *make_series(9, range(201, 253), lambda hour: 3 * 2 ** min(hour - 201, 50)),
    ]
    assert values(
        find_comoving_groups(create_df(spark, PRICES, rows), block_size=2)
    ) == [(3, 3, 3), (5, 3, 3), (7, 3, 3)]


def test_trading_clusters_beat_six_hour_baseline_converge_and_ignore_partitioning(
    sample_prices, sample_dir
):
    volumes = run_sql(
        sample_dir,
        f"""SELECT item_id, hour(ts) AS hour, sum({VOLUME})::DOUBLE AS volume FROM prices WHERE {VOLUME} > 0
            GROUP BY item_id, hour QUALIFY sum(count(*)) OVER (PARTITION BY item_id) >= 100""",
    )
    hourly_volumes = (
        volumes.to_pandas()
        .pivot(index="item_id", columns="hour", values="volume")
        .fillna(0)
    )
    profiles = hourly_volumes.div(hourly_volumes.sum(axis=1), axis=0)
    clustering = cluster_items(sample_prices)
    items = clustering.items.toPandas().set_index("item_id").sort_index()

    def compute_inertia(labels):
        return (
            np.square(profiles - profiles.groupby(labels).transform("mean"))
            .to_numpy()
            .sum()
        )

    assert items.peak_hour.to_dict() == profiles.idxmax(axis=1).to_dict()
    assert compute_inertia(items.cluster) <= compute_inertia(items.peak_hour // 6)
    centroids = profiles.groupby(items.cluster).mean()
    nearest = centroids.index[
        np.square(profiles.to_numpy()[:, None] - centroids.to_numpy())
        .sum(axis=2)
        .argmin(axis=1)
    ]
    assert np.mean(nearest == items.cluster) >= 0.98
    np.testing.assert_allclose(
        [profile for *_, profile in values(clustering.profiles)], centroids, atol=1e-8
    )
    assert values(cluster_items(sample_prices.repartition(5)).items) == values(
        clustering.items
    )


def test_clustering_handles_fewer_peak_hours_than_clusters(spark):
    rows = [
        price("03:00", 1),
        price("03:00", 2),
        price("15:00", 2),
        price("20:00", 3),
        price("21:00", 4, volume=0),
    ]
    clustering = cluster_items(create_df(spark, PRICES, rows), min_rows=1)
    assert values(clustering.items) == [(1, 3, 0), (2, 3, 0), (3, 20, 1)]


def test_forecast_covers_every_item_and_hour_and_beats_both_baselines(
    forecast, sample_dir
):
    hourly_volumes = run_sql(
        sample_dir,
        f"SELECT item_id, date_trunc('hour', ts) AS hour, sum({VOLUME})::BIGINT AS volume FROM prices GROUP BY ALL",
    )
    hours = pd.date_range(FORECAST_START - 240 * HOUR, periods=288, freq="h")
    volumes = (
        hourly_volumes.to_pandas()
        .pivot(index="item_id", columns="hour", values="volume")
        .reindex(columns=hours)
    )
    volumes = volumes[volumes.iloc[:, :240].notna().any(axis=1)].fillna(0).to_numpy()
    *_, actual, predicted = (
        np.reshape(column, (-1, 48))
        for column in zip(*values(forecast.volumes), strict=True)
    )
    assert (
        np.array_equal(actual, volumes[:, 240:])
        and np.isfinite(predicted).all()
        and predicted.min() >= 0
    )

    log_volumes = np.log1p(volumes)
    predictions = (
        np.log1p(predicted),
        log_volumes[:, 239:-1],
        log_volumes[:, :240].mean(axis=1, keepdims=True),
    )
    errors = [
        np.mean(np.square(prediction - log_volumes[:, 240:]))
        for prediction in predictions
    ]
    assert list(forecast.errors) == pytest.approx(errors)
    assert errors[0] <= 0.95 * min(errors[1:])


def test_forecast_has_no_lookahead_leakage(sample_prices, forecast):
    cutoff = FORECAST_START + 5 * HOUR
    truncated_forecast = forecast_volumes(
        sample_prices.where(F.col("ts") < to_timestamp_column(cutoff)).repartition(3),
        FORECAST_START,
    )
    predictions = [
        values(
            result.volumes.where(F.col("hour") <= to_timestamp_column(cutoff)),
            "item_id",
            "hour",
            "predicted_volume",
        )
        for result in (forecast, truncated_forecast)
    ]
    assert predictions[0] == predictions[1]


def test_error_model_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample_dir
):
    errors_df = DataFolder(spark, sample_dir).read(COLLECTION_ERRORS)
    train_before = AS_OF - 3 * DAY
    trained = learn_categories(errors_df, train_before)
    test_rows = values(
        trained.errors.where("split = 'test'"), "error_category", "predicted_category"
    )
    assert np.mean(
        [label == prediction for label, prediction in test_rows]
    ) == pytest.approx(trained.accuracy.model)
    assert trained.accuracy.model >= 0.85 > trained.accuracy.keyword_rules

    label = F.when(
        F.col("error_timestamp") < to_timestamp_column(train_before),
        F.col("error_category"),
    ).otherwise("API")
    altered_df = errors_df.withColumns(
        {
            "error_category": label,
            "error_message": F.expr("upper(nullif(error_message, ''))"),
        }
    )
    retrained = learn_categories(altered_df.repartition(3), train_before)
    expected, actual = (
        values(result.errors, "error_id", "predicted_category")
        for result in (trained, retrained)
    )
    assert expected == actual


def test_missing_busy_hour_scores_higher_than_overnight_gaps(spark):
    grid = Grid(MIDNIGHT, MIDNIGHT + 10 * DAY)
    rng = random.Random(2)
    slots = [grid.start + i * SLOT for i in range(grid.size)]
    gap_start = MIDNIGHT + 4 * DAY + 12 * HOUR
    daytime_rows = [
        price(ts, 1)
        for ts in slots
        if 8 <= ts.hour < 20 and not gap_start <= ts < gap_start + HOUR
    ]
    sparse_rows = [price(ts, 2) for ts in rng.sample(slots, 15)]
    known_gaps_df = create_df(
        spark,
        DATA_GAPS,
        [{"item_id": 1, "gap_start": gap_start, "gap_end": gap_start + HOUR}],
    )

    scores_df = score_gaps(
        create_df(spark, PRICES, [*daytime_rows, *sparse_rows, price("00:01", 3)]),
        known_gaps_df,
        grid,
    )
    likely_lost_df = scores_df.where("loss_probability > 0.5")
    assert values(
        likely_lost_df, "item_id", "gap_start", "item_rank", "registered"
    ) == [(1, gap_start, 1, True)]
    assert likely_lost_df.first().expected_records == pytest.approx(10.5, abs=1)


def test_short_gap_is_flagged_during_market_wide_outage(spark):
    grid = Grid(MIDNIGHT, MIDNIGHT + DAY)
    outage_ts = at("12:00")
    slots = [grid.start + i * SLOT for i in range(grid.size)]
    rows = [
        price(ts, item_id) for ts in slots for item_id in range(12) if ts != outage_ts
    ]
    rows.remove(price("15:00", 1))
    scores_df = score_gaps(
        create_df(spark, PRICES, rows), create_df(spark, DATA_GAPS, []), grid
    ).where("item_id = 1")
    actual = values(
        scores_df, "gap_start", "outage_intervals", F.col("loss_probability") > 0.5
    )
    assert actual == [(outage_ts, 1, True), (at("15:00"), 0, False)]


def test_gap_scores_identify_lost_archive_writes(spark, sample_dir):
    archive_df, spool_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("price_archive", "archive_spool")
    )
    min_ts, max_ts = get_time_range(archive_df)
    scores = score_gaps(
        archive_df,
        create_df(spark, DATA_GAPS, []),
        Grid(floor_datetime(min_ts, DAY), max_ts),
    ).toPandas()
    lost = (
        spool_df.select(*PRICES.key)
        .dropna()
        .subtract(archive_df.select(*PRICES.key))
        .toPandas()
        .sort_values("ts")
    )
    lost = pd.merge_asof(
        lost,
        scores.sort_values("gap_start"),
        left_on="ts",
        right_on="gap_start",
        by="item_id",
    )
    lost_per_gap = (
        lost[lost.ts < lost.gap_end]
        .groupby(["item_id", "gap_start"])
        .size()
        .rename("lost")
    )
    gaps = scores.join(lost_per_gap, on=["item_id", "gap_start"]).fillna({"lost": 0})

    flagged_gaps = gaps[gaps.loss_probability > 0.5]
    longest_gaps = gaps.nlargest(len(flagged_gaps), "missing_intervals")
    assert len(flagged_gaps) < 0.05 * len(gaps) and (flagged_gaps.lost > 0).mean() > 0.8
    assert flagged_gaps.lost.sum() > max(0.8 * gaps.lost.sum(), longest_gaps.lost.sum())


def test_models_use_full_sixty_day_history(spark, tmp_path):
    start = AS_OF - 60 * DAY
    rows = [
        price(start + slot * SLOT)
        for slot in range(3, 60 * 288 + 1)
        if not 1000 <= slot < 1101
    ]
    write_table_file(tmp_path, PRICES, rows)
    write_table_file(tmp_path, DATA_GAPS, [])
    scores_df = suspicious_gap_scores(spark, str(tmp_path))
    assert values(
        scores_df, "item_rank", "gap_start", "missing_intervals", F.col("suspicion") > 0
    ) == [
        (1, start + 1000 * SLOT, 101, True),
        (2, start, 3, False),
    ]
    assert (
        forecast_volumes(create_df(spark, PRICES, rows), FORECAST_START).training_hours
        == 58 * 24
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(trading_hours, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        cluster_items(
            create_df(spark, PRICES, [price("03:00")]), min_rows=1, tolerance=-1
        )
