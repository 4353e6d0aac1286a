"""Test that approximate reports stay within their documented error bounds."""

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_sql
from timegrid.analytics import sketches
from timegrid.plans import market, monitoring, monitoring_sql, streams, streams_sql


def assert_ranks_within(estimates_df, observations, quantiles, tolerance):
    """Assert that each estimated quantile is an observed value with a rank error of at most ``tolerance``.

    ``observations`` has ``key`` and ``value`` columns. The first two columns of ``estimates_df`` must be the key and
    its value count.
    """
    groups = {
        key: group["value"].to_numpy()
        for key, group in observations.to_pandas().groupby("key")
    }
    rows = estimates_df.collect()
    assert {row[0]: row[1] for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for row in rows:
        group = groups[row[0]]
        for name, quantile in quantiles.items():
            assert row[name] in group
            assert (
                np.mean(group < row[name]) - tolerance
                <= quantile
                <= np.mean(group <= row[name]) + tolerance
            )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            monitoring.approx_active_items,
            monitoring_sql.EXACT_ACTIVE_ITEMS,
            id="active_items",
        ),
        pytest.param(
            streams.stream_interval_counts,
            streams_sql.EXACT_INTERVAL_COUNTS,
            id="interval_counts",
        ),
        pytest.param(
            streams.stream_daily_deliveries,
            streams_sql.EXACT_DAILY_DELIVERIES,
            id="daily_deliveries",
        ),
    ],
)
def test_distinct_counts_are_within_five_percent_and_other_columns_are_exact(
    spark, sample_dir, query, statement
):
    approx = query(spark, sample_dir).toArrow()
    exact = run_sql(sample_dir, statement)
    assert_same_rows(
        approx.drop_columns("unique_items"), exact.drop_columns("unique_items")
    )
    sort_keys = [(name, "ascending") for name in exact.column_names[:2]]
    np.testing.assert_allclose(
        approx.sort_by(sort_keys)["unique_items"],
        exact.sort_by(sort_keys)["unique_items"],
        rtol=0.05,
    )


def test_hourly_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    prices_df = spark.range(400_000).selectExpr(
        "id % 150000 AS item_id", "timestamp_seconds(id div 100000 * 3600) AS ts"
    )
    sketches_df = sketches.hourly_item_sketches(prices_df)
    assert (
        sketches_df.selectExpr("max(length(items))").first()[0]
        <= 2**sketches.ITEM_SKETCH_PRECISION + 64
    )
    for row in sketches.active_items(sketches_df).collect():
        assert row.unique_items == pytest.approx(
            100_000 if row.grain == "hour" else 150_000, rel=0.05
        )


def test_spread_quantiles(spark, sample_dir):
    spreads_sql = "SELECT item_id AS key, avg_high_price - avg_low_price AS value FROM prices WHERE value IS NOT NULL"
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates_df = market.approx_spread_quantiles(spark, sample_dir)
    assert_ranks_within(estimates_df, run_sql(sample_dir, spreads_sql), quantiles, 0.01)


def test_arrival_lag_quantiles(spark, sample_dir):
    lags = run_sql(
        sample_dir,
        """SELECT collector_name AS key, (epoch_us(received_at) - epoch_us(ts)) / 60e6 AS value
           FROM price_feed WHERE ts IS NOT NULL""",
    )
    estimates_df = monitoring.approx_arrival_lag(spark, sample_dir)
    assert_ranks_within(
        estimates_df, lags, {"p50": 0.5, "p90": 0.9, "p99": 0.99}, 0.005
    )
    assert estimates_df.groupBy().sum("over_15_minutes").first()[0] == np.sum(
        lags["value"].to_numpy() > 15
    )
