"""Forecast each item's traded volume one hour ahead.

One linear model for all items predicts ``ln(1 + volume)`` from the item's own history: recent lags, its recent and
long-run means, and its hour-of-day seasonality. All features use only past data, so there is no target leakage.
"""

from __future__ import annotations

import logging
import math
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timegrid.functions.prices import total_volume
from timegrid.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    ensure_utc,
    to_timestamp_column,
    step_number,
    step_start,
)
from timegrid.session import cached, checkpointed

log = logging.getLogger(__name__)

FEATURES = (
    "last_hour",
    "last_3_hours",
    "last_12_hours",
    "last_day",
    "last_3_days",
    "level",
    "daily_pattern",
    "last_hour_pattern",
    "level_sin",
    "level_cos",
    "is_first_hour",
    "youth",
    "young_level",
)
# The constant baseline is fitted to this many hours before the forecasts begin.
BASELINE_HOURS = 240


class ForecastErrors(NamedTuple):
    """Mean squared error of ``ln(1 + volume)`` for the model and two baselines; None if there are no forecasts."""

    model: float | None
    previous_hour: float | None
    item_constant: float | None


class Forecast(NamedTuple):
    """Actual and predicted volume per item and hour, the error metrics, and the number of item-hours trained on."""

    volumes: DataFrame
    errors: ForecastErrors
    training_hours: int


def forecast_volumes(
    prices: DataFrame, start: datetime, horizon: timedelta = 2 * DAY
) -> Forecast:
    """Train on all hours before the hour-aligned ``start``, then predict each hour of ``horizon`` one step ahead.

    Every item with a row before ``start`` is forecast.
    """
    with cached(
        _with_features(_aggregate_hourly_volumes(prices, ensure_utc(start), horizon))
    ) as features:
        training = features.filter("ahead < 0")
        predicted = _fit_model(training)
        training_hours = training.count()
        forecasts = checkpointed(
            features.filter("ahead >= 0").select(
                "item_id",
                "hour",
                "volume",
                "actual",
                "last_hour",
                "constant",
                predicted.alias("predicted"),
            )
        )
    mse_exprs = (
        f"avg(pow({column} - actual, 2))"
        for column in ("predicted", "last_hour", "constant")
    )
    errors = ForecastErrors(*forecasts.selectExpr(*mse_exprs).first())
    log.info("Forecast the hourly volumes: %s", errors)
    volumes = forecasts.withColumn("hour", step_start("hour", HOUR)).selectExpr(
        "item_id",
        "hour",
        "volume AS actual_volume",
        "expm1(predicted) AS predicted_volume",
    )
    return Forecast(volumes, errors, training_hours)


def _aggregate_hourly_volumes(
    prices: DataFrame, start: datetime, horizon: timedelta
) -> DataFrame:
    """Return zero-filled hourly volumes from each item's first hour on. ``ahead`` is the hour offset from ``start``."""
    start_hour = (start - EPOCH) // HOUR
    end_hour = start_hour + horizon // HOUR
    item_window = Window.partitionBy("item_id").orderBy("traded_hour")
    return (
        prices.filter(F.col("ts") < to_timestamp_column(start + horizon))
        .groupBy("item_id", step_number("ts", HOUR).alias("traded_hour"))
        .agg(F.sum(total_volume()).alias("traded"))
        .withColumns(
            {
                "first_hour": F.min("traded_hour").over(item_window),
                "next_hour": F.lead("traded_hour", 1, end_hour).over(item_window),
            }
        )
        .filter(f"first_hour < {start_hour}")
        .selectExpr("*", "explode(sequence(traded_hour, next_hour - 1)) AS hour")
        .selectExpr(
            "item_id",
            "hour",
            f"hour - {start_hour} AS ahead",
            "if(hour = traded_hour, greatest(traded, 0), 0) AS volume",
            "log1p(volume) AS actual",
        )
    )


def _with_features(hourly_volumes: DataFrame) -> DataFrame:
    item_window = Window.partitionBy("item_id").orderBy("hour")
    history_window = item_window.rowsBetween(Window.unboundedPreceding, -1)
    same_hour_window = Window.partitionBy("item_id", F.expr("hour % 24")).orderBy(
        "hour"
    )
    same_hour_window = same_hour_window.rowsBetween(Window.unboundedPreceding, -1)

    def rolling_mean(num_hours: int) -> Column:
        return (
            F.col("past_sum") - F.lag("past_sum", num_hours, 0.0).over(item_window)
        ) / F.expr(f"least(age, {num_hours})")

    baseline_term = F.expr(
        f"if(ahead BETWEEN -{BASELINE_HOURS} AND -1, actual / {BASELINE_HOURS}, 0)"
    )
    # An hour-of-day mean over only a few days is noisy, so shrink it toward the item's long-run mean.
    seasonality_sql = (
        "coalesce(same_hour_sum - same_hour_days * level, 0) / (same_hour_days + 4)"
    )
    return (
        hourly_volumes.withColumns(
            {
                "same_hour_sum": F.sum("actual").over(same_hour_window),
                "same_hour_days": F.count("*").over(same_hour_window),
            }
        )
        .withColumns(
            {
                "age": F.greatest(F.count("*").over(history_window), F.lit(1)),
                "past_sum": F.coalesce(
                    F.sum("actual").over(history_window), F.lit(0.0)
                ),
                "constant": F.sum(baseline_term).over(history_window),
            }
        )
        .selectExpr(
            "*", "past_sum / age AS level", f"{seasonality_sql} AS daily_pattern"
        )
        .withColumns(
            {
                "last_hour": F.lag("actual", 1, 0.0).over(item_window),
                "last_3_hours": rolling_mean(3),
                "last_12_hours": rolling_mean(12),
                "last_day": rolling_mean(24),
                "last_3_days": rolling_mean(72),
                "last_hour_pattern": F.lag("daily_pattern", 1, 0.0).over(item_window),
                "level_sin": F.expr("sqrt(level) * sin(hour % 24 * pi() / 12)"),
                "level_cos": F.expr("sqrt(level) * cos(hour % 24 * pi() / 12)"),
                # An item's history always starts with a trade, which biases its level upward early on.
                "is_first_hour": F.lag("hour")
                .over(item_window)
                .isNull()
                .cast("double"),
                "youth": F.expr("1 / age"),
                "young_level": F.expr("level / age"),
            }
        )
        .select("item_id", "hour", "ahead", "volume", "actual", "constant", *FEATURES)
    )


def _fit_model(training: DataFrame) -> Column:
    """Fit the model and return its prediction expression. Fall back to ``level`` if no row has positive volume."""
    if training.filter("actual > 0").isEmpty():
        return F.col("level")
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(training)
    model = LinearRegression(labelCol="actual", solver="normal", regParam=1e-4).fit(
        assembled
    )
    # Round to four decimals for reproducibility: the trailing digits depend on the order partitions are summed in.
    terms = " + ".join(
        f"{weight:.4f}D * {name}"
        for name, weight in zip(FEATURES, model.coefficients, strict=True)
    )
    return F.expr(
        f"least(greatest({model.intercept:.4f}D + {terms}, 0D), {math.log(2**63)}D)"
    )
