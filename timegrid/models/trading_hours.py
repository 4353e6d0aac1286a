"""Cluster items by the hours of the day in which they trade.

This is k-means with two changes that Spark ML does not offer. It is initialized from the optimal segmentation of the
day into ranges of peak hours, so the result is never worse than any such heuristic. It also sums profiles as
fixed-point integers, so the clusters do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timegrid.functions.prices import total_volume
from timegrid.functions.times import utc_hour_of_day
from timegrid.models.arrays import array_literal
from timegrid.schemas import TableSpec
from timegrid.session import checkpointed
from timegrid.sources.tables import create_literal_df

CLUSTER_PROFILES = TableSpec(
    "cluster_profiles",
    {"cluster": "int", "items": "bigint", "profile": "array<double>"},
    key=("cluster",),
)

HOURS = range(24)
# Every iteration lowers the sum of squared distances, so only rounding error could prevent convergence by this limit.
MAX_PASSES = 10_000
# Fixed-point scale for summing volume shares; the sum over eight billion items still fits in 64 bits.
_SHARE_UNITS = 2**30


class Clustering(NamedTuple):
    """Each item's ``peak_hour`` and ``cluster``, and each cluster's size and mean profile."""

    items: DataFrame
    profiles: DataFrame


class _ClusterStats(NamedTuple):
    """Statistics for the non-empty clusters of one assignment, and the number of reassigned items."""

    labels: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    moved: int

    @property
    def means(self) -> np.ndarray:
        return self.sums / self.sizes[:, None]


def compute_trading_profiles(prices: DataFrame, min_rows: int = 100) -> DataFrame:
    """Compute the volume share per UTC hour and the peak hour for items with at least ``min_rows`` traded rows."""
    hourly_volumes_sql = ", ".join(
        f"sum(if(hour = {hour}, volume, 0))" for hour in HOURS
    )
    return (
        prices.select(
            "item_id",
            utc_hour_of_day("ts").alias("hour"),
            total_volume().alias("volume"),
        )
        .filter("volume > 0")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("rows"),
            F.sum("volume").alias("total"),
            F.expr(f"array({hourly_volumes_sql}) AS volumes"),
        )
        .filter(F.col("rows") >= min_rows)
        .selectExpr(
            "item_id",
            "int(array_position(volumes, array_max(volumes)) - 1) AS peak_hour",
            "transform(volumes, volume -> volume / total) AS profile",
        )
    )


def cluster_items(
    prices: DataFrame,
    num_clusters: int = 4,
    min_rows: int = 100,
    tolerance: float = 0.005,
) -> Clustering:
    """Run k-means on the trading profiles until at most a ``tolerance`` fraction of items would change cluster."""
    profiles = checkpointed(compute_trading_profiles(prices, min_rows))
    assignment = F.col("peak_hour")
    stats = _aggregate_clusters(profiles, assignment, assignment)
    if stats.sizes.size:
        assignment = _nearest_centroid(_initial_centroids(stats, num_clusters))
        stats = _aggregate_clusters(profiles, assignment, assignment)
        for _ in range(MAX_PASSES):
            new_assignment = array_literal(stats.labels)[
                _nearest_centroid(stats.means)
            ].cast("int")
            new_stats = _aggregate_clusters(profiles, new_assignment, assignment)
            if new_stats.moved <= tolerance * stats.sizes.sum():
                break
            assignment, stats = new_assignment, new_stats
        else:
            raise ArithmeticError(
                f"The clusters did not settle within {MAX_PASSES} passes."
            )

    centroid_rows = [
        {"cluster": label, "items": size, "profile": mean}
        for label, size, mean in zip(
            stats.labels.tolist(),
            stats.sizes.tolist(),
            stats.means.tolist(),
            strict=True,
        )
    ]
    return Clustering(
        profiles.select("item_id", "peak_hour", assignment.alias("cluster")),
        create_literal_df(prices.sparkSession, CLUSTER_PROFILES.columns, centroid_rows),
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to ``profile``, breaking ties by lowest index."""

    def squared_distance(centroid: Column) -> Column:
        differences = F.zip_with("profile", centroid, lambda share, mean: share - mean)
        return F.aggregate(
            differences,
            F.lit(0.0),
            lambda acc, difference: acc + difference * difference,
        )

    distances = F.transform(
        array_literal(centroids),
        lambda centroid, i: F.struct(squared_distance(centroid), i.alias("at")),
    )
    return F.array_min(distances)["at"]


def _aggregate_clusters(
    profiles: DataFrame, label: Column, previous_label: Column
) -> _ClusterStats:
    sums_sql = ", ".join(
        f"sum(bigint(profile[{hour}] * {_SHARE_UNITS})) / {_SHARE_UNITS}"
        for hour in HOURS
    )
    rows = sorted(
        profiles.select(
            "profile", label.alias("label"), previous_label.alias("previous")
        )
        .groupBy("label")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"array({sums_sql}) AS sums"),
            F.expr("count_if(label <> previous) AS moved"),
        )
        .collect()
    )
    return _ClusterStats(
        np.array([row.label for row in rows], dtype=int),
        np.array([row.size for row in rows], dtype=int),
        np.array([row.sums for row in rows]).reshape(-1, len(HOURS)),
        sum(row.moved for row in rows),
    )


def _initial_centroids(peak_hour_stats: _ClusterStats, num_clusters: int) -> np.ndarray:
    """Return the centroids of the lowest-cost circular split of peak hours into at most ``num_clusters`` segments."""
    num_hours = len(peak_hour_stats.sizes)
    cum_sizes = np.cumsum([0, *peak_hour_stats.sizes, *peak_hour_stats.sizes])
    cum_sums = np.cumsum(
        [np.zeros(len(HOURS)), *peak_hour_stats.sums, *peak_hour_stats.sums], axis=0
    )
    # The k-means cost of a segmentation is a constant minus the sum of its segments' scores.
    segment_scores = {
        (start, end): np.square(cum_sums[end] - cum_sums[start]).sum()
        / (cum_sizes[end] - cum_sizes[start])
        for start in range(num_hours)
        for end in range(start + 1, start + num_hours + 1)
    }
    segmentations = (
        list(pairwise([*cuts, cuts[0] + num_hours]))
        for cuts in combinations(range(num_hours), min(num_clusters, num_hours))
    )
    best = max(
        segmentations,
        key=lambda segments: sum(segment_scores[segment] for segment in segments),
    )
    return np.array(
        [
            (cum_sums[end] - cum_sums[start]) / (cum_sizes[end] - cum_sizes[start])
            for start, end in best
        ]
    )
