"""Collect DataFrame metrics during an existing action to avoid an extra pass."""

from __future__ import annotations

from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# The low 33 bits of the ID are the row index within a partition, so only the first row emits the partition ID.
_PARTITION_MARKER = f"if(monotonically_increasing_id() % {1 << 33} = 0, spark_partition_id(), NULL) AS _signature"


class ObservedMetrics:
    """Named aggregates observed on a DataFrame. Run an action that reads all of ``rows``, then call ``result``.

    The aggregates are collected in accumulators, which double-count when Spark reruns a task after losing an executor.
    To detect this, each task also records its partition ID. If an ID appears twice, the aggregates are recomputed in
    a separate pass.
    """

    def __init__(self, df: DataFrame, *aggregates: Column) -> None:
        self._observation = Observation()
        self._unobserved = df
        self._aggregates = aggregates
        marked_df = df.selectExpr("*", _PARTITION_MARKER)
        partition_ids = F.collect_list("_signature").alias("_signatures")
        self.rows = marked_df.observe(
            self._observation, *aggregates, partition_ids
        ).drop("_signature")

    def result(self) -> dict[str, Any]:
        """Return the exact aggregates by name, blocking until an action on ``rows`` has completed."""
        try:
            metrics = dict(self._observation.get)
        except Py4JJavaError:
            # Adaptive query execution prunes an empty stage from the plan, along with its observed metrics.
            return self._counted_apart()
        partition_ids = metrics.pop("_signatures")
        return (
            metrics
            if len(set(partition_ids)) == len(partition_ids)
            else self._counted_apart()
        )

    def _counted_apart(self) -> dict[str, Any]:
        return self._unobserved.agg(*self._aggregates).first().asDict()
