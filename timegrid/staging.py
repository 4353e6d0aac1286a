"""Materialize intermediate results as Parquet tables on shared storage, so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from itertools import chain
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from timegrid.session import work_folder

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark's default batches hold thousands of rows, which for text and packed array columns is a task's entire input.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "32",
    "parquet.page.size.row.check.min": "2",
}


class BucketSpec(NamedTuple):
    """Bucketing of a table into ``number`` buckets, so it can be grouped or joined on ``key`` without a shuffle.

    The DataFrames in ``further`` are appended in order. Each is requested only after the previous one is written.
    """

    key: str
    number: int
    further: Iterable[DataFrame] = ()


class StagingArea(Protocol):
    """A callable that materializes intermediate results."""

    def __call__(
        self, rows: DataFrame, *split_by: str, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Materialize ``rows`` and return a scan of the result. Filters on ``split_by`` get partition pruning."""


# The staging area that ``staged`` writes to while ``run_stages`` is executing a stage.
_ACTIVE_STAGING_AREA: ContextVar[StagingArea | None] = ContextVar(
    "stage_tables", default=None
)


def staged(
    rows: DataFrame, purpose: str, buckets: BucketSpec | None = None
) -> DataFrame:
    """Materialize ``rows`` as a table and return a scan of it. The table persists unless created within ``run_stages``."""
    staging_area = _ACTIVE_STAGING_AREA.get()
    return (
        staging_area(rows, buckets=buckets)
        if staging_area
        else _materialize(rows, work_folder(rows.sparkSession, purpose), (), buckets)
    )


def run_stages(
    rows: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]], purpose: str
) -> DataFrame:
    """Apply each stage to the materialized output of the previous one, and return the final output via ``staged``.

    A stage's temporary tables are deleted once its output is written, and that output once the next one is written.
    At most two outputs exist at a time. Only the final output remains on success, and none on failure.
    """
    spark = rows.sparkSession
    with ExitStack() as previous_output_stack:
        for stage_number, stage in enumerate(stages, start=1):
            with ExitStack() as current_output_stack, scratch_tables(
                spark
            ) as staging_area:
                stage_context = copy_context()
                stage_context.run(_ACTIVE_STAGING_AREA.set, staging_area)
                result_df = stage_context.run(stage, rows)
                if stage_number == len(stages):
                    return staged(result_df, purpose)
                rows = current_output_stack.enter_context(scratch_tables(spark))(
                    result_df
                )
                previous_output_stack.close()
                previous_output_stack.enter_context(current_output_stack.pop_all())
    return rows


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[StagingArea]:
    """Yield a ``StagingArea`` backed by a temporary directory that is deleted on exit."""
    scratch_dir = work_folder(spark, "scratch")
    try:
        yield lambda rows, *split_by, buckets=None: _materialize(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}", split_by, buckets
        )
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Parquet reads, Parquet writes and Arrow transfers in the block to a few megabytes of large rows per batch.

    An executor and each of its Python workers retain the memory allocated for their largest batch.
    """
    previous_conf = {name: spark.conf.get(name, None) for name in _SMALL_BATCH_CONF}
    try:
        for name, value in _SMALL_BATCH_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _materialize(
    rows: DataFrame, path: str, split_by: Sequence[str], buckets: BucketSpec | None
) -> DataFrame:
    if buckets is None:
        return _written(rows, path, *split_by)
    if split_by:
        raise ValueError("A table in buckets cannot be split into folders as well.")
    spark = rows.sparkSession
    table_name = f"timegrid_{uuid.uuid4().hex}"
    num_buckets = min(
        buckets.number, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    try:
        for chunk_df in chain([rows], buckets.further):
            with short_lived_shuffles(spark):
                writer = chunk_df.repartition(num_buckets, buckets.key).write.bucketBy(
                    num_buckets, buckets.key
                )
                writer.saveAsTable(
                    table_name, format="parquet", mode="append", path=path
                )
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog table. It is external, so its files and the returned scan survive the drop.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _written(rows: DataFrame, path: str, *split_by: str) -> DataFrame:
    with short_lived_shuffles(rows.sparkSession):
        rows.write.partitionBy(*split_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
