"""Ordered scans over skewed keys whose rows may not fit in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timegrid.session import checkpointed


def with_nearest_non_null(
    df: DataFrame,
    output_col: str,
    value: Column,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    backward: bool = False,
) -> DataFrame:
    """Add ``output_col``, holding the nearest non-null ``value`` from the preceding rows with the same key.

    With ``backward``, the following rows are used instead. ``order_cols`` must have no nulls and no ties within a key.

    A window partitioned by key would send a hot key to a single task, and one partitioned by time period would do the
    same with a burst of rows. Instead, rows are split into range partitions of similar size that are scanned
    independently, and only one summary row per key and range is propagated between them.
    """
    sort_func, agg_func = (
        (F.desc_nulls_first, F.min_by) if backward else (F.asc_nulls_first, F.max_by)
    )
    # Range boundaries are sampled, so checkpoint to keep them stable across both uses.
    partitioned_df = checkpointed(
        df.repartitionByRange(*key_cols, *order_cols).withColumns(
            {"_range": F.spark_partition_id(), "_value": value}
        )
    )

    def previous_non_null(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*map(sort_func, sort_cols))
        return F.last("_value", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Each range's seed row has null order columns, so it sorts first and supplies the value from preceding ranges.
    seed_df = (
        partitioned_df.groupBy(*key_cols, "_range")
        .agg(
            agg_func(
                "_value", F.when(F.isnotnull("_value"), F.struct(*order_cols))
            ).alias("_value")
        )
        .withColumn("_value", previous_non_null(key_cols, ["_range"]))
    )
    return (
        partitioned_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumn(output_col, previous_non_null([*key_cols, "_range"], order_cols))
        .filter(F.isnotnull(order_cols[0]))
        .drop("_range", "_value")
    )


def collapse_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    run_number_col: str,
) -> DataFrame:
    """Keep the first row of each run of consecutive equal ``value_col`` values per key, using null-safe equality.

    The int column ``run_number_col`` numbers each key's runs, starting from its value in the key's first row, or from
    1 if that is null. ``next_run`` is a struct of the ``order_cols`` of the next run's first row. ``order_cols`` must
    have no ties within a key. As in ``with_nearest_non_null``, range partitions are scanned independently, and only
    one summary row per key and range is propagated between them.
    """
    range_key_cols = [*key_cols, "_range"]
    sort_key = F.struct(*order_cols)
    range_window = Window.partitionBy(*range_key_cols).orderBy(*order_cols)
    key_window = Window.partitionBy(*key_cols).orderBy("_range")
    flag_exprs = {
        "_is_first": F.row_number().over(range_window) == 1,
        "_changes": ~F.col(value_col).eqNullSafe(F.lag(value_col).over(range_window))
        & (F.row_number().over(range_window) > 1),
        "_is_last": F.isnull(F.lead("_range").over(range_window)),
    }
    # Range boundaries are sampled, so checkpoint to keep them stable. Only first, last and changed rows are needed.
    partitioned_df = checkpointed(
        df.repartitionByRange(*key_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    flagged_df = checkpointed(
        partitioned_df.withColumns(flag_exprs).filter(
            "_is_first OR _changes OR _is_last"
        )
    )

    range_summary_df = flagged_df.groupBy(*range_key_cols).agg(
        F.min_by(
            F.struct(value_col, run_number_col, sort_key.alias("_place")), sort_key
        ).alias("_first"),
        F.max_by(F.struct(value_col), sort_key).alias("_last"),
        F.count_if("_changes").alias("_inner_runs"),
        F.min(F.when(F.col("_changes"), sort_key)).alias("_first_change"),
    )
    prev_last_row = F.lag("_last").over(key_window)
    run_count = F.expr("_inner_runs + int(_opens)")
    starts_new_run = prev_last_row.isNull() | ~prev_last_row[value_col].eqNullSafe(
        F.col("_first")[value_col]
    )
    start_number = F.coalesce(
        F.first(F.col("_first")[run_number_col]).over(key_window), F.lit(1)
    )
    following_window = (
        Window.partitionBy(*key_cols)
        .orderBy(F.desc("_range"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_context_df = range_summary_df.withColumn("_opens", starts_new_run).select(
        *range_key_cols,
        "_opens",
        (start_number + F.sum(run_count).over(key_window) - run_count).alias(
            "_first_number"
        ),
        F.last(F.expr("if(_opens, _first._place, _first_change)"), ignorenulls=True)
        .over(following_window)
        .alias("_beyond"),
    )
    output_exprs = {
        run_number_col: (
            F.col("_first_number") + F.row_number().over(range_window) - 1
        ).cast("int"),
        "next_run": F.coalesce(F.lead(sort_key).over(range_window), "_beyond"),
    }
    run_starts_df = flagged_df.join(range_context_df, range_key_cols).filter(
        "_changes OR _is_first AND _opens"
    )
    return run_starts_df.withColumns(output_exprs).select(*df.columns, "next_run")
