"""Reports on the error log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.analytics.gaps import find_outages
from timegrid.functions.errors import effective_category
from timegrid.functions.times import DAY, HOUR, MINUTE, step_number, time_bucket


def summarize_unresolved_errors(
    errors: DataFrame, sample_length: int = 100
) -> DataFrame:
    """Summarize unresolved errors per collector, category and hour, with their distinct message prefixes.

    Duplicate messages are pre-aggregated, so a burst contributes a single row to its group.
    """
    group_cols = ("collector_name", "error_category", "error_hour")
    return (
        errors.filter("resolved_timestamp IS NULL")
        .withColumn("error_hour", time_bucket("error_timestamp", HOUR))
        .groupBy(
            *group_cols, F.substring("error_message", 1, sample_length).alias("sample")
        )
        .agg(
            F.count("*").alias("errors"),
            F.min("error_timestamp").alias("first"),
            F.max("error_timestamp").alias("last"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("errors").alias("error_count"),
            F.min("first").alias("first_occurrence"),
            F.max("last").alias("last_occurrence"),
            # Wrap each sample in an array because collect_list drops nulls; array_sort orders nulls last.
            F.expr(
                "array_sort(flatten(collect_list(array(sample)))) AS sample_messages"
            ),
        )
    )


def find_outage_causes(
    prices: DataFrame, errors: DataFrame, min_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return each outage with the number of errors logged during it and their most frequent category.

    Errors are equi-joined to outages on the day. Errors arrive in bursts, whereas a day has fewer than 144 outages
    longer than ten minutes, so the outage side is bounded in size and is broadcast.
    """
    outage_cols = ("outage_start", "outage_end")
    outages = find_outages(prices, min_gap)
    outage_days = F.sequence(
        step_number("outage_start", DAY), step_number("outage_end", DAY)
    )
    error_counts = (
        errors.withColumn("day", step_number("error_timestamp", DAY))
        .join(F.broadcast(outages.withColumn("day", F.explode(outage_days))), "day")
        .filter("error_timestamp >= outage_start AND error_timestamp < outage_end")
        .select(*outage_cols, "collector_name", effective_category().alias("category"))
        .groupingSets(
            [[*outage_cols, "category"], [*outage_cols, "collector_name"]],
            *outage_cols,
            "category",
            "collector_name",
        )
        .agg(F.count("*").alias("errors"))
        .selectExpr(
            *outage_cols,
            "collector_name",
            "category",
            "nvl2(category, errors, NULL) AS in_category",
        )
    )
    return (
        error_counts.unionByName(outages, allowMissingColumns=True)
        .groupBy(*outage_cols)
        .agg(
            F.expr("coalesce(sum(in_category), 0) AS error_count"),
            F.expr("count(collector_name) AS collectors"),
            F.expr(
                "min_by(category, (-in_category, category)) FILTER (WHERE category IS NOT NULL) AS main_category"
            ),
            F.expr("coalesce(max(in_category), 0) AS main_count"),
        )
    )
