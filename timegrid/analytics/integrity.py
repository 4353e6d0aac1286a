"""Integrity reports for row-level rules and key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timegrid.functions.json_values import JSON_TIMESTAMP_OPTIONS
from timegrid.schemas import (
    COLLECTOR_STATUSES,
    GAP_STATUSES,
    RUN_DIRECTIONS,
    RUN_STATUSES,
)


class ValidationRule(NamedTuple):
    """A SQL condition that must be true for every row it applies to. A null result counts as a violation."""

    name: str
    holds: str
    applies: str = "true"

    @property
    def is_broken(self) -> str:
        """SQL condition that matches rows violating the rule."""
        return f"({self.applies}) AND ({self.holds}) IS NOT TRUE"


# Validation rules by table name.
VALIDATION_RULES = {
    "price_feed": (
        ValidationRule("feed_ts", "ts IS NOT NULL"),
        ValidationRule("feed_item", "item_id IS NOT NULL"),
    ),
    "collector_events": (
        ValidationRule(
            "event_status",
            f"status IN {COLLECTOR_STATUSES}",
            "kind IN ('save', 'update')",
        ),
    ),
    "collector_state": (
        ValidationRule("state_status", f"status IN {COLLECTOR_STATUSES}"),
    ),
    "backfill_progress": (
        ValidationRule("run_status", f"status IN {RUN_STATUSES}"),
        ValidationRule("run_direction", f"direction IN {RUN_DIRECTIONS}"),
    ),
    "data_gaps": (
        ValidationRule("gap_status", f"status IN {GAP_STATUSES}"),
        ValidationRule("gap_range", "gap_end > gap_start"),
    ),
}

# Columns that should uniquely identify a row in each table that references items.
NATURAL_KEYS = {
    "price_feed": ("item_id", "ts"),
    "prices": ("item_id", "ts"),
    "latest_prices": ("item_id",),
    "data_gaps": ("item_id", "gap_start"),
}


def build_rule_report(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, Sequence[ValidationRule]] = VALIDATION_RULES,
) -> DataFrame:
    """Return one row per rule of the given tables, with the number of rows checked and the number of violations."""
    reports = []
    for table_name, df in tables.items():
        rule_counts = [
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.expr(f"count_if({rule.applies}) AS checked"),
                F.expr(f"count_if({rule.is_broken}) AS violations"),
            )
            for rule in rules[table_name]
        ]
        reports.append(
            df.agg(F.array(*rule_counts).alias("counts")).select(F.inline("counts"))
        )
    return reduce(DataFrame.unionByName, reports)


def find_rule_violations(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, Sequence[ValidationRule]] = VALIDATION_RULES,
) -> DataFrame:
    """Return each distinct invalid row as JSON, with its table name and the rule it violates."""
    row_json = F.to_json(F.struct("*"), JSON_TIMESTAMP_OPTIONS)
    violations = []
    for table_name, df in tables.items():
        violated_rules = [
            F.when(F.expr(rule.is_broken), rule.name) for rule in rules[table_name]
        ]
        violations.append(
            df.filter(F.coalesce(*violated_rules).isNotNull())
            .select(
                F.lit(table_name),
                F.explode(F.array_compact(F.array(*violated_rules))),
                row_json,
            )
            .toDF("table_name", "rule", "row")
        )
    return reduce(DataFrame.unionByName, violations).distinct()


def build_key_report(
    tables: Mapping[str, DataFrame],
    catalog: DataFrame,
    keys: Mapping[str, Sequence[str]] = NATURAL_KEYS,
) -> DataFrame:
    """Return one row per table, counting null keys, duplicate keys and orphan rows whose item is not in the catalog."""
    catalog_ids = catalog.selectExpr("item_id", "true AS is_catalogued")
    reports = [
        _count_key_violations(table_name, df, keys[table_name], catalog_ids)
        for table_name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports).fillna(0)


def _count_key_violations(
    table_name: str, df: DataFrame, key_cols: Sequence[str], catalog_ids: DataFrame
) -> DataFrame:
    is_key_non_null = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    item_counts = (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("copies"))
        .groupBy("item_id")
        .agg(
            F.expr("sum(copies) AS total_rows"),
            F.expr(
                f"sum(copies) FILTER (WHERE NOT ({is_key_non_null})) AS null_key_rows"
            ),
            F.expr(f"count_if({is_key_non_null} AND copies > 1) AS repeated_keys"),
            F.expr(f"sum(copies - 1) FILTER (WHERE {is_key_non_null}) AS surplus_rows"),
        )
    )
    is_orphan = "item_id IS NOT NULL AND is_catalogued IS NULL"
    return item_counts.join(catalog_ids, "item_id", "left").agg(
        F.lit(table_name).alias("table_name"),
        *(
            F.sum(name).alias(name)
            for name in ("total_rows", "null_key_rows", "repeated_keys", "surplus_rows")
        ),
        F.expr(f"sum(if({is_orphan}, total_rows, 0)) AS orphan_rows"),
        F.expr(f"count_if({is_orphan}) AS orphan_items"),
    )
