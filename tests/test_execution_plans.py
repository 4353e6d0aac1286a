"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from tests.builders import create_df, price, values
from timegrid.operators.keyed import first_per_key, exclude_existing_keys
from timegrid.plans import (
    documents,
    errors,
    fleet,
    gaps,
    learning,
    market,
    monitoring,
    storage,
)
from timegrid.plans.defaults import read_boundary_partitions
from timegrid.schemas import PRICES

REPORTS_WITH_JOINS = [
    market.most_active_items,
    market.volume_change,
    market.daily_market_leaders,
    market.price_grid_fill,
    market.price_spikes,
    gaps.item_missing_slots,
    gaps.grid_gaps,
    monitoring.monitoring_cycle,
    monitoring.completeness_last_hour,
    errors.outage_error_causes,
    errors.error_streaks,
    fleet.resume_positions,
    storage.ignored_corrections,
    storage.key_integrity,
    learning.suspicious_gap_scores,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", REPORTS_WITH_JOINS)
def test_reports_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


def test_recency_and_item_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(market.item_price_trend(spark, sample_dir, item_id=57))
    assert "EqualTo(item_id,57)" in plan and "GreaterThan(ts," in plan


def test_reports_prune_unused_columns(spark, sample_dir, plan_of):
    assert "ReadSchema: struct<ts:timestamp,item_id:bigint>" in plan_of(
        gaps.item_gap_ranges(spark, sample_dir)
    )
    assert "body" not in plan_of(documents.api_health_hourly(spark, sample_dir))


def test_prices_are_scanned_once_per_backtest_and_once_per_subreport(
    spark, sample_dir, plan_of
):
    def get_history_scan_schemas(query):
        return sorted(
            re.findall(
                r"ReadSchema: struct<(ts:.*)>", plan_of(query(spark, sample_dir))
            )
        )

    timestamp_only_schema, _ = get_history_scan_schemas(market.spread_trade_backtest)
    assert timestamp_only_schema == "ts:timestamp"
    # Only three scans remain: the first of the four subreports runs eagerly to select the items for the last.
    assert len(get_history_scan_schemas(market.report_entry_point)) == 3


def test_response_body_is_parsed_once(spark, sample_dir, plan_of):
    assert (
        plan_of(documents.latest_payload_records(spark, sample_dir)).count("from_json")
        == 1
    )


def test_hot_keys_are_reduced_before_shuffle(spark, sample_dir, plan_of):
    assert "partial_min" in plan_of(
        first_per_key(spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], ["id"])
    )
    assert "row_number(), 20, Partial" in plan_of(
        market.daily_market_leaders(spark, sample_dir)
    )


def test_deduplication_runs_before_anti_join_with_existing_keys(spark, plan_of):
    deduplicated_df = first_per_key(
        spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
    )
    plan = plan_of(
        exclude_existing_keys(deduplicated_df, spark.range(3).toDF("key"), ["key"])
    )
    assert plan.index("SortMergeJoin") < plan.index("Aggregate")


def test_recent_report_prunes_old_partitions(spark, store):
    store.table(PRICES).append(
        create_df(spark, PRICES, [price("2024-01-20 10:00"), price("2024-01-30 23:00")])
    )
    [input_file] = monitoring.presence_heatmap(spark, store.root).inputFiles()
    assert "utc_day=2024-01-30" in input_file


def test_boundary_reports_scan_only_earliest_and_latest_partitions(spark, store):
    def get_scanned_days(df):
        return sorted(
            {
                int(re.search(r"utc_day=2024-01-(\d+)", path)[1])
                for path in df.inputFiles()
            }
        )

    rows = [
        price(f"2024-01-{day}", item_id) for day in range(10, 20) for item_id in (1, 2)
    ]
    store.table(PRICES).append(create_df(spark, PRICES, rows))
    assert get_scanned_days(read_boundary_partitions(spark, store.root)) == [10, 19]
    assert get_scanned_days(monitoring.data_freshness(spark, store.root)) == [10, 19]
    latest_df = monitoring.newest_rows(spark, store.root)
    assert get_scanned_days(latest_df) == [10, 17, 18, 19]
    assert [ts.day for (ts,) in values(latest_df, "ts")] == [17, 18, 18, 19, 19]


@pytest.mark.parametrize(
    "query", [documents.latest_payload_records, documents.item_id_coverage]
)
def test_status_filter_is_pushed_down_and_only_duplicate_responses_are_shuffled(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert "EqualTo(http_status,200)" in plan
    assert plan.count("partial_first(body") == plan.count("BroadcastHashJoin LeftSemi")
