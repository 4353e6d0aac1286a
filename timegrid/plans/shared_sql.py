"""SQL fragments shared by the DuckDB reference queries.

The queries favor being easy to verify over performance: they use self-joins, per-event recursion and fully
materialized grids, which the Spark implementations avoid.
"""

NOW = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
START = "TIMESTAMPTZ '2024-01-19 00:00:00+00'"

VOLUME = "(coalesce(high_price_volume, 0) + coalesce(low_price_volume, 0))"
PRICE_VALUES = "avg_high_price, avg_low_price, high_price_volume, low_price_volume"
HAS_PRICE = "(avg_high_price IS NOT NULL OR avg_low_price IS NOT NULL)"
IS_STORABLE = f"(ts IS NOT NULL AND item_id IS NOT NULL AND {HAS_PRICE})"
VALID_STATUSES = "('running', 'stopped', 'error', 'paused')"

GRID_CTE = f"grid AS (SELECT unnest(generate_series({START}, {NOW}, INTERVAL 5 MINUTE)) AS slot)"

ERROR_CATEGORY_EXPR = """coalesce(error_category, CASE
    WHEN regexp_matches(error_message, 'connection|timeout|network', 'i') THEN 'NETWORK'
    WHEN regexp_matches(error_message, 'rate limit|429|too many requests', 'i') THEN 'RATE_LIMIT'
    WHEN regexp_matches(error_message, 'database|sql|postgres', 'i') THEN 'DATABASE'
    WHEN regexp_matches(error_message, 'api|http|json', 'i') THEN 'API'
    WHEN regexp_matches(error_message, 'memory|disk|resource', 'i') THEN 'RESOURCE'
    ELSE 'UNKNOWN' END)"""


def minutes(start: str, end: str) -> str:
    """Return SQL for the fractional minutes from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 60e6)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL that rounds the ratio to an integer, half away from zero, using exact integer arithmetic."""
    numerator = f"({numerator})::HUGEINT"
    denominator = f"nullif({denominator}, 0)::HUGEINT"
    return f"(sign({numerator}) * sign({denominator}) * ((2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))))"


def rounded_percent(numerator: str, denominator: str) -> str:
    """Return SQL for ``100 * numerator / denominator``, rounded to two decimal places."""
    return f"({rounded_ratio(f'({numerator})::HUGEINT * 10000', denominator)} / 100e0)"


def rounded_minutes(start: str, end: str) -> str:
    """Return SQL for the time from ``start`` to ``end``, rounded to the nearest minute."""
    return rounded_ratio(f"epoch_us({end}) - epoch_us({start})", "60000000")


def freshness_tier(lag_minutes: str) -> str:
    """Return a CASE expression that maps a lag in minutes to a freshness status."""
    return f"CASE WHEN {lag_minutes} <= 5 THEN 'HEALTHY' WHEN {lag_minutes} <= 15 THEN 'WARNING' ELSE 'CRITICAL' END"
