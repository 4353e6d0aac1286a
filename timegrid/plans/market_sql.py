"""DuckDB reference queries for the market reports."""

from timegrid.plans.shared_sql import GRID_CTE, NOW, VOLUME, rounded_percent

MOST_ACTIVE_ITEMS = f"""
SELECT name, item_id, sum({VOLUME})::BIGINT AS total_volume, avg(avg_high_price) AS avg_high_price,
       avg(avg_low_price) AS avg_low_price, avg(avg_high_price - avg_low_price) AS avg_spread
FROM prices JOIN item_catalog USING (item_id)
WHERE ts > {NOW} - INTERVAL 24 HOUR
GROUP BY name, item_id
ORDER BY total_volume DESC, item_id LIMIT 20
"""

TOP_SPREAD_ITEMS = f"""
SELECT name, item_id, avg(avg_high_price - avg_low_price) AS avg_spread, avg(avg_high_price) AS avg_price,
       100 * sum(avg_high_price - avg_low_price) / sum(avg_high_price) AS spread_percent
FROM prices JOIN item_catalog USING (item_id)
WHERE ts > {NOW} - INTERVAL 24 HOUR AND avg_high_price > 1000 AND avg_low_price IS NOT NULL
GROUP BY name, item_id HAVING avg_spread > 0
ORDER BY spread_percent DESC, item_id LIMIT 20
"""

ITEM_PRICE_TREND = f"""
SELECT item_id, date_trunc('hour', ts) AS hour, avg(avg_high_price) AS avg_price, sum({VOLUME})::BIGINT AS volume
FROM prices
WHERE ts > {NOW} - INTERVAL 7 DAY
  AND item_id = (SELECT item_id FROM prices GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1)
GROUP BY ALL
"""

PRICE_VOLATILITY = f"""
SELECT name, item_id, stddev_samp(avg_high_price) AS price_stddev, avg(avg_high_price) AS avg_price,
       100 * price_stddev / nullif(avg_price, 0) AS volatility_pct
FROM prices JOIN item_catalog USING (item_id)
WHERE ts > {NOW} - INTERVAL 24 HOUR AND avg_high_price IS NOT NULL
GROUP BY name, item_id HAVING count(*) >= 10
ORDER BY volatility_pct DESC NULLS FIRST, item_id LIMIT 20
"""

VOLUME_CHANGE = f"""
WITH hourly AS (
    SELECT item_id, date_trunc('hour', ts) AS hour, sum({VOLUME})::BIGINT AS volume
    FROM prices WHERE ts > {NOW} - INTERVAL 2 HOUR GROUP BY ALL)
SELECT name, item_id, later.hour AS last_hour, earlier.hour AS previous_hour, later.volume AS last_hour_volume,
       earlier.volume AS previous_hour_volume, later.volume - earlier.volume AS volume_change,
       {rounded_percent("later.volume - earlier.volume", "earlier.volume")} AS volume_change_pct
FROM hourly later JOIN hourly earlier USING (item_id) JOIN item_catalog USING (item_id)
WHERE later.hour > earlier.hour
ORDER BY abs(volume_change) DESC, item_id, last_hour, previous_hour LIMIT 20
"""

HOUR_OF_DAY_VOLUME = f"""
SELECT hour(ts)::INTEGER AS hour_of_day, avg({VOLUME}) AS avg_volume, count(*) AS data_points
FROM prices WHERE ts > {NOW} - INTERVAL 7 DAY GROUP BY ALL
"""

HOURLY_CANDLES = f"""
SELECT item_id, date_trunc('hour', ts) AS hour,
       first(avg_high_price ORDER BY ts) FILTER (avg_high_price IS NOT NULL) AS open_price,
       last(avg_high_price ORDER BY ts) FILTER (avg_high_price IS NOT NULL) AS close_price,
       max(avg_high_price) AS max_price, min(avg_high_price) AS min_price, avg(avg_high_price) AS avg_price,
       sum({VOLUME})::BIGINT AS volume,
       (coalesce(sum(avg_high_price::HUGEINT * high_price_volume), 0)
        + coalesce(sum(avg_low_price::HUGEINT * low_price_volume), 0))
       / nullif(coalesce(sum(high_price_volume) FILTER (avg_high_price IS NOT NULL), 0)
                + coalesce(sum(low_price_volume) FILTER (avg_low_price IS NOT NULL), 0), 0) AS weighted_price
FROM prices GROUP BY ALL
"""

DAILY_MARKET_LEADERS = f"""
WITH daily AS (
    SELECT item_id, name, ts::DATE AS day, sum({VOLUME})::BIGINT AS total_volume,
           avg(avg_high_price - avg_low_price) AS avg_spread,
           CASE WHEN count(avg_high_price) >= 10
                THEN 100 * stddev_samp(avg_high_price) / nullif(avg(avg_high_price), 0) END AS volatility_pct
    FROM prices JOIN item_catalog USING (item_id) GROUP BY ALL)
SELECT today.day, (row_number() OVER by_volume)::INTEGER AS place, today.item_id, today.name, today.total_volume,
       today.avg_spread, today.volatility_pct, today.total_volume - yesterday.total_volume AS volume_change
FROM daily today LEFT JOIN daily yesterday ON yesterday.item_id = today.item_id AND yesterday.day = today.day - 1
WINDOW by_volume AS (PARTITION BY today.day ORDER BY today.total_volume DESC, today.item_id)
QUALIFY place <= 20
"""

PRICE_GRID_FILL = f"""
WITH {GRID_CTE},
cells AS (
    SELECT item_id, slot
    FROM (SELECT item_id, min(ts) AS first_ts FROM prices GROUP BY item_id) JOIN grid ON slot >= first_ts)
SELECT cells.item_id, slot AS slot_ts, high.avg_high_price AS high_price, low.avg_low_price AS low_price,
       exact.ts IS NOT NULL AS observed
FROM cells
ASOF LEFT JOIN (FROM prices WHERE avg_high_price IS NOT NULL) high ON high.item_id = cells.item_id AND slot >= high.ts
ASOF LEFT JOIN (FROM prices WHERE avg_low_price IS NOT NULL) low ON low.item_id = cells.item_id AND slot >= low.ts
LEFT JOIN prices exact ON exact.item_id = cells.item_id AND exact.ts = slot
"""

# Compute the standard deviation from 128-bit sums; stddev_samp loses precision on large prices with low variance.
PRICE_SPIKES = """
SELECT item_id, ts, avg_high_price, count(*) OVER baseline AS baseline_rows,
       avg(avg_high_price) OVER baseline AS baseline_mean,
       sqrt((baseline_rows * sum(avg_high_price::HUGEINT * avg_high_price) OVER baseline
             - sum(avg_high_price) OVER baseline * sum(avg_high_price) OVER baseline)
            / nullif(baseline_rows * (baseline_rows - 1), 0)) AS baseline_stddev,
       (avg_high_price::HUGEINT * baseline_rows - sum(avg_high_price) OVER baseline) / baseline_rows / baseline_stddev
           AS score
FROM prices WHERE avg_high_price IS NOT NULL
WINDOW baseline AS (PARTITION BY item_id ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_rows >= 10 AND min(avg_high_price) OVER baseline < max(avg_high_price) OVER baseline
    AND abs(score) > 4
"""

SPREAD_TRADE_BACKTEST = """
WITH windowed AS (SELECT *, time_bucket(INTERVAL 4 HOUR, ts) AS window_start FROM prices),
spreads AS (
    SELECT window_start, item_id, buy_limit,
           100 * sum(avg_high_price - avg_low_price) / sum(avg_high_price) AS spread_percent
    FROM (SELECT DISTINCT window_start FROM windowed)
    JOIN prices ON ts > window_start - INTERVAL 24 HOUR AND ts < window_start
    JOIN item_catalog USING (item_id)
    WHERE avg_high_price > 1000 AND avg_low_price IS NOT NULL
    GROUP BY window_start, item_id, buy_limit HAVING spread_percent > 0),
picks AS (
    SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY spread_percent DESC, item_id))::INTEGER AS place
    FROM spreads QUALIFY place <= 20),
bought AS (
    SELECT window_start, item_id, sum(low_price_volume) AS offered,
           sum(avg_low_price::HUGEINT * low_price_volume) / offered AS buy_price
    FROM windowed WHERE avg_low_price > 0 AND low_price_volume > 0 GROUP BY window_start, item_id),
sold AS (
    SELECT window_start, item_id, sum(high_price_volume) AS wanted,
           sum(avg_high_price::HUGEINT * high_price_volume) / wanted AS sell_price
    FROM windowed WHERE avg_high_price > 0 AND high_price_volume > 0 GROUP BY window_start, item_id)
SELECT window_start, item_id, place, spread_percent, buy_price, sell_price,
       greatest(least(coalesce(offered, 0), coalesce(wanted, 0), buy_limit), 0)::BIGINT AS units,
       if(units = 0, 0, units * (sell_price - buy_price)) AS profit
FROM picks LEFT JOIN bought USING (window_start, item_id) LEFT JOIN sold USING (window_start, item_id)
"""


def _ranking_sql(
    report_name: str,
    value_expr: str,
    hours: int,
    limit: int,
    where: str = "true",
    having: str = "true",
) -> str:
    return f"""
    SELECT '{report_name}' AS report, item_id, (row_number() OVER (ORDER BY value DESC NULLS FIRST, item_id))::INTEGER
               AS place, NULL::TIMESTAMPTZ AS hour, value::DOUBLE AS value
    FROM (SELECT item_id, {value_expr} AS value FROM prices JOIN item_catalog USING (item_id)
          WHERE ts > {NOW} - INTERVAL {hours} HOUR AND {where} GROUP BY item_id HAVING {having})
    QUALIFY place <= {limit}"""


_SPREAD_PERCENT = "100 * sum(avg_high_price - avg_low_price) / sum(avg_high_price)"
_HAS_SPREAD = "avg_high_price > 100 AND avg_low_price IS NOT NULL"
_VOLATILITY = "100 * stddev_samp(avg_high_price) / nullif(avg(avg_high_price), 0)"

REPORT_ENTRY_POINT = f"""
WITH active AS ({_ranking_sql("most_active_items", f"sum({VOLUME})", 72, 5)})
FROM active
UNION ALL ({_ranking_sql("top_spread_items", _SPREAD_PERCENT, 168, 50, _HAS_SPREAD, "value > 0")})
UNION ALL ({_ranking_sql("price_volatility", _VOLATILITY, 48, 10, "avg_high_price IS NOT NULL", "count(*) >= 10")})
UNION ALL
SELECT 'item_price_trend', item_id, (row_number() OVER (PARTITION BY item_id ORDER BY hour))::INTEGER, hour, value
FROM (SELECT item_id, date_trunc('hour', ts) AS hour, avg(avg_high_price) AS value
      FROM prices SEMI JOIN active USING (item_id) WHERE ts > {NOW} - INTERVAL 10 DAY GROUP BY ALL)
"""
