"""DuckDB SQL for comoving item groups, the only model query that can be expressed in SQL."""

COMOVING_ITEM_GROUPS = """
WITH RECURSIVE hourly AS (
    SELECT item_id, date_trunc('hour', ts) AS hour, avg(avg_high_price) AS price
    FROM prices WHERE avg_high_price > 0 GROUP BY ALL),
returns AS (
    SELECT later.item_id, later.hour, ln(later.price / earlier.price) AS log_return
    FROM hourly later JOIN hourly earlier
        ON earlier.item_id = later.item_id AND earlier.hour = later.hour - INTERVAL 1 HOUR),
links AS (
    SELECT a.item_id AS item_id, b.item_id AS partner
    FROM returns a JOIN returns b ON a.hour = b.hour AND a.item_id <> b.item_id
    GROUP BY ALL
    HAVING count(*) >= 48 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
       AND corr(a.log_return, b.log_return) >= 0.7),
reachable AS (
    FROM links
    UNION SELECT reachable.item_id, links.partner FROM reachable JOIN links ON links.item_id = reachable.partner)
SELECT item_id, min(partner) AS group_id, count(*) AS group_size FROM reachable GROUP BY item_id
"""
