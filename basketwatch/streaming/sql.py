"""Batch DuckDB SQL equivalents of the streaming jobs' final tables, used as reference queries in tests."""

from basketwatch.operators.sql import (
    DAY,
    FOCAL_PREDICATE,
    QUOTES,
    DISTINCT_RECORDS,
    SERIES_WINDOW,
    SERIES_QUOTES,
)

_HOUR = "epoch_us(scrape_timestamp) // 3600000000"

STREAM_HISTORY_APPEND = f"""
SELECT {DAY} AS day, platform, count(*) AS records, count(*) FILTER (WHERE scrape_success) AS successes,
       count(*) FILTER (WHERE received_at > scrape_timestamp + INTERVAL 1 HOUR) AS late_records,
       coalesce(sum(product_price), 0) AS price_sum
FROM {DISTINCT_RECORDS} GROUP BY ALL
"""

STREAM_HOURLY_PRICES = f"""
SELECT to_timestamp({_HOUR} * 3600) AS hour_start, platform, product_name, count(*) AS sample_count,
       avg(product_price) AS mean_price, min(product_price) AS min_price, max(product_price) AS max_price
FROM observations
WHERE scrape_success AND product_name IS NOT NULL AND product_price IS NOT NULL
  AND received_at <= scrape_timestamp + INTERVAL 24 HOURS
GROUP BY ALL
"""

STREAM_CITY_POSITION = f"""
SELECT * EXCLUDE (gap),
       CASE WHEN focal_records = 0 OR competitor_records = 0 THEN 'insufficient_data'
            WHEN gap < -2 - 1e-9 THEN 'cheaper' WHEN gap > 2 + 1e-9 THEN 'more_expensive'
            ELSE 'similar' END AS price_position
FROM (
    SELECT city, count(*) FILTER (WHERE {FOCAL_PREDICATE}) AS focal_records,
           avg(product_price) FILTER (WHERE {FOCAL_PREDICATE}) AS focal_price,
           count(*) FILTER (WHERE NOT {FOCAL_PREDICATE}) AS competitor_records,
           avg(product_price) FILTER (WHERE NOT {FOCAL_PREDICATE}) AS competitor_price,
           (focal_price - competitor_price) / nullif(competitor_price, 0) * 100 AS gap
    FROM observations WHERE scrape_success AND city IS NOT NULL AND product_price IS NOT NULL GROUP BY city
)
"""

STREAM_OUTAGE_ALARMS = f"""
SELECT platform, window_start, count(*) AS records, count(*) FILTER (WHERE scrape_success IS NOT TRUE) AS failures,
       100 * failures / records AS failure_pct
FROM (SELECT *, to_timestamp(({_HOUR} - unnest([0, 1, 2, 3, 4, 5])) * 3600) AS window_start FROM observations)
GROUP BY platform, window_start HAVING records >= 8 AND 4 * failures > 3 * records
"""

STREAM_PRICE_ALERTS = f"""
SELECT *, if(product_price > previous_price, 'up', 'down') AS direction
FROM (
    SELECT record_id, platform, address_label, product_id, scrape_timestamp, product_price,
           lag(product_price) OVER {SERIES_WINDOW} AS previous_price
    FROM {SERIES_QUOTES}
)
WHERE 10 * abs(product_price - previous_price) >= previous_price
"""

STREAM_UNDERCUT_ALERTS = f"""
SELECT record_id, address_label, product_id, total_final_price AS focal_total, best.platform AS competitor,
       best.record_id AS competitor_record_id, best.total_final_price AS competitor_total
FROM (
    SELECT *, min(if({FOCAL_PREDICATE}, NULL, struct_pack(total_final_price, record_id, platform))) OVER (
                  PARTITION BY address_label, product_id ORDER BY epoch_us(scrape_timestamp)
                  RANGE BETWEEN 1800000000 PRECEDING AND 1800000000 FOLLOWING) AS best
    FROM {QUOTES} WHERE total_final_price IS NOT NULL
)
WHERE {FOCAL_PREDICATE} AND 100 * total_final_price > 103 * best.total_final_price
"""

STREAM_VISIT_SESSIONS = f"""
WITH paused AS (
    SELECT *, epoch_us(scrape_timestamp) - lag(epoch_us(scrape_timestamp))
              OVER (PARTITION BY platform, address_label ORDER BY scrape_timestamp, record_id) AS pause
    FROM {DISTINCT_RECORDS}
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE pause > 120e6)
              OVER (PARTITION BY platform, address_label ORDER BY scrape_timestamp, record_id) AS visit
    FROM paused
)
SELECT platform, address_label, min(scrape_timestamp) AS started_at, max(scrape_timestamp) AS ended_at,
       count(*) AS records, count(*) FILTER (WHERE scrape_success) AS successes,
       coalesce(sum(product_price) FILTER (WHERE scrape_success), 0) AS goods
FROM numbered GROUP BY platform, address_label, visit
"""
