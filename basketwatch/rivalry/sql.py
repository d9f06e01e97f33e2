"""DuckDB reference queries for the head-to-head comparisons. Tests compare job output against them."""

from basketwatch.operators.sql import (
    FOCAL_PREDICATE,
    QUOTES,
    SERIES_WINDOW,
    SERIES_QUOTES,
    offers,
)

MATCHED_PRICE_GAP = f"""
WITH offers AS {offers()}
SELECT b.platform AS competitor, product_id, count(*) AS pairs, avg(a.product_price) AS focal_price,
       avg(b.product_price) AS competitor_price,
       count(*) FILTER (WHERE 100 * a.product_price < 98 * b.product_price) AS cheaper,
       count(*) FILTER (WHERE 100 * a.product_price BETWEEN 98 * b.product_price AND 102 * b.product_price)
           AS "similar",
       count(*) FILTER (WHERE 100 * a.product_price > 102 * b.product_price) AS more_expensive,
       avg(a.total_final_price) FILTER (WHERE b.total_final_price IS NOT NULL) AS focal_total,
       avg(b.total_final_price) FILTER (WHERE a.total_final_price IS NOT NULL) AS competitor_total
FROM offers a JOIN offers b USING (run_id, address_label, product_id)
WHERE a.{FOCAL_PREDICATE} AND NOT b.{FOCAL_PREDICATE} GROUP BY ALL
"""

COST_GAP_BREAKDOWN = f"""
WITH offers AS {offers("city IS NOT NULL AND delivery_fee IS NOT NULL", "run_id, city, address_label, product_id")}
SELECT city, b.platform AS competitor, count(*) AS pairs, avg(a.product_price - b.product_price) AS price_gap,
       avg(a.delivery_fee - b.delivery_fee) AS delivery_fee_gap,
       avg(coalesce(a.service_fee, 0) - coalesce(b.service_fee, 0)) AS service_fee_gap,
       price_gap + delivery_fee_gap + service_fee_gap AS total_gap
FROM offers a JOIN offers b USING (run_id, city, address_label, product_id)
WHERE a.{FOCAL_PREDICATE} AND NOT b.{FOCAL_PREDICATE} GROUP BY city, competitor
"""

_COMPLETE_OFFERS = offers(
    "city IS NOT NULL AND delivery_fee IS NOT NULL AND total_final_price IS NOT NULL",
    "run_id, city, address_label, product_id",
)

CHEAPEST_PLATFORM_SHARE = f"""
WITH entries AS (
    SELECT *, total_final_price - min(total_final_price) OVER contest AS premium,
           count(*) OVER (PARTITION BY run_id, city, address_label, product_id, total_final_price) AS tied
    FROM {_COMPLETE_OFFERS} WINDOW contest AS (PARTITION BY run_id, city, address_label, product_id)
    QUALIFY count(*) OVER contest >= 2
)
SELECT city, platform, count(*) AS contests, sum(if(premium = 0, 1 / tied, 0)) AS wins,
       100 * wins / contests AS win_pct, avg(premium) AS mean_premium
FROM entries GROUP BY city, platform
"""

BASKET_COST = f"""
WITH baskets AS (
    SELECT run_id, address_label, restaurant, platform, sum(product_price) AS goods,
           last(coalesce(delivery_fee, 0) + coalesce(service_fee, 0) ORDER BY scrape_timestamp, record_id) AS fees,
           last(delivery_fee IS NOT NULL ORDER BY scrape_timestamp, record_id) AS fee_known,
           goods + fees AS basket_total
    FROM {offers()} JOIN products USING (product_id)
    JOIN (SELECT restaurant, count(*) AS size FROM products GROUP BY ALL) USING (restaurant)
    GROUP BY run_id, address_label, restaurant, platform HAVING count(*) = max(size)
)
SELECT *, CAST(rank() OVER (PARTITION BY run_id, address_label, restaurant ORDER BY basket_total) AS INTEGER)
           AS cost_rank
FROM baskets
"""

LEAST_COMPETITIVE_ADDRESSES = f"""
WITH contested AS (
    SELECT address_label,
           min(total_final_price) FILTER (WHERE {FOCAL_PREDICATE}) - min(total_final_price) FILTER (WHERE NOT {FOCAL_PREDICATE}) AS excess
    FROM {offers("total_final_price IS NOT NULL")} GROUP BY run_id, address_label, product_id
)
SELECT city,
       CAST(row_number() OVER (PARTITION BY city ORDER BY avg(excess) DESC, address_label) AS INTEGER) AS position,
       address_label, count(excess) AS cells, avg(excess) AS mean_excess
FROM contested JOIN addresses ON label = address_label WHERE city IS NOT NULL
GROUP BY city, address_label HAVING count(excess) >= 5 QUALIFY position <= 10
"""

ASOF_COMPETITOR_QUOTE = f"""
WITH rivals AS (SELECT * FROM {SERIES_QUOTES} WHERE NOT {FOCAL_PREDICATE}),
asked AS (SELECT *, unnest((SELECT list(DISTINCT platform) FROM rivals)) AS competitor FROM {QUOTES} WHERE {FOCAL_PREDICATE})
SELECT a.record_id, competitor, a.product_price AS focal_price, b.record_id AS competitor_record_id,
       b.product_price AS competitor_price,
       (epoch_us(a.scrape_timestamp) - epoch_us(b.scrape_timestamp)) // 1000000 AS age_seconds
FROM asked a ASOF JOIN rivals b
  ON competitor = b.platform AND a.address_label = b.address_label AND a.product_id = b.product_id
 AND a.scrape_timestamp >= b.scrape_timestamp
WHERE epoch_us(a.scrape_timestamp) - epoch_us(b.scrape_timestamp) <= 24 * 3600e6
"""

PRICE_FOLLOW_LAG = f"""
WITH changes AS (
    SELECT platform, address_label, product_id, epoch_us(scrape_timestamp) AS moment,
           sign(product_price - lag(product_price) OVER {SERIES_WINDOW}) AS direction
    FROM {SERIES_QUOTES} QUALIFY direction <> 0
),
counted AS (SELECT *, count(*) OVER (PARTITION BY platform) AS moves FROM changes),
asked AS (SELECT *, unnest((SELECT list(DISTINCT platform) FROM changes)) AS follower FROM counted)
SELECT a.platform AS leader, follower, moves, count(*) AS followed,
       median((b.moment - a.moment) / 3600e6) AS median_lag_hours
FROM asked a ASOF JOIN changes b
  ON follower = b.platform AND a.address_label = b.address_label AND a.product_id = b.product_id
 AND a.direction = b.direction AND a.moment < b.moment
WHERE follower <> a.platform AND b.moment - a.moment <= 168 * 3600e6 GROUP BY ALL
"""
