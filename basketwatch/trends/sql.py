"""DuckDB SQL equivalents of the trend jobs, used as reference queries in tests."""

from basketwatch.operators.sql import (
    DAY,
    FOCAL_PREDICATE,
    QUOTES,
    DISTINCT_RECORDS,
    SCRAPED_AT,
    SERIES_WINDOW,
    SERIES_QUOTES,
    WEEK,
    WHITE_SPACE,
)

PRICE_HISTORY_INTERVALS = f"""
WITH numbered AS (
    SELECT *, lag(product_price) OVER {SERIES_WINDOW} AS previous_price, row_number() OVER {SERIES_WINDOW} AS place,
           count(*) OVER (PARTITION BY platform, address_label, product_id) AS places
    FROM {SERIES_QUOTES}
)
SELECT platform, address_label, product_id, scrape_timestamp AS valid_from,
       lead(scrape_timestamp) OVER {SERIES_WINDOW} AS valid_to, product_price,
       coalesce(lead(place) OVER {SERIES_WINDOW}, places + 1) - place AS quotes, previous_price,
       (product_price - previous_price) / previous_price * 100 AS change_pct
FROM numbered WHERE product_price IS DISTINCT FROM previous_price
"""

HOUR_WEEKDAY_PROFILE = f"""
SELECT platform, CAST(isodow({SCRAPED_AT}) AS INTEGER) AS weekday, CAST(hour({SCRAPED_AT}) AS INTEGER) AS hour,
       count(*) AS quotes, 100 * avg(product_price / usual) AS price_index, avg(delivery_fee) AS mean_fee,
       avg(estimated_delivery_minutes) AS mean_minutes
FROM (SELECT *, avg(product_price) OVER (PARTITION BY platform, address_label, product_id) AS usual FROM {QUOTES})
GROUP BY ALL
"""

ROLLING_PRICE_GAP = f"""
WITH dated AS (SELECT *, {DAY} AS day FROM {QUOTES} WHERE city IS NOT NULL),
covering AS (SELECT * REPLACE (day + unnest([0, 1, 2, 3, 4, 5, 6]) AS day) FROM dated)
SELECT city, product_id, day, count(*) FILTER (WHERE {FOCAL_PREDICATE}) AS focal_quotes,
       avg(product_price) FILTER (WHERE {FOCAL_PREDICATE}) AS focal_price,
       count(*) FILTER (WHERE NOT {FOCAL_PREDICATE}) AS competitor_quotes,
       avg(product_price) FILTER (WHERE NOT {FOCAL_PREDICATE}) AS competitor_price,
       100 * focal_price / competitor_price AS price_index
FROM covering SEMI JOIN dated USING (city, product_id, day) GROUP BY city, product_id, day
"""

WEEKLY_PRICE_INDEX = f"""
WITH cells AS (
    SELECT platform, address_label, product_id, {WEEK} AS week, avg(product_price) AS price FROM {QUOTES} GROUP BY ALL
),
links AS (
    SELECT platform, week, count(earlier) AS matched, exp(avg(ln(price / earlier))) AS link
    FROM cells LEFT JOIN (SELECT platform, address_label, product_id, week + 7 AS week, price AS earlier FROM cells)
    USING (platform, address_label, product_id, week) GROUP BY ALL
)
SELECT *, 100 * product(coalesce(link, 1)) OVER (PARTITION BY platform ORDER BY week) AS price_index FROM links
"""

PRICE_OUTLIERS = f"""
WITH centred AS (
    SELECT record_id, platform, city, product_id, product_price,
           median(product_price) OVER (PARTITION BY city, product_id) AS median_price
    FROM {DISTINCT_RECORDS} WHERE scrape_success AND city IS NOT NULL AND product_id IS NOT NULL AND product_price IS NOT NULL
),
spread AS (SELECT *, median(abs(product_price - median_price)) OVER (PARTITION BY city, product_id) AS mad FROM centred)
SELECT *, 0.6745 * (product_price - median_price) / nullif(mad, 0) AS score FROM spread WHERE abs(score) > 3.5
"""

PROMOTION_EPISODES = f"""
WITH named AS (SELECT *, lower(trim(active_promotions, ' ')) AS promotion FROM {SERIES_QUOTES}),
grouped AS (
    SELECT *, lag(product_price) OVER {SERIES_WINDOW} AS earlier, lead(record_id) OVER {SERIES_WINDOW} IS NULL AS newest,
           row_number() OVER {SERIES_WINDOW}
           - row_number() OVER (PARTITION BY platform, address_label, product_id, promotion ORDER BY scrape_timestamp)
           AS episode
    FROM named
)
SELECT platform, address_label, product_id, min(scrape_timestamp) AS first_seen, max(scrape_timestamp) AS last_seen,
       promotion, count(*) AS quotes, avg(product_price) AS mean_price,
       first(earlier ORDER BY scrape_timestamp) AS price_before, bool_or(newest) AS ongoing
FROM grouped WHERE promotion IS NOT NULL GROUP BY platform, address_label, product_id, promotion, episode
"""

PROMOTION_DISCOUNTS = rf"""
WITH parsed AS (
    SELECT *, regexp_replace(replace(active_promotions, ',', ''), '{WHITE_SPACE}', '', 'g') AS tight,
           TRY_CAST(regexp_extract(tight, '([0-9]+(\.[0-9]+)?)%', 1) AS DOUBLE) AS share,
           TRY_CAST(regexp_extract(tight, '\$([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS pesos,
           least(coalesce(share / 100 * product_price, pesos, 0), product_price) AS discount
    FROM {QUOTES}
)
SELECT platform, CASE WHEN tight IS NULL THEN 'none' WHEN share IS NOT NULL THEN 'percent'
                      WHEN pesos IS NOT NULL THEN 'amount' ELSE 'other' END AS kind,
       count(*) AS quotes, avg(discount) AS mean_discount, 100 * sum(discount) / sum(product_price) AS depth_pct
FROM parsed GROUP BY ALL
"""
