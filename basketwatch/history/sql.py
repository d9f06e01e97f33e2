"""DuckDB reference queries for the maintained tables, used by the tests to verify job output."""

from basketwatch.operators.sql import DAY, QUOTES, DISTINCT_RECORDS, ZONE
from basketwatch.settings import SUMMARY_REFRESH_CUT

OBSERVATION_VALIDATION = f"""
WITH counted AS (
    SELECT *, count(*) AS deliveries, product_price + coalesce(delivery_fee, 0) + coalesce(service_fee, 0) AS expected
    FROM observations GROUP BY ALL
),
checked AS (
    SELECT record_id, unnest([
               if(scrape_success IS NULL OR scrape_success <> (product_price IS NOT NULL), 'success_flag', NULL),
               if((expected IS NULL) <> (total_final_price IS NULL) OR abs(expected - total_final_price) > 0.005,
                  'total', NULL),
               if(label IS NULL, 'unknown_address', NULL),
               if(label IS NOT NULL AND listed_city IS DISTINCT FROM city, 'city', NULL),
               if(product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products), 'unknown_product', NULL),
               if(zone_type IS NULL OR {ZONE} NOT IN ('wealthy', 'middle', 'popular'), 'zone', NULL)
           ]) AS problem, platform, deliveries
    FROM counted LEFT JOIN (SELECT label, city AS listed_city FROM addresses) ON label = address_label
)
SELECT * FROM checked WHERE problem IS NOT NULL
"""

LATEST_QUOTE_UPSERT = f"""
SELECT platform, address_label, product_id, record_id, scrape_timestamp, product_price, delivery_fee, total_final_price,
       active_promotions, min(scrape_timestamp) OVER series AS first_seen
FROM {QUOTES} WINDOW series AS (PARTITION BY platform, address_label, product_id)
QUALIFY row_number() OVER (series ORDER BY scrape_timestamp DESC, record_id DESC) = 1
"""

DAILY_SUMMARY_REFRESH = f"""
WITH used AS (
    SELECT *, {DAY} AS day FROM {DISTINCT_RECORDS} WHERE scrape_success AND city IS NOT NULL AND product_price IS NOT NULL
)
SELECT day, platform, city, count(*) AS records, avg(product_price) AS mean_price,
       median(product_price) AS median_price, avg(delivery_fee) AS mean_fee,
       day IN (SELECT day FROM used WHERE received_at >= TIMESTAMPTZ '{SUMMARY_REFRESH_CUT}') AS refreshed
FROM used GROUP BY day, platform, city
"""
