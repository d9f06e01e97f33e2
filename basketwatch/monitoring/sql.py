"""DuckDB reference queries for the collection health metrics. The tests compare job output against them."""

from basketwatch.extraction.sql import EXPECTED_GRID, SELECTOR_HITS, SNAPSHOT_VISITS
from basketwatch.operators.sql import DAY, DISTINCT_RECORDS

RUN_STATS = """
WITH counts AS (
    SELECT run_id, platform, count(*) AS records, count(*) FILTER (WHERE scrape_success) AS successes,
           CAST(round_even(successes / records * 100, 0) AS INTEGER) AS success_rate_pct
    FROM observations GROUP BY run_id, ROLLUP (platform)
)
SELECT part.*, whole.records AS run_records, whole.successes AS run_successes,
       whole.success_rate_pct AS run_success_rate_pct, whole.successes = 0 AS needs_fallback
FROM counts part JOIN counts whole USING (run_id) WHERE part.platform IS NOT NULL AND whole.platform IS NULL
"""

FAILURE_BREAKDOWN = f"""
SELECT day, platform,
       CASE WHEN error_message IS NULL THEN 'unexplained'
            WHEN error_message = 'Failed to set delivery address' THEN 'address'
            WHEN error_message = 'Restaurant not found' THEN 'restaurant'
            WHEN error_message LIKE '% not found on page' OR error_message LIKE '% not found' THEN 'product'
            ELSE 'exception' END AS reason,
       count(*) AS failures, count(DISTINCT address_label) AS addresses, 100 * count(*) / max(records) AS share_pct
FROM (SELECT *, {DAY} AS day, count(*) OVER (PARTITION BY platform, {DAY}) AS records FROM {DISTINCT_RECORDS})
WHERE scrape_success IS NOT TRUE GROUP BY ALL
"""

FAILURE_STREAKS = """
WITH tries AS (
    SELECT platform, address_label, run_id, min(scrape_timestamp) AS tried_at, bool_or(scrape_success IS TRUE) AS worked
    FROM observations GROUP BY ALL
),
grouped AS (
    SELECT *, count(*) FILTER (WHERE worked)
              OVER (PARTITION BY platform, address_label ORDER BY tried_at DESC, run_id DESC) AS successes_ahead
    FROM tries
)
SELECT platform, address_label, first(run_id ORDER BY tried_at, run_id) AS first_run_id, min(tried_at) AS started_at,
       max(tried_at) FILTER (WHERE NOT worked) AS last_failed_at, count(*) FILTER (WHERE NOT worked) AS attempts,
       max(tried_at) FILTER (WHERE worked) AS recovered_at
FROM grouped GROUP BY platform, address_label, successes_ahead HAVING attempts >= 3
"""

COVERAGE_GAPS = f"""
WITH cells AS (
    SELECT platform, address_label, product_id, count(record_id) AS records,
           max(scrape_timestamp) FILTER (WHERE scrape_success) AS last_success
    FROM ({EXPECTED_GRID}) LEFT JOIN {DISTINCT_RECORDS} USING (platform, address_label, product_id) GROUP BY ALL
)
SELECT platform, address_label, product_id,
       CASE WHEN records = 0 THEN 'never_tried' WHEN last_success IS NULL THEN 'never_succeeded'
            ELSE 'stale' END AS status,
       records, last_success
FROM cells
WHERE last_success IS NULL OR last_success < (SELECT max(scrape_timestamp) FROM observations) - INTERVAL 168 HOURS
"""

SELECTOR_DRIFT = f"""
WITH counts AS (
    SELECT run_id, started_at, platform, field, priority, count(*) AS pages,
           count(*) FILTER (WHERE first_visible) AS hits
    FROM {SNAPSHOT_VISITS} JOIN scrape_runs USING (run_id) JOIN selector_rules USING (platform)
    LEFT JOIN ({SELECTOR_HITS}) USING (visit_id, field, priority) GROUP BY ALL
),
compared AS (
    SELECT * EXCLUDE (started_at), CAST(sum(pages) OVER so_far - pages AS BIGINT) AS earlier_pages,
           CAST(sum(hits) OVER so_far - hits AS BIGINT) AS earlier_hits
    FROM counts WINDOW so_far AS (PARTITION BY platform, field, priority ORDER BY started_at, run_id)
)
SELECT *, pages >= 5 AND earlier_pages >= 5 AND 2 * earlier_hits >= earlier_pages
          AND 2 * hits * earlier_pages < earlier_hits * pages AS broken
FROM compared
"""
