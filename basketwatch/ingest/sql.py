"""DuckDB reference queries for the exports and their control totals, used by the tests to verify job output."""

from basketwatch.operators.sql import ZONE
from basketwatch.sources.schemas import RECORD_FIELDS

RESULTS_EXPORT = """
SELECT unnest(['json', 'csv', 'platform_json']) AS output, * FROM (
    SELECT replace(lower(platform), ' ', '_') AS platform_key, count(*) AS records,
           count(*) FILTER (WHERE scrape_success) AS successes,
           count(*) FILTER (WHERE scrape_success IS NULL) AS null_flags,
           coalesce(sum(product_price), 0) AS price_sum,
           CAST(coalesce(sum(estimated_delivery_minutes), 0) AS BIGINT) AS minutes_sum,
           CAST(sum(coalesce(length(active_promotions), 0) + coalesce(length(error_message), 0)) AS BIGINT)
               AS text_chars,
           max(scrape_timestamp) AS last_scrape
    FROM observations GROUP BY 1
)
"""

DASHBOARD_FOLDER_EXPORT = f"""
WITH failed AS (SELECT run_id FROM observations GROUP BY run_id HAVING bool_or(scrape_success) IS NOT TRUE),
exported AS (
    SELECT run_id, 'live' AS source, {", ".join(RECORD_FIELDS)} FROM observations ANTI JOIN failed USING (run_id)
    UNION ALL
    SELECT unnest((SELECT list(run_id) FROM failed)), 'sample', {", ".join(RECORD_FIELDS)} FROM sample_observations
)
SELECT * REPLACE ({ZONE} AS zone_type) FROM exported
"""
