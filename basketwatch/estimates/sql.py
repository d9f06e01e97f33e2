"""DuckDB reference query that the tests use to verify the ``frequent_promotions`` job."""

FREQUENT_PROMOTIONS = """
WITH counts AS (
    SELECT platform, lower(trim(active_promotions, ' ')) AS promotion, count(*) AS estimated_records
    FROM observations WHERE scrape_success AND active_promotions IS NOT NULL GROUP BY ALL
)
SELECT platform,
       CAST(row_number() OVER (PARTITION BY platform ORDER BY estimated_records DESC, promotion) AS INTEGER)
           AS position,
       promotion, estimated_records,
       CAST(sum(estimated_records) OVER (PARTITION BY platform) AS BIGINT) AS promoted_records
FROM counts QUALIFY position <= 10
"""
