"""DuckDB reference queries for the zone comparisons, used by the tests to verify job output."""

from basketwatch.operators.sql import DISTINCT_RECORDS, ZONE

ZONE_FEE_TEST = f"""
WITH fees AS (
    SELECT platform, address_label AS label, avg(delivery_fee) AS fee
    FROM {DISTINCT_RECORDS} WHERE scrape_success AND delivery_fee IS NOT NULL GROUP BY ALL
),
zones AS (
    SELECT platform, {ZONE} AS kind, count(*) AS n, avg(fee) AS mean_fee, var_samp(fee) / count(*) AS noise
    FROM fees JOIN addresses USING (label) GROUP BY ALL HAVING count(*) >= 2
)
SELECT platform, p.n AS popular_addresses, w.n AS wealthy_addresses,
       p.mean_fee AS popular_fee, w.mean_fee AS wealthy_fee,
       if(sqrt(p.noise + w.noise) < 1e-9, NULL, (p.mean_fee - w.mean_fee) / sqrt(p.noise + w.noise)) AS t_value,
       coalesce(abs(t_value) > 1.96, false) AS differs
FROM zones p JOIN zones w USING (platform) WHERE p.kind = 'popular' AND w.kind = 'wealthy'
"""

FREE_DELIVERY_SHARE = f"""
WITH fees AS (
    SELECT platform, address_label AS label, count(*) FILTER (WHERE delivery_fee = 0) / count(*) AS free,
           avg(delivery_fee) FILTER (WHERE delivery_fee <> 0) AS charged
    FROM {DISTINCT_RECORDS} WHERE scrape_success AND delivery_fee IS NOT NULL GROUP BY ALL
)
SELECT platform, {ZONE} AS zone_type, count(*) AS addresses, 100 * avg(free) AS free_pct,
       avg(charged) AS mean_charged_fee
FROM fees JOIN addresses USING (label) WHERE zone_type IS NOT NULL GROUP BY 1, 2
"""
