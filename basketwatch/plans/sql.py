"""DuckDB reference queries for the end-to-end jobs. The tests compare job output against them."""

from basketwatch.comparison import sql as comparisons
from basketwatch.extraction.sql import COLLECTION_RUN
from basketwatch.findings.sql import FINDING_COLUMNS, ranked_findings_sql
from basketwatch.settings import FOCAL_PLATFORM

FULL_RUN = f"""
WITH collected AS MATERIALIZED ({COLLECTION_RUN}),
sources AS (
    SELECT DISTINCT run_id,
           if(run_id IN (SELECT run_id FROM collected WHERE scrape_success), 'live', 'sample') AS source
    FROM visits
),
used AS MATERIALIZED (
    SELECT * FROM collected JOIN sources USING (run_id) WHERE source = 'live'
    UNION ALL BY NAME
    SELECT *, unnest((SELECT list(run_id) FROM sources WHERE source = 'sample')) AS run_id FROM sample_observations
),
counts AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE scrape_success) AS ok FROM used GROUP BY run_id)
SELECT run_id, source, coalesce(n, 0) AS records, coalesce(ok, 0) AS successes,
       coalesce(insight_number, 0) AS insight_number, {FINDING_COLUMNS}
FROM sources LEFT JOIN counts USING (run_id)
LEFT JOIN {ranked_findings_sql("used", "run_id")} ON scope = run_id AND insight_number <= 5
"""


def _unpivot_metrics(result_name: str, query: str, item_col: str | None = None) -> str:
    keys = f"platform, {item_col}" if item_col else "platform"
    return f"""
    SELECT '{result_name}' AS result, platform, item, metric, value
    FROM (SELECT platform, {item_col or repr("")} AS item, CAST(COLUMNS(* EXCLUDE ({keys})) AS DOUBLE) FROM ({query}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (platform, item))))
    """


_COMPUTED_POSITION = f"""
SELECT '{FOCAL_PLATFORM}' AS platform, * EXCLUDE (status) FROM ({comparisons.COMPETITIVE_POSITION})
WHERE status = 'computed'
"""

FULL_ANALYSIS = " UNION ALL ".join(
    [
        _unpivot_metrics(
            "price_comparison", comparisons.PRICE_COMPARISON, "product_name"
        ),
        _unpivot_metrics(
            "delivery_fee_comparison", comparisons.DELIVERY_FEE_COMPARISON
        ),
        _unpivot_metrics(
            "delivery_time_comparison", comparisons.DELIVERY_TIME_COMPARISON
        ),
        _unpivot_metrics(
            "total_cost_comparison", comparisons.TOTAL_COST_COMPARISON, "product_name"
        ),
        _unpivot_metrics(
            "geographic_comparison", comparisons.GEOGRAPHIC_COMPARISON, "city"
        ),
        _unpivot_metrics(
            "zone_type_comparison", comparisons.ZONE_TYPE_COMPARISON, "zone_type"
        ),
        _unpivot_metrics("promotion_summary", comparisons.PROMOTION_SUMMARY),
        _unpivot_metrics("competitive_position", _COMPUTED_POSITION, "price_position"),
    ]
)
