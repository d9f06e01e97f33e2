"""DuckDB reference queries for the charts, dashboard and report metrics. Tests compare job output against them."""

from basketwatch import settings
from basketwatch.comparison import sql as comparisons
from basketwatch.findings.sql import ranked_findings_sql
from basketwatch.operators.sql import ZONE, rounded, zone_label
from basketwatch.sources.schemas import RECORD_FIELDS

_FILTERED_OBSERVATIONS = f"""
SELECT * FROM main.observations
WHERE platform IN {settings.DASHBOARD_PLATFORMS} AND city IN {settings.DASHBOARD_CITIES}
  AND product_name IS NOT NULL AND {ZONE} IN {settings.DASHBOARD_ZONES}
"""

_COUNTS = "(SELECT count(*) AS records, count(*) FILTER (WHERE scrape_success) AS successes FROM observations)"
_POSITION = (
    f"(SELECT * FROM ({comparisons.COMPETITIVE_POSITION}) WHERE status = 'computed')"
)
_TOP_FINDINGS = f"(SELECT * FROM {ranked_findings_sql()} WHERE insight_number <= 5)"

EXECUTIVE_SUMMARY = f"""
SELECT unnest(['records', 'successes', 'success_rate_pct']) AS item,
       unnest([records, successes, 100 * successes / records]) AS value,
       NULL AS other_value, NULL AS delta, NULL AS label
FROM {_COUNTS} WHERE records > 0
UNION ALL
SELECT unnest(['price', 'minutes', 'total', 'fee']),
       unnest([focal_price, focal_minutes, focal_total, if(focal_fee > 0, focal_fee, NULL)]),
       unnest([competitor_price, competitor_minutes, competitor_total, if(competitor_fee > 0, competitor_fee, NULL)]),
       unnest([price_difference_pct, focal_minutes - competitor_minutes, focal_total - competitor_total]),
       unnest([price_position])
FROM {_POSITION}
UNION ALL
SELECT 'finding_' || insight_number, focal_value, other_value, diff, rule_seq || ':' || outcome FROM {_TOP_FINDINGS}
"""

DASHBOARD_VIEW = f"WITH observations AS ({_FILTERED_OBSERVATIONS}) {EXECUTIVE_SUMMARY}"

DASHBOARD_EXPORT = f"SELECT {', '.join(RECORD_FIELDS)} FROM ({_FILTERED_OBSERVATIONS})"

_METRIC_FORMATS = {
    "price_difference_pct": "printf('%+.1f%%', price_difference_pct)",
    **{
        f"{side}_{metric}": template.format(f"{side}_{metric}")
        for side in ("focal", "competitor")
        for metric, template in {
            "price": "printf('$%.2f', {})",
            "fee": "printf('$%.2f', {})",
            "total": "printf('$%.2f', {})",
            "minutes": "printf('%.0f', round_even({}, 0))",
        }.items()
    },
}

REPORT_BUILD = f"""
SELECT unnest(['records', 'successes']) AS item, CAST(unnest([records, successes]) AS VARCHAR) AS shown FROM {_COUNTS}
UNION ALL
SELECT unnest({list(_METRIC_FORMATS)}), unnest([{", ".join(_METRIC_FORMATS.values())}]) FROM {_POSITION}
UNION ALL
SELECT 'finding_' || insight_number, upper(category || '/' || priority) FROM {_TOP_FINDINGS}
"""

CHART_SERIES = f"""
WITH bars (chart, x, series, y, error_up, error_down) AS (
    SELECT 'delivery_time', platform, platform, mean_delivery_minutes, max_delivery_minutes - mean_delivery_minutes,
           mean_delivery_minutes - min_delivery_minutes
    FROM ({comparisons.DELIVERY_TIME_COMPARISON})
    UNION ALL
    SELECT 'price', product_name, platform, mean_price, NULL, NULL FROM ({comparisons.PRICE_COMPARISON})
    UNION ALL
    SELECT 'total_cost', product_name, platform, mean_total_price, NULL, NULL FROM ({comparisons.TOTAL_COST_COMPARISON})
    UNION ALL
    SELECT unnest(['delivery_fee', 'service_fee']), platform, platform,
           unnest([mean_delivery_fee, coalesce(mean_service_fee, 0)]), NULL, NULL
    FROM ({comparisons.DELIVERY_FEE_COMPARISON})
    UNION ALL
    SELECT 'promotion', platform, platform, promotion_rate_pct, NULL, NULL FROM ({comparisons.PROMOTION_SUMMARY})
    UNION ALL
    SELECT 'city_total', city, platform, mean_total_price, NULL, NULL FROM ({comparisons.GEOGRAPHIC_COMPARISON})
    UNION ALL
    SELECT unnest(['zone_fee', 'zone_price']), {zone_label("zone_type")}, platform,
           unnest([mean_delivery_fee, mean_product_price]), NULL, NULL
    FROM ({comparisons.ZONE_TYPE_COMPARISON})
)
SELECT bars.*, coalesce(colour, '#888888') AS colour FROM bars LEFT JOIN platforms ON name = series
"""

PRESENCE_FLAGS = f"""
SELECT platform, city, bool_or(ok AND product_name IS NOT NULL) AS has_prices,
       bool_or(ok AND product_name IS NOT NULL AND total_final_price IS NOT NULL) AS has_totals,
       bool_or(ok AND delivery_fee IS NOT NULL) AS has_fees,
       bool_or(ok AND estimated_delivery_minutes IS NOT NULL) AS has_times,
       bool_or(ok AND zone_type IS NOT NULL AND product_price IS NOT NULL) AS has_zone_prices,
       bool_or(ok AND zone_type IS NOT NULL AND coalesce({rounded("zone_fee", 2)}, 0) > 0) AS has_zone_fees
FROM (
    SELECT *, scrape_success IS TRUE AS ok,
           avg(delivery_fee) OVER (PARTITION BY platform, city, scrape_success, {ZONE}) AS zone_fee
    FROM observations WHERE city IS NOT NULL
)
GROUP BY platform, city
"""

FACET_VALUES = f"""
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value) AS position,
       if(facet = 'zone_type', {zone_label("value")}, value) AS label
FROM (
    SELECT DISTINCT unnest(['platform', 'city', 'product_name', 'zone_type']) AS facet,
           unnest([platform, city, product_name, {ZONE}]) AS value
    FROM observations
)
WHERE value IS NOT NULL
"""
