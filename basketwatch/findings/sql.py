"""DuckDB reference queries for the findings. Tests compare job output against them."""

from basketwatch.comparison import sql as comparisons
from basketwatch.operators.sql import FOCAL_PREDICATE, WEEK, ZONE, rounded

FINDING_COLUMNS = (
    "rule_seq, outcome, category, priority, focal_value, other_value, diff, entity"
)


def ranked_findings_sql(source: str = "observations", scope: str = "0") -> str:
    """Build a subquery of all findings in ``source``, ranked by priority within each ``scope`` value."""
    return f"""(
    WITH ok AS (SELECT *, {scope} AS scope, {FOCAL_PREDICATE} AS own FROM {source} WHERE scrape_success),
    per_platform AS (
        SELECT scope, platform, own, {rounded("avg(estimated_delivery_minutes)", 1)} AS mins,
               {rounded("avg(delivery_fee)", 2)} AS fee,
               {rounded("avg(service_fee) FILTER (WHERE delivery_fee IS NOT NULL)", 2)} AS service,
               {rounded("count(active_promotions) / count(*) * 100", 1)} AS rate
        FROM ok GROUP BY ALL
    ),
    per_city AS (
        SELECT scope, city, {rounded("avg(product_price)", 2)} AS price
        FROM ok WHERE own AND city IS NOT NULL AND product_price IS NOT NULL GROUP BY ALL
    ),
    per_product AS (
        SELECT scope, platform, own, product_name, {rounded("avg(total_final_price)", 2)} AS total
        FROM ok WHERE product_name IS NOT NULL GROUP BY ALL
    ),
    prices AS (
        SELECT scope, avg(product_price) FILTER (WHERE own) AS a, avg(product_price) FILTER (WHERE NOT own) AS b,
               (a - b) / nullif(b, 0) * 100 AS d
        FROM ok GROUP BY scope HAVING count(DISTINCT own) = 2
    ),
    times AS (
        SELECT scope, max(mins) FILTER (WHERE own) AS a, min(mins) FILTER (WHERE NOT own) AS b, a - b AS d,
               first(platform ORDER BY mins NULLS LAST, platform) FILTER (WHERE NOT own) AS entity
        FROM per_platform GROUP BY scope
    ),
    fees AS (
        SELECT scope, max(fee + coalesce(service, 0)) FILTER (WHERE own) AS a,
               avg(fee) FILTER (WHERE NOT own) + coalesce(avg(service) FILTER (WHERE NOT own), 0) AS b,
               (a - b) / nullif(b, 0) * 100 AS d
        FROM per_platform GROUP BY scope
    ),
    rates AS (
        SELECT scope, max(rate) FILTER (WHERE own) AS a, avg(rate) FILTER (WHERE NOT own) AS b, a - b AS d
        FROM per_platform GROUP BY scope
    ),
    spreads AS (
        SELECT scope, max(price) AS a, min(price) AS b, (a - b) / nullif(avg(price), 0) * 100 AS d,
               first(city ORDER BY price DESC, city) || '|' || first(city ORDER BY price, city) AS entity
        FROM per_city GROUP BY scope HAVING count(*) >= 2
    ),
    totals AS (
        SELECT scope, avg(total) FILTER (WHERE own) AS a, avg(total) FILTER (WHERE NOT own) AS b,
               (a - b) / nullif(b, 0) * 100 AS d
        FROM per_product GROUP BY scope
    ),
    zones AS (
        SELECT scope, {rounded(f"avg(delivery_fee) FILTER (WHERE {ZONE} = 'popular')", 2)} AS a,
               {rounded(f"avg(delivery_fee) FILTER (WHERE {ZONE} = 'wealthy')", 2)} AS b
        FROM ok WHERE own GROUP BY scope
    ),
    found (scope, {FINDING_COLUMNS}) AS (
        SELECT scope, 1, CASE WHEN d > 2 + 1e-9 THEN 'more_expensive' WHEN d < -2 - 1e-9 THEN 'cheaper'
                              ELSE 'similar' END,
               'pricing', if(d > 2 + 1e-9, 'high', 'medium'), {rounded("a", 2)}, {rounded("b", 2)}, {rounded("d", 1)},
               NULL
        FROM prices
        UNION ALL
        SELECT scope, 2, if(d > 0, 'slower', 'faster'), 'operations', if(d > 0, 'high', 'medium'), a, b, d, entity
        FROM times WHERE abs(d) > 3 + 1e-9
        UNION ALL
        SELECT scope, 3, if(d > 0, 'higher', 'lower'), 'pricing', if(d > 0, 'high', 'medium'), a, b, d, NULL
        FROM fees WHERE abs(d) > 5 + 1e-9
        UNION ALL
        SELECT scope, 4, if(d > 0, 'more', 'fewer'), 'marketing', if(d > 0, 'low', 'medium'), a, b, d, NULL
        FROM rates WHERE abs(d) > 5 + 1e-9
        UNION ALL
        SELECT scope, 5, 'wide_spread', 'strategy', 'medium', a, b, d, entity FROM spreads WHERE d > 10 + 1e-9
        UNION ALL
        SELECT scope, 6, if(d > 0, 'higher', 'lower'), 'strategy', 'high', a, b, d, NULL
        FROM totals WHERE abs(d) > 3 + 1e-9
        UNION ALL
        SELECT scope, 7, 'popular_pays_more', 'operations', 'high', a, b, a - b, NULL FROM zones WHERE a > b
    )
    SELECT *, CAST(row_number() OVER (
        PARTITION BY scope ORDER BY list_position(['high', 'medium', 'low'], priority), rule_seq
    ) AS INTEGER) AS insight_number
    FROM found
    )"""


def _single_finding_sql(rule_seq: int) -> str:
    return f"SELECT {FINDING_COLUMNS} FROM {ranked_findings_sql()} WHERE rule_seq = {rule_seq}"


FINDING_PRICE_POSITION = _single_finding_sql(1)
FINDING_DELIVERY_TIME = _single_finding_sql(2)
FINDING_FEE_STRUCTURE = _single_finding_sql(3)
FINDING_PROMOTIONS = _single_finding_sql(4)
FINDING_GEO_SPREAD = _single_finding_sql(5)
FINDING_TOTAL_COST = _single_finding_sql(6)
FINDING_ZONE_FEES = _single_finding_sql(7)

# Ranked findings without messages, to avoid duplicating the templates in SQL.
FINDING_FIGURES = (
    f"SELECT insight_number, {FINDING_COLUMNS} FROM {ranked_findings_sql()}"
)

FINDINGS_BY_CITY = f"""
SELECT scope AS city, insight_number, {FINDING_COLUMNS} FROM {ranked_findings_sql(scope="city")}
WHERE scope IS NOT NULL AND insight_number <= 5
"""

WEEKLY_FINDING_CHANGES = f"""
WITH active AS (
    SELECT DISTINCT city, {WEEK} AS week, unnest([1, 2, 3, 4, 5, 6, 7]) AS rule_seq
    FROM observations WHERE scrape_success AND city IS NOT NULL
),
fired AS (
    SELECT scope.city AS city, scope.week AS week, rule_seq, outcome
    FROM {ranked_findings_sql(scope=f"struct_pack(city, week := {WEEK})")}
),
states AS (
    SELECT city, week, rule_seq, coalesce(outcome, 'none') AS state
    FROM active LEFT JOIN fired USING (city, week, rule_seq)
)
SELECT later.city, later.week, later.rule_seq, earlier.state AS previous_outcome, later.state AS outcome,
       CASE WHEN earlier.state = 'none' THEN 'opened' WHEN later.state = 'none' THEN 'closed'
            ELSE 'changed' END AS change
FROM states later JOIN states earlier
  ON later.city = earlier.city AND later.rule_seq = earlier.rule_seq AND later.week = earlier.week + 7
WHERE later.state <> earlier.state
"""

FASTEST_COMPETITOR = f"""
WITH times AS ({comparisons.DELIVERY_TIME_COMPARISON})
SELECT platform AS competitor, mean_delivery_minutes AS competitor_minutes,
       (SELECT mean_delivery_minutes FROM times WHERE {FOCAL_PREDICATE}) AS focal_minutes,
       (SELECT mean_delivery_minutes FROM times WHERE {FOCAL_PREDICATE}) - mean_delivery_minutes AS lag_minutes
FROM times WHERE NOT {FOCAL_PREDICATE} ORDER BY mean_delivery_minutes, platform LIMIT 1
"""

CITY_PRICE_SPREAD = f"""
SELECT count(*) AS cities, first(city ORDER BY price DESC, city) AS dearest_city, max(price) AS dearest_price,
       first(city ORDER BY price, city) AS cheapest_city, min(price) AS cheapest_price,
       max(price) - min(price) AS spread, spread / nullif(avg(price), 0) * 100 AS spread_pct
FROM (SELECT *, mean_product_price AS price FROM ({comparisons.GEOGRAPHIC_COMPARISON}))
WHERE {FOCAL_PREDICATE} AND price IS NOT NULL HAVING count(*) > 0
"""

MEAN_OF_MEANS = f"""
WITH pooled AS ({comparisons.COMPETITIVE_POSITION}), totals AS ({comparisons.TOTAL_COST_COMPARISON})
SELECT 'focal' AS side, focal_total AS mean_over_records,
       (SELECT avg(mean_total_price) FROM totals WHERE {FOCAL_PREDICATE}) AS mean_over_products
FROM pooled
UNION ALL
SELECT 'competitors', competitor_total, (SELECT avg(mean_total_price) FROM totals WHERE NOT {FOCAL_PREDICATE}) FROM pooled
"""
