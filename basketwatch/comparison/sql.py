"""DuckDB reference queries that the tests use to verify the comparison jobs."""

from basketwatch.operators.sql import FOCAL_PREDICATE, ZONE, rounded
from basketwatch.settings import HEAT_MAP_COLUMNS


def _rounded_aggregates_sql(
    column: str, name: str, digits: int, figures: str = "mean median min max"
) -> str:
    return ", ".join(
        f"{rounded(f'{stat}({column})', digits)} AS {stat}_{name}"
        for stat in figures.split()
    )


PRICE_COMPARISON = f"""
SELECT platform, product_name, {_rounded_aggregates_sql("product_price", "price", 2)}, count(product_price) AS sample_count
FROM observations WHERE scrape_success AND product_name IS NOT NULL GROUP BY ALL
"""

DELIVERY_FEE_COMPARISON = f"""
SELECT platform, {_rounded_aggregates_sql("delivery_fee", "delivery_fee", 2)},
       {rounded("avg(service_fee)", 2)} AS mean_service_fee, count(*) AS sample_count
FROM observations WHERE scrape_success AND delivery_fee IS NOT NULL GROUP BY ALL
"""

DELIVERY_TIME_COMPARISON = f"""
SELECT platform, {_rounded_aggregates_sql("estimated_delivery_minutes", "delivery_minutes", 1, "mean median")},
       min(estimated_delivery_minutes) AS min_delivery_minutes,
       max(estimated_delivery_minutes) AS max_delivery_minutes, count(*) AS sample_count
FROM observations WHERE scrape_success AND estimated_delivery_minutes IS NOT NULL GROUP BY ALL
"""

TOTAL_COST_COMPARISON = f"""
SELECT platform, product_name, {_rounded_aggregates_sql("total_final_price", "total_price", 2, "mean median")},
       count(*) AS sample_count
FROM observations WHERE scrape_success AND total_final_price IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
"""

_PLACE_MEANS = f"""
    {rounded("avg(product_price)", 2)} AS mean_product_price,
    {rounded("avg(delivery_fee)", 2)} AS mean_delivery_fee,
    {rounded("avg(total_final_price)", 2)} AS mean_total_price,
    {rounded("avg(estimated_delivery_minutes)", 2)} AS mean_delivery_minutes,
    count(product_price) AS sample_count
"""

GEOGRAPHIC_COMPARISON = f"""
SELECT platform, city, {_PLACE_MEANS} FROM observations WHERE scrape_success AND city IS NOT NULL GROUP BY ALL
"""

ZONE_TYPE_COMPARISON = f"""
SELECT platform, {ZONE} AS zone_type, {_PLACE_MEANS}
FROM observations WHERE scrape_success AND zone_type IS NOT NULL GROUP BY 1, 2
"""

PROMOTION_SUMMARY = f"""
SELECT platform, count(*) AS total_records, count(active_promotions) AS records_with_promo,
       {rounded("count(active_promotions) / count(*) * 100", 1)} AS promotion_rate_pct
FROM observations WHERE scrape_success GROUP BY ALL
"""


def _side_means_sql(column: str, name: str) -> str:
    return (
        f"avg({column}) FILTER (WHERE {FOCAL_PREDICATE}) AS focal_{name},"
        f" avg({column}) FILTER (WHERE NOT {FOCAL_PREDICATE}) AS competitor_{name}"
    )


def _rounded_side_means_sql(name: str, digits: int) -> str:
    return ", ".join(
        f"CASE WHEN comparable THEN {rounded(f'sides.{side}_{name}', digits)} END AS {side}_{name}"
        for side in ("focal", "competitor")
    )


_SIDES = f"""
    count(DISTINCT {FOCAL_PREDICATE}) = 2 AS comparable, {_side_means_sql("product_price", "price")},
    {_side_means_sql("delivery_fee", "fee")}, {_side_means_sql("estimated_delivery_minutes", "minutes")},
    {_side_means_sql("total_final_price", "total")},
    (focal_price - competitor_price) / nullif(competitor_price, 0) * 100 AS gap
"""

_POSITION = f"""
    if(comparable, 'computed', 'insufficient_data') AS status, {_rounded_side_means_sql("price", 2)},
    {rounded("gap", 1)} AS price_difference_pct,
    CASE WHEN comparable IS NOT TRUE THEN NULL WHEN gap < -2 - 1e-9 THEN 'cheaper'
         WHEN gap > 2 + 1e-9 THEN 'more_expensive' ELSE 'similar' END AS price_position,
    {_rounded_side_means_sql("fee", 2)}, {_rounded_side_means_sql("minutes", 1)}, {_rounded_side_means_sql("total", 2)}
"""

COMPETITIVE_POSITION = f"SELECT {_POSITION} FROM (SELECT {_SIDES} FROM observations WHERE scrape_success) sides"

POSITION_BY_RUN = f"""
SELECT run_id, {_POSITION}
FROM (SELECT DISTINCT run_id FROM observations)
LEFT JOIN (SELECT run_id, {_SIDES} FROM observations WHERE scrape_success GROUP BY run_id) sides USING (run_id)
"""

_HEAT_MAP_CELLS = ", ".join(
    f"max(mean_total_price) FILTER (WHERE platform = '{platform}') AS {name}"
    for platform, name in HEAT_MAP_COLUMNS.items()
)

GEO_PIVOT = f"""
SELECT city, {_HEAT_MAP_CELLS} FROM ({GEOGRAPHIC_COMPARISON})
WHERE mean_total_price IS NOT NULL AND platform IN {tuple(HEAT_MAP_COLUMNS)} GROUP BY city
"""

POSITION_CUBE = f"""
SELECT CAST(grouping(c, z, p) AS INTEGER) AS level, coalesce(c, '(all)') AS city, coalesce(z, '(all)') AS zone_type,
       coalesce(p, '(all)') AS product_name, count(*) AS records, count(DISTINCT address_label) AS addresses,
       {_side_means_sql("product_price", "price")}, {_side_means_sql("total_final_price", "total")}
FROM (
    SELECT *, coalesce(city, '(unknown)') AS c, coalesce({ZONE}, '(unknown)') AS z,
           coalesce(product_name, '(unknown)') AS p
    FROM observations WHERE scrape_success
)
GROUP BY CUBE (c, z, p) HAVING count(*) > 0
"""
