"""DuckDB reference queries for scrape planning and snapshot parsing. Tests compare job output against them."""

from basketwatch.operators.sql import WHITE_SPACE
from basketwatch.settings import DEFAULT_ADDRESS_CAP

EXPECTED_GRID = f"""
WITH places AS (
    SELECT *, row_number() OVER (ORDER BY ordinal, label) <= {DEFAULT_ADDRESS_CAP} AS in_default_run FROM addresses
),
visited AS (SELECT *, unnest((SELECT list(name) FROM platforms WHERE enabled)) AS platform FROM places),
cells AS (SELECT *, unnest((SELECT list(product_id) FROM products)) AS product_id FROM visited)
SELECT platform, label AS address_label, product_id, city, zone_type, product_name, restaurant, in_default_run
FROM cells JOIN products USING (product_id)
"""

RESUME_WORKLIST = """
WITH planned AS (
    SELECT run_id, unnest((SELECT list(name) FROM platforms WHERE enabled)) AS platform, label AS address_label,
           restaurant, ordinal
    FROM scrape_runs JOIN addresses USING (panel) WHERE finished_at IS NULL
)
SELECT run_id, platform, address_label, restaurant,
       row_number() OVER (PARTITION BY run_id, platform ORDER BY ordinal, address_label) AS position
FROM planned
ANTI JOIN visits USING (run_id, platform, address_label)
ANTI JOIN observations USING (run_id, platform, address_label)
"""

_PRICE = r"TRY_CAST(regexp_extract(replace(replace(text, ',', ''), ' ', ''), '[0-9]+(\.[0-9]+)?') AS DOUBLE)"
_FEE = (
    f"if(contains(lower(text), 'gratis') OR contains(lower(text), 'free'), 0, {_PRICE})"
)
_RANGE = f"'([0-9]+){WHITE_SPACE}*-{WHITE_SPACE}*([0-9]+)'"
_MINUTES = f"""CAST(if(
    regexp_matches(text, {_RANGE}),
    (CAST(TRY_CAST(regexp_extract(text, {_RANGE}, 1) AS INTEGER) AS BIGINT)
     + TRY_CAST(regexp_extract(text, {_RANGE}, 2) AS INTEGER)) // 2,
    TRY_CAST(regexp_extract(text, '[0-9]+') AS INTEGER)
) AS INTEGER)"""

NORMALIZE_QUOTES = f"""
SELECT text, count(*) AS nodes, {_PRICE} AS price, {_FEE} AS fee, {_MINUTES} AS minutes
FROM (SELECT DISTINCT * FROM page_nodes) WHERE text IS NOT NULL AND ordinal = last_ordinal GROUP BY text
"""

SNAPSHOT_VISITS = (
    "(SELECT DISTINCT * FROM visits SEMI JOIN page_nodes USING (visit_id))"
)

_MATCHES = """(
    SELECT DISTINCT visit_id, run_id, field, priority, ordinal, last_ordinal, text, visible
    FROM (
        SELECT n.*, v.run_id, r.* EXCLUDE (tag), list_filter(n.attrs, lambda a: a.name = r.attr)[1].value AS content
        FROM page_nodes n JOIN visits v USING (visit_id) JOIN selector_rules r USING (platform)
        WHERE r.tag IS NULL OR r.tag = n.tag
    )
    WHERE (attr IS NULL OR content IS NOT NULL AND coalesce(len(list_filter(
              attr_values, lambda e: NOT if(attr_op = 'equals', content = e, contains(content, e)))), 0) = 0)
      AND coalesce(len(list_filter(
              text_contains, lambda e: e IS NOT NULL AND contains(lower(text), lower(e)) IS NOT TRUE)), 0) = 0
)"""

SELECTOR_HITS = f"""
SELECT visit_id, field, priority, count(*) AS matches, min(ordinal) AS first_ordinal,
       first(visible IS TRUE ORDER BY ordinal) AS first_visible
FROM {_MATCHES} GROUP BY ALL
"""

_CARD_TABLES = f"""
    matched AS {_MATCHES},
    wanted AS (
        SELECT visit_id, product_id, product_name
        FROM {SNAPSHOT_VISITS} JOIN scrape_runs USING (run_id) JOIN products USING (restaurant)
    ),
    first_cards AS (
        SELECT * FROM wanted JOIN matched USING (visit_id)
        WHERE field = 'product' AND contains(lower(text), lower(product_name))
        QUALIFY row_number() OVER (PARTITION BY visit_id, product_id, priority ORDER BY ordinal) = 1
    ),
    cards AS (
        SELECT visit_id, product_id, ordinal AS card_ordinal, last_ordinal AS card_end FROM first_cards WHERE visible
        QUALIFY row_number() OVER (PARTITION BY visit_id, product_id ORDER BY priority) = 1
    ),
    first_inside AS (
        SELECT *, if(field = 'price', {_PRICE}, NULL) AS price FROM cards JOIN matched USING (visit_id)
        WHERE ordinal > card_ordinal AND ordinal <= card_end
        QUALIFY row_number() OVER (PARTITION BY visit_id, product_id, field, priority ORDER BY ordinal) = 1
    )
"""

_PRODUCT_READINGS = f"""(
    WITH {_CARD_TABLES},
    readings AS (
        SELECT visit_id, product_id, first(price ORDER BY priority) FILTER (WHERE price IS NOT NULL) AS product_price,
               min(priority) FILTER (WHERE price IS NOT NULL) AS price_priority,
               first(text ORDER BY priority) FILTER (WHERE field = 'promo') AS active_promotions,
               bool_or(field = 'price') AS price_offered
        FROM first_inside WHERE visible GROUP BY ALL
    )
    SELECT visit_id, product_id, card_ordinal, product_price, price_priority, active_promotions, price_offered
    FROM wanted LEFT JOIN cards USING (visit_id, product_id) LEFT JOIN readings USING (visit_id, product_id)
)"""

PRODUCT_QUOTES = f"SELECT * EXCLUDE (price_offered) FROM {_PRODUCT_READINGS}"

_FIRST_MATCHES = f"""(
    SELECT * FROM {_MATCHES}
    QUALIFY row_number() OVER (PARTITION BY visit_id, field, priority ORDER BY ordinal) = 1 AND visible
)"""


def _first_parsed_value_sql(
    field: str, value_expr: str, alias: str, condition: str
) -> str:
    return f"""(
        SELECT visit_id, {value_expr} AS {alias}, priority AS {field}_priority FROM offers
        WHERE field = '{field}' AND {condition} QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY priority) = 1
    )"""


DELIVERY_QUOTES = f"""
WITH offers AS {_FIRST_MATCHES}
SELECT * FROM (SELECT visit_id FROM {SNAPSHOT_VISITS})
LEFT JOIN {_first_parsed_value_sql("time", _MINUTES, "estimated_delivery_minutes", f"{_MINUTES} IS NOT NULL")} USING (visit_id)
LEFT JOIN {_first_parsed_value_sql("fee", _FEE, "delivery_fee", "text IS NOT NULL")} USING (visit_id)
LEFT JOIN {_first_parsed_value_sql("service", _PRICE, "service_fee", "true")} USING (visit_id)
"""

PARSE_COVERAGE = f"""
WITH terms AS (
    SELECT visit_id, unnest(['time', 'fee', 'service']) AS field,
           unnest([estimated_delivery_minutes, delivery_fee, service_fee]) AS reading
    FROM ({DELIVERY_QUOTES})
),
sought AS (
    SELECT visit_id, field, shown, reading
    FROM terms LEFT JOIN (SELECT DISTINCT visit_id, field, true AS shown FROM {_FIRST_MATCHES}) USING (visit_id, field)
    UNION ALL
    SELECT visit_id, 'price', price_offered, product_price FROM {_PRODUCT_READINGS} WHERE card_ordinal IS NOT NULL
)
SELECT platform, field, count(*) AS attempts, count(*) FILTER (WHERE shown) AS offered, count(reading) AS parsed,
       100 * parsed / nullif(offered, 0) AS parsed_pct
FROM sought JOIN {SNAPSHOT_VISITS} USING (visit_id) GROUP BY platform, field
"""

EXTRACTION_AUDIT = f"""
WITH {_CARD_TABLES},
sought AS (
    SELECT *, unnest(['price', 'promo']) AS field FROM cards
    UNION ALL BY NAME
    SELECT visit_id, '' AS product_id, unnest(['time', 'fee', 'service']) AS field FROM {SNAPSHOT_VISITS}
),
deciding AS (
    SELECT visit_id, product_id, field, priority, ordinal FROM first_inside
    WHERE visible AND (field = 'promo' OR price IS NOT NULL)
    UNION ALL
    SELECT visit_id, '', field, priority, ordinal FROM {_FIRST_MATCHES}
    WHERE field = 'service' OR (field = 'fee' AND text IS NOT NULL) OR (field = 'time' AND {_MINUTES} IS NOT NULL)
),
picks AS (
    SELECT * FROM deciding QUALIFY row_number() OVER (PARTITION BY visit_id, product_id, field ORDER BY priority) = 1
),
shown AS (SELECT * FROM node_labels SEMI JOIN (SELECT * FROM page_nodes WHERE visible) USING (visit_id, ordinal)),
attempted AS (
    SELECT *, EXISTS (
        SELECT 1 FROM shown WHERE shown.visit_id = sought.visit_id AND shown.node_role = sought.field
           AND coalesce(shown.ordinal > card_ordinal AND shown.ordinal <= card_end, true)) AS was_there
    FROM sought SEMI JOIN node_labels USING (visit_id)
),
counted AS (
    SELECT platform, field, coalesce(priority, 0) AS priority,
           CASE WHEN ordinal IS NULL THEN if(was_there, 'missed', 'absent') WHEN node_role = field THEN 'right'
                WHEN node_role <> field THEN 'wrong' ELSE 'unlabelled' END AS verdict,
           count(*) AS attempts, min(visit_id) AS example_visit_id
    FROM attempted JOIN {SNAPSHOT_VISITS} USING (visit_id)
    LEFT JOIN picks USING (visit_id, product_id, field) LEFT JOIN node_labels USING (visit_id, ordinal)
    GROUP BY ALL
)
SELECT * EXCLUDE (example_visit_id), 100 * attempts / sum(attempts) OVER (PARTITION BY platform, field) AS share_pct,
       example_visit_id
FROM counted
"""

COLLECTION_RUN = f"""
WITH cells AS (
    SELECT *, coalesce(exc_text, CASE WHEN address_ok IS NOT TRUE THEN 'Failed to set delivery address'
                                      WHEN restaurant_ok IS NOT TRUE THEN 'Restaurant not found' END) AS failure,
           if(failure IS NULL, visit_id, NULL) AS read_visit
    FROM (SELECT DISTINCT * FROM visits) JOIN scrape_runs USING (run_id) JOIN products USING (restaurant)
    JOIN (SELECT label AS address_label, city, zone_type FROM addresses) USING (address_label)
    WHERE platform IN (SELECT name FROM platforms WHERE enabled)
)
SELECT c.visit_id, run_id, platform, address_label, city, zone_type, c.product_id, product_name, product_price,
       delivery_fee, service_fee, estimated_delivery_minutes, active_promotions,
       product_price + coalesce(delivery_fee, 0) + coalesce(service_fee, 0) AS total_final_price,
       if(failure IS NULL, coalesce(c.restaurant_name, restaurant), NULL) AS restaurant_name,
       coalesce(visited_at, started_at) AS scrape_timestamp, product_price IS NOT NULL AS scrape_success,
       coalesce(failure, if(card_ordinal IS NULL, 'Product ''' || product_name || ''' not found on page', NULL))
           AS error_message
FROM cells c
LEFT JOIN ({PRODUCT_QUOTES}) p ON p.visit_id = read_visit AND p.product_id = c.product_id
LEFT JOIN ({DELIVERY_QUOTES}) d ON d.visit_id = read_visit
"""


def _normalize_text_sql(text: str) -> str:
    return f"trim(regexp_replace(lower({text}), '{WHITE_SPACE}+', ' ', 'g'), ' ')"


BASKET_CANDIDATES = f"""
WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant) AS all_pages
    FROM {SNAPSHOT_VISITS} JOIN scrape_runs USING (run_id)
),
entries AS (
    SELECT *, {_normalize_text_sql("text")} AS entry FROM shown JOIN page_nodes USING (visit_id) WHERE tag = 'h3' AND visible
)
SELECT restaurant, entry, count(DISTINCT platform) AS platforms, count(DISTINCT address_label) AS addresses,
       count(DISTINCT visit_id) AS pages, 100 * count(DISTINCT visit_id) / max(all_pages) AS page_share_pct
FROM entries ANTI JOIN (SELECT restaurant, {_normalize_text_sql("product_name")} AS entry FROM products) USING (restaurant, entry)
WHERE entry <> '' GROUP BY restaurant, entry HAVING count(DISTINCT platform) >= 2
"""
