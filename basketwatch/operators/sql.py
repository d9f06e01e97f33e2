"""DuckDB SQL fragments shared by the reference queries that the tests compare job output against."""

from basketwatch.settings import FOCAL_PLATFORM

FOCAL_PREDICATE = f"platform = '{FOCAL_PLATFORM}'"
ZONE = "lower(trim(zone_type, ' '))"
SCRAPED_AT = "make_timestamp(epoch_us(scrape_timestamp))"
DAY = f"CAST({SCRAPED_AT} AS DATE)"
WEEK = f"CAST(date_trunc('week', {SCRAPED_AT}) AS DATE)"
WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"

DISTINCT_RECORDS = "(SELECT DISTINCT * FROM observations)"

QUOTES = f"(SELECT * FROM {DISTINCT_RECORDS} WHERE scrape_success AND product_id IS NOT NULL AND product_price > 0)"

SERIES_QUOTES = f"""(
    SELECT * FROM {QUOTES}
    QUALIFY record_id = max(record_id) OVER (PARTITION BY platform, address_label, product_id, scrape_timestamp)
)"""

SERIES_WINDOW = (
    "(PARTITION BY platform, address_label, product_id ORDER BY scrape_timestamp)"
)


def offers(
    condition: str = "true", cell: str = "run_id, address_label, product_id"
) -> str:
    return f"""(
        SELECT * FROM {QUOTES} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {cell}, platform ORDER BY scrape_timestamp DESC, record_id DESC) = 1
    )"""


def rounded(value: str, digits: int) -> str:
    return (
        f"(round_even(CAST({value} AS DOUBLE) * {10**digits}, 0) / {10**digits} + 0.0)"
    )


def zone_label(zone: str) -> str:
    labels = "WHEN 'wealthy' THEN 'Alta' WHEN 'middle' THEN 'Media' WHEN 'popular' THEN 'Popular'"
    return f"CASE {zone} {labels} ELSE {zone} END"
