"""Build exactly one observation per visit and basket product, including failures."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.extraction.captures import Captures
from basketwatch.extraction.page_quotes import MatchedPages
from basketwatch.extraction.planning import get_enabled_platforms
from basketwatch.operators.joins import salted_join
from basketwatch.sources.schemas import RECORD_FIELDS
from basketwatch.sources.workspace import materialize

# Error messages stored on failed observations.
ADDRESS_FAILED = "Failed to set delivery address"
RESTAURANT_MISSING = "Restaurant not found"
PRODUCT_MISSING = "Product '%s' not found on page"


def assemble_observations(captures: Captures) -> DataFrame:
    """Build observations for all visits with an enabled platform, a known address and a known run.

    A failed visit's error message is propagated to all its rows, and its snapshot is skipped. A product
    missing from the page still gets the page's fees and delivery time. A product found without a
    parseable price is marked unsuccessful but has no error message.
    """
    visit_error = F.expr(f"""
        CASE WHEN exc_text IS NOT NULL THEN exc_text
             WHEN address_ok IS NOT TRUE THEN '{ADDRESS_FAILED}'
             WHEN restaurant_ok IS NOT TRUE THEN '{RESTAURANT_MISSING}' END
    """)
    visits = (
        captures.visits.join(get_enabled_platforms(captures.platforms), "platform")
        .join(captures.runs.select("run_id", "started_at", "restaurant"), "run_id")
        .withColumn("failure", visit_error)
    )
    address_lookup = captures.addresses.selectExpr(
        "label AS address_label", "city", "zone_type"
    )
    enriched_visits = materialize(
        salted_join(visits, address_lookup, ["address_label"], "visit_id").distinct()
    )
    snapshots = MatchedPages.of_snapshots(
        replace(captures, visits=enriched_visits.filter("failure IS NULL"))
    )

    not_found_error = F.when(
        ~F.col("found"), F.format_string(PRODUCT_MISSING, "product_name")
    )
    return (
        snapshots.basket_quotes(enriched_visits)
        .withColumns(
            {
                "restaurant_name": F.expr(
                    "if(failure IS NULL, coalesce(restaurant_name, restaurant), NULL)"
                ),
                "scrape_timestamp": F.coalesce("visited_at", "started_at"),
                "error_message": F.coalesce("failure", not_found_error),
            }
        )
        .select("visit_id", "run_id", *RECORD_FIELDS)
    )
