"""Validation of stored observations against the collector's rules and the address and product reference tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.readings import order_total
from basketwatch.functions.text import ZONE_LABELS, lower_trim
from basketwatch.operators.joins import salted_join
from basketwatch.operators.sieves import bloom_split_by_keys, bloom_split_duplicates

# Half a cent.
TOTAL_TOLERANCE = 0.005


def with_validation_errors(
    observations: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``problems`` column listing the checks that each row fails."""
    total = F.col("total_final_price")
    expected = order_total()
    checks = {
        "success_flag": F.expr(
            "scrape_success IS DISTINCT FROM (product_price IS NOT NULL)"
        ),
        "total": (total.isNull() != expected.isNull())
        | (F.abs(total - expected) > TOTAL_TOLERANCE),
        "unknown_address": F.col("address_listed").isNull(),
        "city": F.expr("address_listed AND city IS DISTINCT FROM listed_city"),
        "unknown_product": F.col("product_listed").isNull(),
        "zone": F.col("zone_type").isNull()
        | ~lower_trim("zone_type").isin(list(ZONE_LABELS)),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return (
        _with_listed_city(observations, addresses)
        .join(
            products.selectExpr("product_id", "true AS product_listed"),
            "product_id",
            "left",
        )
        .select(*observations.columns, failed_checks.alias("problems"))
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    possible_duplicates, unique = bloom_split_duplicates(
        validated.filter("size(problems) = 0").drop("problems"), ["record_id"]
    )
    return possible_duplicates.distinct().unionByName(unique)


def get_invalid_records(validated: DataFrame) -> DataFrame:
    """Return deduplicated invalid records, with each record's occurrence count in ``deliveries``."""
    possible_duplicates, unique = bloom_split_duplicates(
        validated.filter("size(problems) > 0"), ["record_id"]
    )
    deduplicated = possible_duplicates.groupBy(*validated.columns).agg(
        F.count("*").alias("deliveries")
    )
    return deduplicated.unionByName(unique.selectExpr("*", "1L AS deliveries"))


def _with_listed_city(observations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add ``address_listed`` and ``listed_city``, joining only the records that may not match the address table."""
    address_lookup = addresses.selectExpr(
        "label AS address_label", "city AS listed_city", "true AS address_listed"
    )
    address_keys = ["address_label", "city"]
    mismatched_keys = (
        observations.select(address_keys)
        .distinct()
        .join(address_lookup, "address_label", "left")
        .groupBy(address_keys)
        .agg(
            F.expr(
                "count(address_listed) = 1 AND every(city <=> listed_city) AS agrees"
            )
        )
        .filter("NOT agrees")
    )
    possible_mismatches, matched = bloom_split_by_keys(
        observations, address_keys, mismatched_keys.select(address_keys)
    )
    joined = salted_join(
        possible_mismatches, address_lookup, ["address_label"], "record_id", "left"
    )
    return joined.unionByName(
        matched.selectExpr("*", "city AS listed_city", "true AS address_listed")
    )
