"""Collection planning: the full grid, address limits for trial runs, and pending visits of unfinished runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.operators.joins import union_all, cross_join_options
from basketwatch.operators.ranking import number_rows

ADDRESS_SORT_COLUMNS = ("ordinal", "label")


def get_enabled_platforms(platforms: DataFrame) -> DataFrame:
    return platforms.filter("enabled").selectExpr("name AS platform")


def flag_first_addresses(
    addresses: DataFrame, limit: int, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true for the first ``limit`` addresses in sort order."""
    sort_key = F.struct(*ADDRESS_SORT_COLUMNS)
    cutoff_key = (
        addresses.select(*ADDRESS_SORT_COLUMNS)
        .orderBy(*ADDRESS_SORT_COLUMNS)
        .limit(limit)
        .agg(F.max(sort_key))
        .scalar()
    )
    return addresses.withColumn(
        flag_column, F.coalesce(sort_key <= cutoff_key, F.lit(False))
    )


def limit_addresses(addresses: DataFrame, limit: int) -> DataFrame:
    return (
        flag_first_addresses(addresses, limit, "_first").filter("_first").drop("_first")
    )


def build_collection_grid(
    addresses: DataFrame, platforms: DataFrame, products: DataFrame
) -> DataFrame:
    """Cross join ``addresses`` with the enabled platforms and the products."""
    basket = products.select("product_id", "product_name", "restaurant")
    return cross_join_options(
        cross_join_options(addresses, get_enabled_platforms(platforms)), basket
    )


def get_pending_visits(
    runs: DataFrame, platforms: DataFrame, addresses: DataFrame, *attempts: DataFrame
) -> DataFrame:
    """Return planned visits of unfinished runs that are not in any ``attempts`` table, numbered in address order."""
    visit_keys = ["run_id", "platform", "address_label"]
    unfinished_runs = runs.filter("finished_at IS NULL").select(
        "run_id", "panel", "restaurant"
    )
    run_addresses = (
        addresses.selectExpr("label AS address_label", "ordinal", "panel")
        .join(unfinished_runs, "panel")
        .drop("panel")
    )
    attempted_visits = (
        union_all(table.select(*visit_keys) for table in attempts)
        .join(unfinished_runs, "run_id", "left_semi")
        .distinct()
    )
    pending_visits = cross_join_options(
        run_addresses, get_enabled_platforms(platforms)
    ).join(attempted_visits, visit_keys, "left_anti")
    numbered = number_rows(
        pending_visits, ["run_id", "platform"], ["ordinal", "address_label"]
    )
    return numbered.select(*visit_keys, "restaurant", "position")
