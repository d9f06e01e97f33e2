"""Jobs that monitor data collection."""

from pyspark.sql import DataFrame, SparkSession

from basketwatch.monitoring import collection, pages, repair
from basketwatch.sources.tables import read_list, read_observations, read_table


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record counts and success rates for every stored run, per platform and overall, including duplicates."""
    return collection.compute_success_rates(read_observations(spark, data_dir))


def failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by collection step, per day and platform."""
    return collection.count_failures_by_reason(read_observations(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses where a platform failed in three or more consecutive runs, suggesting it does not serve them."""
    return collection.find_failure_streaks(read_observations(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned platform, address and product combinations that were never tried, never succeeded, or are stale."""
    dimension_tables = (
        read_table(spark, data_dir, name)
        for name in ("addresses", "platforms", "products")
    )
    return collection.find_coverage_gaps(
        read_observations(spark, data_dir), *dimension_tables
    )


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each selector rule's hits per run and flag rules that suddenly stop matching."""
    return pages.detect_rule_drift(
        read_table(spark, data_dir, "page_nodes"),
        read_table(spark, data_dir, "visits"),
        read_list(spark, data_dir, "selector_rules"),
        read_list(spark, data_dir, "scrape_runs"),
    )


def layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSS classes that became common or rare in a platform's archived pages, indicating a front-end release."""
    return pages.detect_css_class_changes(read_table(spark, data_dir, "page_archive"))


def selector_repair(
    spark: SparkSession, data_dir: str, *, per_field: int = 3
) -> DataFrame:
    """Propose up to ``per_field`` selector rules per platform and field for labelled nodes the current rules miss."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("page_nodes", "node_labels", "visits")
    )
    return repair.propose_rules(
        *tables, read_list(spark, data_dir, "selector_rules"), per_field
    )
