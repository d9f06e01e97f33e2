"""Comparison jobs over the stored history. Metrics use successful records, including duplicates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from basketwatch.comparison import position, tables
from basketwatch.comparison.measures import read_measures, filter_successful
from basketwatch.settings import FOCAL_PLATFORM, HEAT_MAP_COLUMNS
from basketwatch.sources.outputs import OutputFolder


def price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, minimum and maximum price per platform and product."""
    return tables.prices(read_measures(spark, data_dir))


def delivery_fee_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery and service fees per platform."""
    return tables.delivery_fees(read_measures(spark, data_dir))


def delivery_time_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize estimated delivery times per platform."""
    return tables.delivery_times(read_measures(spark, data_dir))


def total_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order totals, including fees, per platform and product."""
    return tables.total_costs(read_measures(spark, data_dir))


def geographic_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price, fee, total and delivery time per platform and city."""
    return tables.cities(read_measures(spark, data_dir))


def zone_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price, fee, total and delivery time per platform and socioeconomic zone."""
    return tables.zones(read_measures(spark, data_dir))


def promotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each platform's records that have a promotion."""
    return tables.promotions(read_measures(spark, data_dir))


def competitive_position(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return one row comparing the focal platform's means with the pooled competitor means."""
    return position.compute_position(
        filter_successful(read_measures(spark, data_dir)), focal
    )


def position_by_run(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Compute the competitive position per run to show how stable the overall position is."""
    return position.compute_position(read_measures(spark, data_dir), focal, ["run_id"])


def geo_pivot(
    spark: SparkSession, data_dir: str, *, columns: Mapping[str, str] = HEAT_MAP_COLUMNS
) -> DataFrame:
    """Pivot mean total cost for the heat map, with cities as rows and platforms as columns."""
    return tables.heat_map(geographic_comparison(spark, data_dir), columns)


def position_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    focal: str = FOCAL_PLATFORM,
    output_dir: str | None = None
) -> DataFrame:
    """Precompute and store the focal platform's position for every filter combination, for dashboard lookups."""
    cube = position.build_position_cube(read_measures(spark, data_dir), focal)
    return (
        OutputFolder(spark, output_dir).published("position_cube").replace(cube).read()
    )
