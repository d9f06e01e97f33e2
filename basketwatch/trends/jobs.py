"""Trend jobs over the stored history. Redelivered records are deduplicated, and days, weeks and hours are in UTC."""

from pyspark.sql import DataFrame, SparkSession

from basketwatch.settings import FOCAL_PLATFORM
from basketwatch.sources.outputs import OutputFolder
from basketwatch.sources.tables import read_observations
from basketwatch.trends import prices, promotions


def price_history_intervals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the price history per platform, address and product, with validity intervals and price changes."""
    intervals = prices.build_price_intervals(read_observations(spark, data_dir))
    return (
        OutputFolder(spark, output_dir)
        .published("price_history")
        .replace(intervals)
        .read()
    )


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices, fees and delivery times by weekday and hour to reveal dynamic pricing."""
    return prices.compute_hour_weekday_profile(read_observations(spark, data_dir))


def rolling_price_gap(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Compare focal and competitor prices over a trailing seven-day window, per city and product."""
    return prices.compute_rolling_gap(read_observations(spark, data_dir), focal)


def compute_weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's week-over-week inflation from the addresses and products priced in both weeks."""
    return prices.compute_chained_index(read_observations(spark, data_dir))


def detect_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are outliers for their product and city, and therefore likely scraping errors."""
    return prices.detect_outliers(read_observations(spark, data_dir))


def find_promotion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each promotion ran at each address, with the prices before and during it."""
    return promotions.find_episodes(read_observations(spark, data_dir))


def compute_promotion_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's advertised discount depth by parsing the promotion texts."""
    return promotions.summarize_discounts(read_observations(spark, data_dir))
