"""Head-to-head comparison jobs over the stored history, using deduplicated, successful records with a price."""

from pyspark.sql import DataFrame, SparkSession

from basketwatch.rivalry import contests, timing
from basketwatch.settings import FOCAL_PLATFORM
from basketwatch.sources.tables import read_list, read_observations, read_table


def matched_price_gap(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Compare the focal platform with each competitor on offers matched by run, address and product."""
    return contests.compute_matched_gap(read_observations(spark, data_dir), focal)


def cost_gap_breakdown(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Break down the like-for-like cost gap into menu price and fees, per city and competitor."""
    return contests.decompose_cost_gap(read_observations(spark, data_dir), focal)


def cheapest_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each platform has the lowest delivered cost for a product, per city."""
    return contests.compute_cheapest_share(read_observations(spark, data_dir))


def basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each restaurant's complete basket as one order, and rank the platforms per address."""
    return contests.compute_basket_costs(
        read_observations(spark, data_dir), read_list(spark, data_dir, "products")
    )


def least_competitive_addresses(
    spark: SparkSession,
    data_dir: str,
    *,
    focal: str = FOCAL_PLATFORM,
    per_city: int = 10
) -> DataFrame:
    """Return each city's top ``per_city`` addresses by the focal platform's premium over the cheapest competitor."""
    addresses = read_table(spark, data_dir, "addresses")
    return contests.find_least_competitive_addresses(
        read_observations(spark, data_dir), addresses, focal, per_city
    )


def asof_competitor_quote(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """As-of join every focal quote to each competitor's latest quote, looking back at most 24 hours."""
    return timing.join_latest_competitor_quotes(
        read_observations(spark, data_dir), focal
    )


def price_follow_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each platform follows another's price changes at the same address, and the median lag."""
    return timing.compute_follow_lags(read_observations(spark, data_dir))
