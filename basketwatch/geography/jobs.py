"""Geographic fee analysis jobs over the stored history and address list. Duplicate records are counted once."""

from pyspark.sql import DataFrame, SparkSession

from basketwatch.geography import fees
from basketwatch.settings import FOCAL_PLATFORM
from basketwatch.sources.tables import read_observations, read_table


def zone_fee_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test, per platform, whether low-income and wealthy addresses pay significantly different delivery fees."""
    return fees.run_zone_fee_t_test(
        read_observations(spark, data_dir), read_table(spark, data_dir, "addresses")
    )


def free_delivery_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize free deliveries per platform and zone, to distinguish low regular fees from frequent promotions."""
    return fees.summarize_free_deliveries(
        read_observations(spark, data_dir), read_table(spark, data_dir, "addresses")
    )


def nearby_fee_gap(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Compare focal platform fees at each low-income address and the nearest wealthy one, to control for location."""
    addresses = read_table(spark, data_dir, "addresses")
    return fees.compare_nearest_wealthy_fees(
        read_observations(spark, data_dir), addresses, focal
    )


def fee_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each platform's fee zones as connected components of addresses within 1 km and 2 pesos of a neighbour."""
    return fees.cluster_fee_zones(
        read_observations(spark, data_dir), read_table(spark, data_dir, "addresses")
    )
