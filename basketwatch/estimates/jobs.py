"""Estimation jobs over the stored history. Samples and confidence intervals are deterministic for a given input."""

from pyspark.sql import DataFrame, SparkSession

from basketwatch.estimates import bootstrap, summaries
from basketwatch.operators.joins import salted_join
from basketwatch.settings import FOCAL_PLATFORM
from basketwatch.sources.exports import save_sample
from basketwatch.sources.outputs import OutputFolder
from basketwatch.sources.tables import read_observations
from basketwatch.sources.workspace import materialize


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order total quantiles per platform and product in a single pass using mergeable sketches."""
    return summaries.estimate_order_total_quantiles(read_observations(spark, data_dir))


def approx_address_coverage(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch of served addresses per platform and day; estimate daily and trailing 7-day distinct counts."""
    sketches = summaries.address_sketches(read_observations(spark, data_dir))
    stored_sketches = (
        OutputFolder(spark, output_dir)
        .published("address_sketches")
        .replace(sketches)
        .read()
    )
    return summaries.estimate_daily_and_weekly_addresses(stored_sketches)


def frequent_promotions(
    spark: SparkSession, data_dir: str, *, per_platform: int = 10
) -> DataFrame:
    """Return each platform's most frequent promotion texts (top 10 by default)."""
    return summaries.get_top_promotions(
        read_observations(spark, data_dir), per_platform
    )


def stratified_demo_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    per_stratum: int = 20,
    seed: int = 0,
    output_dir: str | None = None
) -> DataFrame:
    """Sample quotes per platform, product and zone (up to 20 by default) and save them as demo and fallback data."""
    observations = read_observations(spark, data_dir)
    sample = materialize(summaries.stratified_sample(observations, per_stratum, seed))
    records = salted_join(
        observations, sample, ["record_id"], "record_id", "left_semi"
    ).distinct()
    save_sample(records, OutputFolder(spark, output_dir))
    return sample


def price_gap_confidence(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Compute the focal platform's price index per product, with a 95% bootstrap interval clustered by address."""
    return bootstrap.compute_price_index_intervals(
        read_observations(spark, data_dir), focal
    )
