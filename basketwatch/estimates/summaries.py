"""Summaries whose size does not depend on the number of records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.text import lower_trim
from basketwatch.functions.times import utc_day
from basketwatch.operators.quotes import get_distinct_quotes
from basketwatch.operators.ranking import top_per_key

QUANTILE_PROBABILITIES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

STRATUM_COLUMNS = ["platform", "product_id", "zone_type"]


def estimate_order_total_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate order total quantiles per platform and product. Results are observed values, not interpolated."""
    quantiles = F.percentile_approx(
        "total_final_price", list(QUANTILE_PROBABILITIES.values()), QUANTILE_ACCURACY
    )
    return (
        observations.filter(
            "scrape_success AND product_name IS NOT NULL AND total_final_price IS NOT NULL"
        )
        .groupBy("platform", "product_name")
        .agg(
            F.count("*").alias("sample_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(QUANTILE_PROBABILITIES)
            ),
        )
    )


def address_sketches(observations: DataFrame) -> DataFrame:
    """Count successful records and build a HyperLogLog sketch of their addresses per platform and day."""
    return (
        observations.filter("scrape_success")
        .groupBy("platform", utc_day("scrape_timestamp").alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(F.xxhash64("address_label"), SKETCH_PRECISION).alias(
                "sketch"
            ),
        )
    )


def estimate_addresses_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct addresses per platform over an inclusive date range, using only the stored sketches."""
    in_range = sketches.filter(F.col("day").between(start_date, end_date))
    return in_range.groupBy("platform").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses")
    )


def estimate_daily_and_weekly_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct addresses for each platform and day that has a sketch."""
    return (
        sketches.withColumn("age", F.expr("explode(sequence(0, 6))"))
        .groupBy("platform", F.date_add("day", "age").alias("day"))
        .agg(
            F.expr("max(records) FILTER (WHERE age = 0) AS records"),
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS day_addresses"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_addresses"),
        )
        .filter("records IS NOT NULL")
    )


def get_top_promotions(observations: DataFrame, per_platform: int) -> DataFrame:
    """Return each platform's most frequent promotion texts.

    The counts are exact. Frequent texts are partially aggregated before the shuffle, and the long
    tail is distributed across tasks and pruned locally, so a sketch would save little.
    """
    counts = (
        observations.filter("scrape_success AND active_promotions IS NOT NULL")
        .groupBy("platform", lower_trim("active_promotions").alias("promotion"))
        .agg(F.count("*").alias("estimated_records"))
    )
    totals = counts.groupBy("platform").agg(
        F.sum("estimated_records").alias("promoted_records")
    )
    return (
        top_per_key(
            counts,
            ["platform"],
            [F.desc("estimated_records"), "promotion"],
            per_platform,
        )
        .join(totals, "platform")
        .select(
            "platform", "position", "promotion", "estimated_records", "promoted_records"
        )
    )


def stratified_sample(
    observations: DataFrame, per_stratum: int, seed: int
) -> DataFrame:
    """Sample up to ``per_stratum`` quotes per platform, product and zone.

    Quotes with the lowest seeded hash of ``record_id`` are selected, so the sample is uniform and
    does not depend on row order, partitioning or task retries.
    """
    normalized = observations.filter("zone_type IS NOT NULL").withColumn(
        "zone_type", lower_trim("zone_type")
    )
    population = get_distinct_quotes(
        normalized, *STRATUM_COLUMNS, "address_label", "product_price"
    )
    sample = top_per_key(
        population,
        STRATUM_COLUMNS,
        [F.xxhash64(F.lit(seed), "record_id"), "record_id"],
        per_stratum,
    )
    return (
        top_per_key(sample, STRATUM_COLUMNS, ["record_id"], per_stratum)
        .join(
            population.groupBy(*STRATUM_COLUMNS).agg(
                F.count("*").alias("stratum_size")
            ),
            STRATUM_COLUMNS,
        )
        .select(
            *STRATUM_COLUMNS,
            "position",
            "record_id",
            "address_label",
            "product_price",
            "stratum_size",
        )
    )
