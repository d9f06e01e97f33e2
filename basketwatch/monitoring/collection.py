"""Collection health metrics. A record counts as failed unless its success flag is true."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.extraction.assembly import ADDRESS_FAILED, RESTAURANT_MISSING
from basketwatch.extraction.planning import build_collection_grid
from basketwatch.functions.times import to_micros, micros_between, utc_day
from basketwatch.operators.quotes import SERIES_KEYS, deduplicate_records
from basketwatch.operators.sequences import TimeSeries
from basketwatch.operators.sizing import HotKeys
from basketwatch.sources.workspace import materialize

MIN_STREAK_LENGTH = 3
STALE_AFTER = timedelta(hours=168)

_FAILURE_REASON_EXPR = f"""
    CASE WHEN scrape_success THEN NULL
         WHEN error_message IS NULL THEN 'unexplained'
         WHEN error_message = '{ADDRESS_FAILED}' THEN 'address'
         WHEN error_message = '{RESTAURANT_MISSING}' THEN 'restaurant'
         WHEN endswith(error_message, ' not found on page') OR endswith(error_message, ' not found') THEN 'product'
         ELSE 'exception' END
"""


def compute_success_rates(observations: DataFrame) -> DataFrame:
    """Compute record counts and success rates per run and platform, with run-level totals on each row."""
    run_window = Window.partitionBy("run_id")
    return (
        observations.groupBy("run_id", "platform")
        .agg(
            F.count("*").alias("records"),
            F.count_if("scrape_success").alias("successes"),
        )
        .withColumn("success_rate_pct", F.expr("int(rint(successes / records * 100))"))
        .withColumns(
            {
                "run_records": F.sum("records").over(run_window),
                "run_successes": F.sum("successes").over(run_window),
            }
        )
        .selectExpr(
            "*",
            "int(rint(run_successes / run_records * 100)) AS run_success_rate_pct",
            "run_successes = 0 AS needs_fallback",
        )
    )


def count_failures_by_reason(observations: DataFrame) -> DataFrame:
    """Count distinct failed records per day, platform and reason, with their share of the platform's daily records."""
    keys = ["day", "platform", "reason"]
    classified = observations.withColumns(
        {
            "day": utc_day("scrape_timestamp"),
            "reason": F.expr(_FAILURE_REASON_EXPR),
            "failed_address": F.expr("if(scrape_success, NULL, address_label)"),
        }
    )
    return (
        deduplicate_records(classified, *keys, "failed_address")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("failed_address").alias("addresses"),
        )
        .withColumn(
            "share_pct",
            F.expr("100 * failures / sum(failures) OVER (PARTITION BY day, platform)"),
        )
        .filter("reason IS NOT NULL")
    )


def find_failure_streaks(observations: DataFrame) -> DataFrame:
    """Find streaks of consecutive runs with no successful record for a platform and address."""
    keys = ["platform", "address_label"]
    attempts = materialize(
        observations.groupBy(*keys, "run_id").agg(
            F.min("scrape_timestamp").alias("tried_at"),
            F.expr("count_if(scrape_success) = 0 AS failed"),
        )
    )
    return (
        TimeSeries.of(
            attempts, keys, ["tried_at", "run_id"], HotKeys.of(attempts, keys)
        )
        .stretches("failed")
        .filter(f"failed AND length >= {MIN_STREAK_LENGTH}")
        .selectExpr(
            *keys,
            "first_run_id",
            "first_tried_at AS started_at",
            "last_tried_at AS last_failed_at",
            "length AS attempts",
            "after_tried_at AS recovered_at",
        )
    )


def find_coverage_gaps(
    observations: DataFrame,
    addresses: DataFrame,
    platforms: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Find the collection grid cells with no success in the week before the latest observation."""
    planned = build_collection_grid(
        addresses.selectExpr("label AS address_label"), platforms, products
    ).select(*SERIES_KEYS)
    with_success_time = observations.withColumn(
        "succeeded_at", F.expr("if(scrape_success, scrape_timestamp, NULL)")
    )
    attempt_stats = (
        deduplicate_records(with_success_time, *SERIES_KEYS, "succeeded_at")
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("records"), F.max("succeeded_at").alias("last_success"))
    )
    (latest_micros,) = observations.agg(
        F.unix_micros(F.max("scrape_timestamp"))
    ).first()
    as_of = F.timestamp_micros(F.lit(latest_micros).cast("bigint"))
    status = (
        F.when(F.col("records").isNull(), "never_tried")
        .when(F.col("last_success").isNull(), "never_succeeded")
        .when(micros_between("last_success", as_of) > to_micros(STALE_AFTER), "stale")
    )
    return (
        planned.join(attempt_stats, list(SERIES_KEYS), "left")
        .select(
            *SERIES_KEYS,
            status.alias("status"),
            F.zeroifnull("records").alias("records"),
            "last_success",
        )
        .filter("status IS NOT NULL")
    )
