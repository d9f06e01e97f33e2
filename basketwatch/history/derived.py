"""Incrementally maintained tables derived from the history."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.times import is_on_days, utc_day
from basketwatch.operators.medians import describe
from basketwatch.operators.quotes import (
    QUOTE_PREDICATE,
    RECENCY_COLUMNS,
    SERIES_KEYS,
    SERIES_BUCKET_EXPR,
    deduplicate_records,
)
from basketwatch.sources.outputs import OutputTable, collect_partition_values

QUOTE_COLUMNS = (
    "product_price",
    "delivery_fee",
    "total_final_price",
    "active_promotions",
)
SUMMARY_FILTER = "scrape_success AND city IS NOT NULL AND product_price IS NOT NULL"


def iter_arrival_batches(
    observations: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[tuple[str, DataFrame]]:
    """Split observations by ``received_at`` and yield ``(name, batch)`` pairs, named after their time bounds."""
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        batch = (
            observations
            if start is None
            else observations.filter(F.col("received_at") >= start)
        )
        batch = batch if end is None else batch.filter(F.col("received_at") < end)
        yield "/".join(
            bound.isoformat() if bound else ".." for bound in (start, end)
        ), batch


def upsert_quotes(table: OutputTable, batch: DataFrame, batch_name: str) -> None:
    """Upsert a batch of observations into the current quotes table, rewriting only the affected buckets.

    Applied batches are tracked by ``batch_name`` and a checksum of their quotes, and skipped only if both match.
    The latest quote and first-seen time are max and min aggregates, so the upsert is idempotent and
    independent of batch order.
    """
    columns = ["record_id", "scrape_timestamp", *QUOTE_COLUMNS]
    quotes = batch.filter(QUOTE_PREDICATE).selectExpr(
        *SERIES_KEYS, *columns, "scrape_timestamp AS first_seen", SERIES_BUCKET_EXPR
    )
    checksum, buckets = quotes.selectExpr(
        "concat_ws(':', count(*), sum(hash(record_id)))", "collect_set(bucket)"
    ).first()
    applied_batches = table.notes().get("applied_batches", {})
    if applied_batches.get(batch_name) == checksum:
        return
    if table.exists():
        quotes = quotes.unionByName(table.read(buckets))
    latest_quotes = (
        quotes.groupBy(*SERIES_KEYS, "bucket")
        .agg(
            F.max(F.struct(*RECENCY_COLUMNS, *QUOTE_COLUMNS)).alias("quote"),
            F.min("first_seen").alias("first_seen"),
        )
        .select(
            *SERIES_KEYS,
            *(f"quote.{column}" for column in columns),
            "first_seen",
            "bucket",
        )
    )
    table.replace_partitions(
        latest_quotes, buckets, applied_batches=applied_batches | {batch_name: checksum}
    )


def daily_summary(observations: DataFrame) -> DataFrame:
    """Compute the count, mean and median price, and mean fee of distinct records per UTC day, platform and city."""
    keys = ["day", "platform", "city"]
    with_day = observations.filter(SUMMARY_FILTER).withColumn(
        "day", utc_day("scrape_timestamp")
    )
    records = deduplicate_records(
        with_day, *keys, "product_price", "delivery_fee"
    ).withColumn("fees", F.expr("bigint(delivery_fee IS NOT NULL)"))
    return describe(
        records, keys, "product_price", sums=["delivery_fee", "fees"]
    ).selectExpr(
        *keys,
        "count AS records",
        "mean AS mean_price",
        "median AS median_price",
        "try_divide(delivery_fee, fees) AS mean_fee",
    )


def build_summary(table: OutputTable, observations: DataFrame) -> None:
    table.replace(daily_summary(observations).withColumn("refreshed", F.lit(False)))


def refresh_summary(
    table: OutputTable, observations: DataFrame, since: datetime
) -> None:
    """Recompute the day partitions that have a record received at or after ``since``.

    Medians cannot be updated incrementally, so affected days are re-read in full; other days are skipped.
    """
    new_records = observations.filter(SUMMARY_FILTER).filter(
        F.col("received_at") >= since
    )
    if days := collect_partition_values(new_records, utc_day("scrape_timestamp")):
        recomputed = daily_summary(
            observations.filter(is_on_days("scrape_timestamp", days))
        )
        table.replace_partitions(recomputed.withColumn("refreshed", F.lit(True)), days)
