"""Shared views of the observation history.

Each view projects only the requested columns before shuffling. A redelivered record is an exact duplicate,
so ``distinct`` deduplicates any projection that includes ``record_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.operators.ranking import greatest_per_key
from basketwatch.operators.sequences import TimeSeries
from basketwatch.operators.sizing import HotKeys

# A quote is a successful observation of a known product with a positive price.
QUOTE_PREDICATE = "scrape_success AND product_id IS NOT NULL AND product_price > 0"

# A series tracks one product at one address on one platform over time.
SERIES_KEYS = ("platform", "address_label", "product_id")

# Partition column for per-series tables. All series of an address are scraped together, so they share a bucket.
SERIES_BUCKET_EXPR = "int(pmod(xxhash64(address_label), 32)) AS bucket"

# A cell is one product at one address in one run, the grain at which platforms are directly comparable.
CELL_KEYS = ("run_id", "address_label", "product_id")

# Sort order for selecting the latest quote; a correction has the same timestamp and a higher ID.
RECENCY_COLUMNS = ("scrape_timestamp", "record_id")


def deduplicate_records(observations: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated records with ``record_id`` and ``columns``."""
    return observations.select("record_id", *columns).distinct()


def get_distinct_quotes(observations: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated quotes with ``record_id`` and ``columns``."""
    return deduplicate_records(observations.filter(QUOTE_PREDICATE), *columns)


def aggregate_quote_totals(observations: DataFrame, *keys: str) -> DataFrame:
    """Group distinct quotes by ``keys`` and compute ``x_sum`` and ``x_count`` for price, fee and minutes."""
    metrics = {
        "price": "product_price",
        "fee": "delivery_fee",
        "minutes": "estimated_delivery_minutes",
    }
    sums = (F.sum(column).alias(f"{name}_sum") for name, column in metrics.items())
    counts = (
        F.count(column).alias(f"{name}_count") for name, column in metrics.items()
    )
    return (
        get_distinct_quotes(observations, *keys, *metrics.values())
        .groupBy(*keys)
        .agg(*sums, *counts)
    )


def build_price_series(observations: DataFrame, *columns: str) -> TimeSeries:
    """Return one quote per series and ``time`` after corrections, with ``record_id``, ``price`` and ``columns``."""
    quotes = observations.filter(QUOTE_PREDICATE).selectExpr(
        *SERIES_KEYS,
        "scrape_timestamp AS time",
        "record_id",
        "product_price AS price",
        *columns,
    )
    return TimeSeries.of(
        quotes, SERIES_KEYS, ["time"], HotKeys.of(quotes, SERIES_KEYS)
    ).corrected("record_id")


def offers(
    observations: DataFrame, *columns: str, cell: tuple[str, ...] = CELL_KEYS
) -> DataFrame:
    """Return each platform's latest quote per ``cell``, with its timestamp, ID and ``columns``."""
    keys = (*cell, "platform")
    return greatest_per_key(
        observations.filter(QUOTE_PREDICATE).select(*keys, *RECENCY_COLUMNS, *columns),
        keys,
        RECENCY_COLUMNS,
    )
