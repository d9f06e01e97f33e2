"""Time-based comparisons: point-in-time competitor prices and lead-lag analysis of price changes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.times import HOUR, to_micros
from basketwatch.operators.joins import salted_join
from basketwatch.operators.medians import describe
from basketwatch.operators.quotes import build_price_series, get_distinct_quotes
from basketwatch.operators.sizing import HotKeys
from basketwatch.operators.temporal import asof_join
from basketwatch.sources.workspace import materialize

MAX_QUOTE_AGE = timedelta(hours=24)
FOLLOW_WINDOW = timedelta(hours=168)
ITEM_KEYS = ("address_label", "product_id")


def join_latest_competitor_quotes(observations: DataFrame, focal: str) -> DataFrame:
    """As-of join every focal quote to each competitor's latest quote for the item within ``MAX_QUOTE_AGE``."""
    is_focal = F.col("platform") == focal
    with_micros_df = observations.withColumn("at", F.unix_micros("scrape_timestamp"))
    quotes = materialize(
        get_distinct_quotes(
            with_micros_df, *ITEM_KEYS, "platform", "at", "product_price"
        )
    )
    competitors = (
        quotes.filter(~is_focal)
        .selectExpr(*ITEM_KEYS, "platform AS competitor")
        .distinct()
    )
    probes = salted_join(
        quotes.filter(is_focal).drop("platform"), competitors, ITEM_KEYS, "record_id"
    )
    events = quotes.filter(~is_focal).selectExpr(
        *ITEM_KEYS,
        "platform AS competitor",
        "at",
        "struct(record_id, product_price) AS event"
    )
    matched_df = asof_join(
        probes,
        events,
        [*ITEM_KEYS, "competitor"],
        to_micros(MAX_QUOTE_AGE),
        HotKeys.of(quotes, ITEM_KEYS),
    )
    return matched_df.selectExpr(
        "record_id",
        "competitor",
        "product_price AS focal_price",
        "event.record_id AS competitor_record_id",
        "event.product_price AS competitor_price",
        "age div 1000000 AS age_seconds",
    )


def detect_price_changes(observations: DataFrame) -> DataFrame:
    """Return quotes whose ``price`` differs from the ``previous_price`` in their series, with their id and ``time``."""
    return (
        build_price_series(observations)
        .with_previous("price", "previous_price")
        .filter("price <> previous_price")
    )


def compute_follow_lags(observations: DataFrame) -> DataFrame:
    """Count the price changes followed within a week and compute the median lag, per leader and follower."""
    # Negate timestamps so the backward as-of join finds the next price change instead of the previous one.
    price_changes = materialize(
        detect_price_changes(observations).selectExpr(
            "platform",
            *ITEM_KEYS,
            "price > previous_price AS rose",
            "-unix_micros(time) AS at"
        )
    )
    follower_changes = price_changes.withColumnRenamed(
        "platform", "follower"
    ).withColumn("event", F.struct("at"))
    # Offset by one microsecond, since a simultaneous change does not count as following.
    leader_changes = price_changes.withColumnRenamed("platform", "leader").withColumn(
        "at", F.col("at") - 1
    )
    followers = follower_changes.select(*ITEM_KEYS, "rose", "follower").distinct()
    probes = salted_join(leader_changes, followers, [*ITEM_KEYS, "rose"], "at").filter(
        "leader <> follower"
    )
    matched_df = asof_join(
        probes,
        follower_changes,
        [*ITEM_KEYS, "rose", "follower"],
        to_micros(FOLLOW_WINDOW) - 1,
        HotKeys.of(price_changes, ITEM_KEYS),
    )
    lags = matched_df.withColumn("hours", (F.col("age") + 1) / to_micros(HOUR))
    return (
        describe(lags, ["leader", "follower"], "hours")
        .join(
            leader_changes.groupBy("leader").agg(F.count("*").alias("moves")), "leader"
        )
        .selectExpr(
            "leader",
            "follower",
            "moves",
            "count AS followed",
            "median AS median_lag_hours",
        )
    )
