"""Price trends. Quotes are pre-aggregated by day, week or hour of the week before plain window functions run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.functions.numbers import percent_change
from basketwatch.functions.times import utc_day, utc_hour, utc_week, utc_weekday
from basketwatch.operators.joins import salted_join
from basketwatch.operators.medians import describe
from basketwatch.operators.quotes import (
    SERIES_KEYS,
    build_price_series,
    aggregate_quote_totals,
    get_distinct_quotes,
)
from basketwatch.sources.workspace import materialize

ROLLING_WINDOW_DAYS = 7

# Scale factor and recommended threshold for the modified z-score of Iglewicz and Hoaglin.
MAD_SCALE = 0.6745
OUTLIER_SCORE_THRESHOLD = 3.5


def build_price_intervals(observations: DataFrame) -> DataFrame:
    """Build contiguous intervals of constant price for each series. The last interval is open-ended."""
    intervals = build_price_series(observations).stretches("price", amounts=["price"])
    return intervals.select(
        *SERIES_KEYS,
        F.col("first_time").alias("valid_from"),
        F.col("after_time").alias("valid_to"),
        F.col("price").alias("product_price"),
        F.col("length").alias("quotes"),
        F.col("before_price").alias("previous_price"),
        percent_change("price", "before_price").alias("change_pct"),
    )


def compute_hour_weekday_profile(observations: DataFrame) -> DataFrame:
    """Compute the price index, mean fee and mean delivery minutes per platform, weekday and hour.

    Prices are normalized by their series mean so that the mix of series quoted in an hour does not bias the index.
    """
    group_keys = ["platform", "weekday", "hour"]
    with_time_parts = observations.withColumns(
        {
            "weekday": utc_weekday("scrape_timestamp"),
            "hour": utc_hour("scrape_timestamp"),
        }
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    return (
        aggregate_quote_totals(with_time_parts, *SERIES_KEYS, "weekday", "hour")
        .withColumn(
            "series_mean",
            F.sum("price_sum").over(series_window)
            / F.sum("price_count").over(series_window),
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(price_count) AS quotes"),
            F.expr(
                "100 * sum(price_sum / series_mean) / sum(price_count) AS price_index"
            ),
            F.expr("try_divide(sum(fee_sum), sum(fee_count)) AS mean_fee"),
            F.expr("try_divide(sum(minutes_sum), sum(minutes_count)) AS mean_minutes"),
        )
    )


def compute_rolling_gap(observations: DataFrame, focal: str) -> DataFrame:
    """Compare mean focal and competitor prices over the trailing seven calendar days, per city, product and day."""
    group_keys = ["city", "product_id", "day"]
    enriched = observations.filter("city IS NOT NULL").withColumns(
        {"day": utc_day("scrape_timestamp"), "is_focal": F.col("platform") == focal}
    )
    aggregations = {
        f"{prefix}_{suffix}": f"{agg_func}(product_price) FILTER (WHERE {predicate})"
        for prefix, predicate in {
            "focal": "is_focal",
            "competitor": "NOT is_focal",
        }.items()
        for suffix, agg_func in {"quotes": "count", "sum": "sum"}.items()
    }
    rolling_window = (
        Window.partitionBy("city", "product_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - ROLLING_WINDOW_DAYS, 0)
    )
    return (
        get_distinct_quotes(enriched, *group_keys, "is_focal", "product_price")
        .groupBy(*group_keys)
        .agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in aggregations.items()
            )
        )
        .withColumns({name: F.sum(name).over(rolling_window) for name in aggregations})
        .selectExpr(
            *group_keys,
            "focal_quotes",
            "try_divide(focal_sum, focal_quotes) AS focal_price",
            "competitor_quotes",
            "try_divide(competitor_sum, competitor_quotes) AS competitor_price",
        )
        .withColumn("price_index", F.expr("100 * focal_price / competitor_price"))
    )


def compute_chained_index(observations: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per platform, linking consecutive weeks by the series priced in both."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("week")
    is_consecutive_week = F.datediff("week", F.lag("week").over(series_window)) == 7
    cumulative_window = Window.partitionBy("platform").orderBy("week")
    return (
        get_distinct_quotes(
            observations.withColumn("week", utc_week("scrape_timestamp")),
            *SERIES_KEYS,
            "week",
            "product_price",
        )
        .groupBy(*SERIES_KEYS, "week")
        .agg(F.avg("product_price").alias("price"))
        .withColumn(
            "step",
            F.when(
                is_consecutive_week,
                F.log(F.col("price") / F.lag("price").over(series_window)),
            ),
        )
        .groupBy("platform", "week")
        .agg(F.count("step").alias("matched"), F.avg("step").alias("step"))
        .select(
            "platform",
            "week",
            "matched",
            F.exp("step").alias("link"),
            (100 * F.exp(F.sum(F.zeroifnull("step")).over(cumulative_window))).alias(
                "price_index"
            ),
        )
    )


def detect_outliers(observations: DataFrame) -> DataFrame:
    """Return records whose price is far from the median for their product and city.

    Distance is measured in median absolute deviations (MAD), which is robust to the outliers themselves.
    Both medians are computed from record counts per price, and only the outlier prices are joined back
    to the records.
    """
    group_keys = ["city", "product_id"]
    price_keys = [*group_keys, "product_price"]
    records = (
        observations.filter("scrape_success")
        .select("record_id", "platform", *price_keys)
        .dropna(subset=price_keys)
    )
    counts = materialize(
        records.groupBy(*price_keys).agg(F.count_distinct("record_id").alias("records"))
    )

    medians = describe(counts, group_keys, "product_price", "records").selectExpr(
        *group_keys, "median AS median_price"
    )
    deviations = materialize(
        salted_join(counts, medians, group_keys, "product_price").withColumn(
            "distance", F.expr("abs(product_price - median_price)")
        )
    )
    mad_by_group = describe(deviations, group_keys, "distance", "records").selectExpr(
        *group_keys, "median AS mad"
    )
    outlier_prices = (
        salted_join(deviations, mad_by_group, group_keys, "product_price")
        .withColumn(
            "score",
            F.try_divide(MAD_SCALE * F.expr("product_price - median_price"), "mad"),
        )
        .filter(F.abs("score") > OUTLIER_SCORE_THRESHOLD)
    )
    outlier_records = salted_join(
        records, materialize(outlier_prices), price_keys, "record_id"
    )
    return outlier_records.select(
        *records.columns, "median_price", "mad", "score"
    ).distinct()
