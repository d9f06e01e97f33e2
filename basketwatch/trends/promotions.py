"""Promotion episodes and discount depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.readings import NUMBER_PATTERN
from basketwatch.functions.text import WHITE_SPACE, lower_trim
from basketwatch.operators.quotes import (
    SERIES_KEYS,
    build_price_series,
    get_distinct_quotes,
)

PERCENTAGE_PATTERN = rf"(?<![0-9]){NUMBER_PATTERN}(?=%)"
AMOUNT_PATTERN = rf"(?<=\$){NUMBER_PATTERN}"


def find_episodes(observations: DataFrame) -> DataFrame:
    """Find consecutive runs of the same promotion text per series, with their mean price and the preceding price."""
    series = build_price_series(
        observations.withColumn("promotion", lower_trim("active_promotions")),
        "promotion",
    )
    return (
        series.stretches("promotion", amounts=["price"])
        .filter("promotion IS NOT NULL")
        .selectExpr(
            *SERIES_KEYS,
            "first_time AS first_seen",
            "last_time AS last_seen",
            "promotion",
            "length AS quotes",
            "sum_price / length AS mean_price",
            "before_price AS price_before",
            "after_time IS NULL AS ongoing",
        )
    )


def summarize_discounts(observations: DataFrame) -> DataFrame:
    """Compute the mean discount and discounts as a percentage of prices, per platform and promotion kind.

    Uses the first percentage in the text, falling back to the first currency amount. Conditions in the
    text are ignored, and the discount is capped at the price.
    """
    normalized_text = F.regexp_replace("active_promotions", f"[,{WHITE_SPACE}]", "")
    parsed = observations.withColumns(
        {
            "percent": F.regexp_substr(
                normalized_text, F.lit(PERCENTAGE_PATTERN)
            ).try_cast("double"),
            "amount": F.regexp_substr(normalized_text, F.lit(AMOUNT_PATTERN)).try_cast(
                "double"
            ),
        }
    ).selectExpr(
        "*",
        """CASE WHEN active_promotions IS NULL THEN 'none' WHEN percent IS NOT NULL THEN 'percent'
                WHEN amount IS NOT NULL THEN 'amount' ELSE 'other' END AS kind""",
        "least(coalesce(product_price * percent / 100, amount, 0), product_price) AS discount",
    )
    return (
        get_distinct_quotes(parsed, "platform", "kind", "discount", "product_price")
        .groupBy("platform", "kind")
        .agg(
            F.count("*").alias("quotes"),
            F.avg("discount").alias("mean_discount"),
            F.expr("100 * sum(discount) / sum(product_price) AS depth_pct"),
        )
    )
