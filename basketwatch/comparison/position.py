"""Compare the focal platform with all competitors pooled, weighting every record equally."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.comparison.measures import filter_successful
from basketwatch.functions.numbers import percent_change, price_position, rounded

SIDE_FILTERS = {"focal": "is_focal", "competitor": "NOT is_focal"}
DECIMAL_PLACES = {"price": 2, "fee": 2, "minutes": 1, "total": 2}

POSITION_COLUMNS = (
    "status",
    "focal_price",
    "competitor_price",
    "price_difference_pct",
    "price_position",
    "focal_fee",
    "competitor_fee",
    "focal_minutes",
    "competitor_minutes",
    "focal_total",
    "competitor_total",
)


def compute_position(
    measures: DataFrame, focal: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compare focal and competitor metric means. Return one row per group, even if it has no successful records."""
    side_means = (
        mark_focal(measures, focal)
        .groupBy(*by)
        .agg(*side_mean_aggregates("scrape_success"))
    )
    return with_position(side_means).select(*by, *POSITION_COLUMNS)


def mark_focal(df: DataFrame, focal: str) -> DataFrame:
    return df.withColumn("is_focal", F.col("platform") == focal)


def side_mean_aggregates(predicate: str) -> list[Column]:
    """Build the aggregates for ``with_position`` over measure rows matching ``predicate``. Requires ``is_focal``."""
    has_both_sides = " AND ".join(
        f"count_if({predicate} AND {side_filter}) > 0"
        for side_filter in SIDE_FILTERS.values()
    )
    return [
        F.expr(f"{has_both_sides} AS comparable"),
        *(
            F.expr(
                f"try_divide(sum({metric}_sum) FILTER (WHERE {predicate} AND {side_filter}),"
                f" sum({metric}_count) FILTER (WHERE {predicate} AND {side_filter})) AS {side}_{metric}"
            )
            for side, side_filter in SIDE_FILTERS.items()
            for metric in DECIMAL_PLACES
        ),
    ]


def with_position(side_means: DataFrame) -> DataFrame:
    """Round the focal and competitor means and classify the price position using the unrounded ``price_gap``."""
    rounded_means = {
        f"{side}_{metric}": rounded(
            F.expr(f"if(comparable, {side}_{metric}, NULL)"), digits
        )
        for side in SIDE_FILTERS
        for metric, digits in DECIMAL_PLACES.items()
    }
    return side_means.withColumn(
        "price_gap", percent_change("focal_price", "competitor_price")
    ).withColumns(
        {
            **rounded_means,
            "status": F.expr("if(comparable, 'computed', 'insufficient_data')"),
            "price_difference_pct": rounded("price_gap", 1),
            "price_position": F.when(F.col("comparable"), price_position("price_gap")),
        }
    )


def build_position_cube(measures: DataFrame, focal: str) -> DataFrame:
    """Build a cube of unrounded focal and competitor mean prices and totals by city, zone and product.

    ``level`` is a bitmask of the rolled-up dimensions (city = 4, zone = 2, product = 1), which show '(all)'.
    Records are pre-aggregated by address and dimensions, so fewer rows are expanded into the eight grouping sets.
    """
    dimensions = ("city", "zone_type", "product_name")
    mean_columns = [
        f"{side}_{metric}" for metric in ("price", "total") for side in SIDE_FILTERS
    ]
    agg_exprs = {
        f"{side}_{metric}_{stat}": f"sum({metric}_{stat}) FILTER (WHERE {side_filter})"
        for side, side_filter in SIDE_FILTERS.items()
        for metric in ("price", "total")
        for stat in ("sum", "count")
    }
    per_address = (
        mark_focal(filter_successful(measures), focal)
        .fillna("(unknown)", dimensions)
        .groupBy(*dimensions, "address_label")
        .agg(
            F.sum("records").alias("records"),
            *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()),
        )
    )
    return (
        per_address.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("records").alias("records"),
            F.count_distinct("address_label").alias("addresses"),
            *(
                F.expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}")
                for name in mean_columns
            ),
        )
        .fillna("(all)", dimensions)
        .select("level", *dimensions, "records", "addresses", *mean_columns)
    )
