"""Chart datasets. Rendering is left to the visualisation tool."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.comparison.measures import (
    SEGMENT_COLUMNS,
    aggregate_by_level,
    filter_successful,
)
from basketwatch.comparison.tables import cities
from basketwatch.functions.numbers import rounded
from basketwatch.functions.text import zone_label
from basketwatch.operators.joins import salted_join
from basketwatch.sources.workspace import materialize

# Fallback for platforms without a configured colour.
DEFAULT_COLOUR = "#888888"

HEAT_MAP = "heat_map"


class Chart(NamedTuple):
    """A chart defined by SQL expressions over the rows of one aggregation level."""

    level: str
    y: str
    has_bar: str = "true"
    error_up: str = "NULL"
    error_down: str = "NULL"


CHARTS = {
    "price": Chart("product_name", "price"),
    "total_cost": Chart("product_name", "total", "total_count > 0"),
    "delivery_fee": Chart("platform", "fee", "fee_count > 0"),
    "service_fee": Chart("platform", "coalesce(service, 0)", "fee_count > 0"),
    "delivery_time": Chart(
        "platform",
        "minutes",
        "minutes_count > 0",
        error_up="minutes_max - minutes",
        error_down="minutes - minutes_min",
    ),
    "promotion": Chart("platform", "promotion_rate"),
    "city_total": Chart("city", "total"),
    "zone_fee": Chart("zone_type", "fee"),
    "zone_price": Chart("zone_type", "price"),
}


def build_chart_bars(
    measures: DataFrame, platforms: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per bar of every chart, with the same rounded values as the comparison tables."""
    bar_exprs = ", ".join(
        f"""if(level = '{chart.level}' AND {chart.has_bar},
               struct('{name}' AS chart, {chart.y} AS y,
                      double({chart.error_up}) AS error_up, double({chart.error_down}) AS error_down), NULL)"""
        for name, chart in CHARTS.items()
    )
    return (
        aggregate_by_level(filter_successful(measures), SEGMENT_COLUMNS, by)
        .join(platforms.selectExpr("name AS platform", "colour"), "platform", "left")
        .select(
            *by,
            F.when(F.col("level") == "zone_type", zone_label("item"))
            .otherwise(F.col("item"))
            .alias("x"),
            F.col("platform").alias("series"),
            F.coalesce("colour", F.lit(DEFAULT_COLOUR)).alias("colour"),
            F.expr(f"inline(array_compact(array({bar_exprs})))"),
        )
        .select(*by, "chart", "x", "series", "y", "error_up", "error_down", "colour")
    )


def build_heat_map_cells(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the full grid of cities (``x``) and platforms (``series``) with a mean total; missing cells are null."""
    group_cols = [*by, "chart"]
    totals = cities(measures, by).selectExpr(
        *by,
        f"'{HEAT_MAP}' AS chart",
        "city AS x",
        "platform AS series",
        "mean_total_price AS y",
    )
    totals = materialize(totals.filter("y IS NOT NULL"))
    columns = totals.groupBy(*group_cols).agg(F.collect_set("series").alias("columns"))
    rows = totals.groupBy(*group_cols, "x").agg(
        F.map_from_entries(F.collect_list(F.struct("series", "y"))).alias("cells")
    )
    grid = salted_join(rows, columns, group_cols, "x").withColumn(
        "series", F.explode("columns")
    )
    return grid.select(
        *group_cols,
        "x",
        "series",
        F.try_element_at("cells", F.col("series")).alias("y"),
    )


def chart_index(
    marks: DataFrame, names: Sequence[str] = tuple(CHARTS), by: Sequence[str] = ()
) -> DataFrame:
    """List every chart with its bar or cell count, so that empty charts can show a notice."""
    counts = marks.groupBy(*by).agg(
        *(F.count_if(F.col("chart") == name).alias(name) for name in names)
    )
    return counts.unpivot(list(by), list(names), "chart", "bars").withColumn(
        "has_data", F.col("bars") > 0
    )


def compute_presence_flags(measures: DataFrame) -> DataFrame:
    """Flag which charts have data for each platform and city. An all-zero zone fee chart counts as empty."""
    flags = {
        "has_prices": "product_name IS NOT NULL",
        "has_totals": "product_name IS NOT NULL AND total_count > 0",
        "has_fees": "fee_count > 0",
        "has_times": "minutes_count > 0",
        "has_zone_prices": "zone_type IS NOT NULL AND price_count > 0",
    }
    zone_fee = "try_divide(sum(fee_sum) FILTER (WHERE scrape_success), sum(fee_count) FILTER (WHERE scrape_success))"
    return (
        measures.filter("city IS NOT NULL")
        .groupBy("platform", "city", "zone_type")
        .agg(
            *(
                F.expr(f"any(scrape_success IS TRUE AND {predicate}) AS {flag}")
                for flag, predicate in flags.items()
            ),
            rounded(F.expr(zone_fee), 2).alias("zone_fee"),
        )
        .groupBy("platform", "city")
        .agg(
            *(F.bool_or(flag).alias(flag) for flag in flags),
            F.expr(
                "count_if(zone_type IS NOT NULL AND zone_fee > 0) > 0 AS has_zone_fees"
            ),
        )
    )
