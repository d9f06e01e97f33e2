"""The seven comparison tables. Each takes measure rows and summarizes the successful records."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.comparison.measures import (
    SEGMENT_COLUMNS,
    digest,
    mean,
    promotion_rate,
    roll_up,
    filter_successful,
)
from basketwatch.comparison.position import compute_position
from basketwatch.functions.numbers import rounded
from basketwatch.operators.medians import describe


def prices(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize prices per platform and product name, including products whose prices are all null."""
    keys = [*by, "platform", "product_name"]
    return describe(filter_successful(measures), keys, "price", "records").select(
        *keys,
        *(
            rounded(stat, 2).alias(f"{stat}_price")
            for stat in ("mean", "median", "min", "max")
        ),
        F.col("count").alias("sample_count"),
    )


def delivery_fees(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize delivery and service fees per platform for records with a non-null delivery fee."""
    keys = [*by, "platform"]
    with_fee = filter_successful(measures).filter("fee IS NOT NULL")
    return describe(
        with_fee, keys, "fee", "records", sums=["service_sum", "service_count"]
    ).select(
        *keys,
        *(
            rounded(stat, 2).alias(f"{stat}_delivery_fee")
            for stat in ("mean", "median", "min", "max")
        ),
        mean("service", 2).alias("mean_service_fee"),
        F.col("count").alias("sample_count"),
    )


def delivery_times(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize estimated delivery minutes per platform."""
    keys = [*by, "platform"]
    return describe(
        filter_successful(measures).filter("minutes IS NOT NULL"),
        keys,
        "minutes",
        "records",
    ).select(
        *keys,
        *(
            rounded(stat, 1).alias(f"{stat}_delivery_minutes")
            for stat in ("mean", "median")
        ),
        *(F.col(stat).alias(f"{stat}_delivery_minutes") for stat in ("min", "max")),
        F.col("count").alias("sample_count"),
    )


def total_costs(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize reported order totals per platform and product name."""
    keys = [*by, "platform", "product_name"]
    return describe(
        filter_successful(measures).filter("total IS NOT NULL"),
        keys,
        "total",
        "records",
    ).select(
        *keys,
        *(rounded(stat, 2).alias(f"{stat}_total_price") for stat in ("mean", "median")),
        F.col("count").alias("sample_count"),
    )


def cities(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean price, fee, total and delivery time per platform and city."""
    return _aggregate_means_by_location(measures, "city", by)


def zones(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean price, fee, total and delivery time per platform and socioeconomic zone."""
    return _aggregate_means_by_location(measures, "zone_type", by)


def promotions(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count and percentage of each platform's records that have a promotion."""
    keys = [*by, "platform"]
    return roll_up(filter_successful(measures), keys).select(
        *keys,
        F.col("records").alias("total_records"),
        F.col("promoted").alias("records_with_promo"),
        promotion_rate().alias("promotion_rate_pct"),
    )


def _aggregate_means_by_location(
    measures: DataFrame, location_column: str, by: Sequence[str]
) -> DataFrame:
    keys = [*by, "platform", location_column]
    return roll_up(
        filter_successful(measures).filter(F.col(location_column).isNotNull()), keys
    ).select(
        *keys,
        mean("price", 2).alias("mean_product_price"),
        mean("fee", 2).alias("mean_delivery_fee"),
        mean("total", 2).alias("mean_total_price"),
        mean("minutes", 2).alias("mean_delivery_minutes"),
        F.col("price_count").alias("sample_count"),
    )


class Comparison(NamedTuple):
    build: Callable[[DataFrame, Sequence[str]], DataFrame]
    # Grouping columns that the input measures must retain, in addition to the platform.
    grain: tuple[str, ...]
    # The output's key column in addition to the platform, if any.
    item: str | None


COMPARISONS = {
    "price_comparison": Comparison(prices, ("product_name", "price"), "product_name"),
    "delivery_fee_comparison": Comparison(delivery_fees, ("fee",), None),
    "delivery_time_comparison": Comparison(delivery_times, ("minutes",), None),
    "total_cost_comparison": Comparison(
        total_costs, ("product_name", "total"), "product_name"
    ),
    "geographic_comparison": Comparison(cities, SEGMENT_COLUMNS, "city"),
    "zone_type_comparison": Comparison(zones, SEGMENT_COLUMNS, "zone_type"),
    "promotion_summary": Comparison(promotions, SEGMENT_COLUMNS, None),
}


class Analysis:
    """All comparisons for one set of observations. The input is scanned once, at construction."""

    def __init__(self, observations: DataFrame, by: Sequence[str] = ()):
        self._by = by
        self._digest = digest(
            observations, [comparison.grain for comparison in COMPARISONS.values()], by
        )

    @property
    def measures(self) -> DataFrame:
        """Pre-aggregated measures at the grain needed for the competitive position, findings and charts."""
        return self._digest[SEGMENT_COLUMNS]

    def comparisons(self) -> dict[str, DataFrame]:
        return {
            name: build(self._digest[grain], self._by)
            for name, (build, grain, _) in COMPARISONS.items()
        }

    def results(self, focal: str) -> dict[str, DataFrame]:
        """Return the seven comparisons and the competitive position, keyed by name."""
        return {
            **self.comparisons(),
            "competitive_position": compute_position(self.measures, focal, self._by),
        }


def heat_map(city_means: DataFrame, platform_columns: Mapping[str, str]) -> DataFrame:
    """Pivot mean total cost to one row per city. ``platform_columns`` maps platforms to output column names."""
    cells = city_means.filter(
        F.col("platform").isin(list(platform_columns))
        & F.col("mean_total_price").isNotNull()
    )
    return cells.groupBy("city").agg(
        *(
            F.max(
                F.when(F.col("platform") == platform, F.col("mean_total_price"))
            ).alias(name)
            for platform, name in platform_columns.items()
        )
    )
