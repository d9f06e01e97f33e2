"""Dashboard filters and the metrics shown for a filter selection."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch import settings
from basketwatch.findings.assessment import FINDING_COLUMNS, TOP_FINDINGS, rank_findings
from basketwatch.findings.wording import render_finding
from basketwatch.functions.text import lower_trim, zone_label
from basketwatch.operators.ranking import number_rows
from basketwatch.reporting import charts

# Tables displayed on the dashboard, and their column headings.
DISPLAY_TABLES = (
    "price_comparison",
    "delivery_fee_comparison",
    "delivery_time_comparison",
)
DISPLAY_NAMES = {
    "platform": "Platform",
    "product_name": "Product",
    "mean_price": "Mean price",
    "median_price": "Median price",
    "min_price": "Lowest price",
    "max_price": "Highest price",
    "mean_delivery_fee": "Mean delivery fee",
    "median_delivery_fee": "Median delivery fee",
    "min_delivery_fee": "Lowest delivery fee",
    "max_delivery_fee": "Highest delivery fee",
    "mean_service_fee": "Mean service fee",
    "mean_delivery_minutes": "Mean minutes",
    "median_delivery_minutes": "Median minutes",
    "min_delivery_minutes": "Fewest minutes",
    "max_delivery_minutes": "Most minutes",
    "sample_count": "Samples",
}

FINDING_TEXT_COLUMNS = ("title", "finding", "impact", "recommendation")


@dataclass(frozen=True)
class FilterSelection:
    """The values selected in the four filters. ``None`` selects all values; an empty list selects none."""

    platforms: Sequence[str] | None = None
    cities: Sequence[str] | None = None
    products: Sequence[str] | None = None
    zones: Sequence[str] | None = None

    def apply(self, observations: DataFrame) -> DataFrame:
        """Return the rows that match the selection, unchanged."""
        return observations.filter(self.condition())

    def condition(self) -> Column:
        """Build the filter predicate. Rows with a null in any filter column never match."""
        filters = (
            (F.col("platform"), self.platforms),
            (F.col("city"), self.cities),
            (F.col("product_name"), self.products),
            (lower_trim("zone_type"), self.zones),
        )
        predicates = (
            facet.isNotNull() if values is None else facet.isin(list(values))
            for facet, values in filters
        )
        return reduce(and_, predicates)


DEFAULT_SELECTION = FilterSelection(
    settings.DASHBOARD_PLATFORMS,
    settings.DASHBOARD_CITIES,
    None,
    settings.DASHBOARD_ZONES,
)


def get_filter_options(observations: DataFrame) -> DataFrame:
    """Return the distinct values of each filter, numbered in code point order, with their labels."""
    facets = observations.select(
        "platform", "city", "product_name", lower_trim("zone_type").alias("zone_type")
    )
    values = (
        facets.unpivot([], facets.columns, "facet", "value")
        .filter("value IS NOT NULL")
        .distinct()
    )
    label = F.when(F.col("facet") == "zone_type", zone_label("value")).otherwise(
        F.col("value")
    )
    return number_rows(values, ["facet"], ["value"]).withColumn("label", label)


def apply_display_names(comparisons: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return comparisons | {
        name: comparisons[name].withColumnsRenamed(DISPLAY_NAMES)
        for name in DISPLAY_TABLES
    }


def build_panels(
    measures: DataFrame,
    assessment: DataFrame,
    platforms: DataFrame,
    focal: str,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build the dashboard panels for each group: bar charts, the heat map, and top findings with their text."""
    return {
        "charts": charts.build_chart_bars(measures, platforms, by),
        "heat_map": charts.build_heat_map_cells(measures, by),
        "findings": render_findings(assessment, focal, by),
    }


def render_findings(
    assessment: DataFrame, focal: str, by: Sequence[str] = ()
) -> DataFrame:
    text_cols = render_finding(
        F.struct(*FINDING_COLUMNS),
        focal,
        "title",
        "message",
        "impact",
        "recommendation",
    )
    return rank_findings(assessment, by).withColumns(
        dict(zip(FINDING_TEXT_COLUMNS, text_cols))
    )


def build_summary_items(assessment: DataFrame) -> DataFrame:
    """Build the dashboard summary rows: run statistics, the competitive position with deltas, and the top findings.

    Returns no rows if there are no records. A mean fee of zero is taken to mean that fees were not shown.
    """

    def item_sql(
        name: str,
        value: str,
        other: str = "NULL",
        delta: str = "NULL",
        label: str = "NULL",
    ) -> str:
        return (
            f"struct({name} AS item, double({value}) AS value, double({other}) AS other_value,"
            f" double({delta}) AS delta, string({label}) AS label)"
        )

    statistics = (
        item_sql("'records'", "records"),
        item_sql("'successes'", "successes"),
        item_sql("'success_rate_pct'", "successes / records * 100"),
    )
    position = (
        item_sql(
            "'price'",
            "focal_price",
            "competitor_price",
            "price_difference_pct",
            "price_position",
        ),
        item_sql(
            "'minutes'",
            "focal_minutes",
            "competitor_minutes",
            "focal_minutes - competitor_minutes",
        ),
        item_sql(
            "'total'",
            "focal_total",
            "competitor_total",
            "focal_total - competitor_total",
        ),
        item_sql(
            "'fee'",
            "if(focal_fee > 0, focal_fee, NULL)",
            "if(competitor_fee > 0, competitor_fee, NULL)",
        ),
    )
    finding = item_sql(
        "concat('finding_', index + 1)",
        "found.focal_value",
        "found.other_value",
        "found.diff",
        "concat(found.rule_seq, ':', found.outcome)",
    )
    return assessment.filter("records > 0").selectExpr(f"""
        inline(concat(array({", ".join(statistics)}),
                      if(comparable, array({", ".join(position)}), array()),
                      transform(slice(findings, 1, {TOP_FINDINGS}), (found, index) -> {finding})))
    """)
