"""Jobs that compute findings from the stored history, using successful records without deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.comparison.measures import read_measures, filter_successful
from basketwatch.findings import rules
from basketwatch.findings.assessment import (
    FINDING_COLUMNS,
    TOP_FINDINGS,
    assess,
    rank_findings,
    detect_weekly_changes,
)
from basketwatch.findings.wording import render_finding
from basketwatch.settings import FOCAL_PLATFORM


def finding_price_position(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Classify the focal platform's menu prices as above, below or within 2% of its competitors'."""
    return _evaluate_rule(spark, data_dir, focal, rules.PRICE_POSITION)


def finding_delivery_time(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return a finding if the focal platform and its fastest competitor differ by over 3 minutes."""
    return _evaluate_rule(spark, data_dir, focal, rules.DELIVERY_TIME)


def finding_fee_structure(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return a finding if the focal delivery plus service fee differs from the competitor average by over 5%."""
    return _evaluate_rule(spark, data_dir, focal, rules.FEE_STRUCTURE)


def finding_promotions(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return a finding if the focal promotion rate differs from the competitor average by over 5 percentage points."""
    return _evaluate_rule(spark, data_dir, focal, rules.PROMOTIONS)


def finding_geo_spread(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return a finding if the focal platform's price spread across cities exceeds 10% of the mean city price."""
    return _evaluate_rule(spark, data_dir, focal, rules.GEO_SPREAD)


def finding_total_cost(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return a finding if the focal order total, averaged over products, differs from the competitors' by over 3%."""
    return _evaluate_rule(spark, data_dir, focal, rules.TOTAL_COST)


def finding_zone_fees(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return a finding if the focal platform's delivery fee is higher in low-income zones than in wealthy ones."""
    return _evaluate_rule(spark, data_dir, focal, rules.ZONE_FEES)


def top_findings(
    spark: SparkSession,
    data_dir: str,
    *,
    focal: str = FOCAL_PLATFORM,
    limit: int = TOP_FINDINGS,
) -> DataFrame:
    """Return the top ``limit`` findings across all rules, ranked by priority, each with a rendered message."""
    ranked_df = rank_findings(_assess(spark, data_dir, focal, rules.RULES), limit=limit)
    (message,) = render_finding(F.struct(*FINDING_COLUMNS), focal, "message")
    return ranked_df.withColumn("message", message)


def all_findings(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return all findings ranked by priority, including those outside the top five."""
    return top_findings(spark, data_dir, focal=focal, limit=len(rules.RULES))


def findings_by_city(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return the top five findings per city, using only that city's records."""
    return rank_findings(
        assess(
            filter_successful(_read_measures_with_city(spark, data_dir)),
            focal,
            ["city"],
        ),
        ["city"],
    )


def weekly_finding_changes(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return the findings that opened, closed or changed week over week in each city."""
    return detect_weekly_changes(_read_measures_with_city(spark, data_dir), focal)


def fastest_competitor(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return the competitor with the lowest mean delivery time and the focal platform's lag, with no threshold."""
    return (
        _assess(spark, data_dir, focal, [rules.DELIVERY_TIME])
        .filter("fastest IS NOT NULL")
        .selectExpr(
            "fastest.platform AS competitor",
            "fastest.minutes AS competitor_minutes",
            "own_minutes AS focal_minutes",
            f"{rules.DELIVERY_TIME.diff} AS lag_minutes",
        )
    )


def city_price_spread(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return the focal platform's most and least expensive cities and their price spread, with no threshold."""
    return (
        _assess(spark, data_dir, focal, [rules.GEO_SPREAD])
        .filter("cities > 0")
        .selectExpr(
            "cities",
            "dearest.item AS dearest_city",
            "dearest.price AS dearest_price",
            "cheapest.item AS cheapest_city",
            "cheapest.price AS cheapest_price",
            "dearest.price - cheapest.price AS spread",
            f"{rules.GEO_SPREAD.diff} AS spread_pct",
        )
    )


def mean_of_means(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Average focal and competitor order totals over records and over products to show the product mix effect."""
    return _assess(spark, data_dir, focal, [rules.TOTAL_COST]).selectExpr(
        "stack(2, 'focal', focal_total, own_total, 'competitors', competitor_total, rival_total)"
        " AS (side, mean_over_records, mean_over_products)"
    )


def _read_measures_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_measures(spark, data_dir).filter("city IS NOT NULL")


def _assess(
    spark: SparkSession, data_dir: str, focal: str, selected_rules: Sequence[rules.Rule]
) -> DataFrame:
    return assess(
        filter_successful(read_measures(spark, data_dir)), focal, rules=selected_rules
    )


def _evaluate_rule(
    spark: SparkSession, data_dir: str, focal: str, rule: rules.Rule
) -> DataFrame:
    return rank_findings(_assess(spark, data_dir, focal, [rule])).drop("insight_number")
