"""Additive measures derived from observations, the shared input to comparisons, findings, charts and reports.

A measure row holds sums and counts and can represent any number of observations, so the same
code runs on both raw rows and small pre-aggregated tables computed in a single pass.
Throughout, ``by`` lists additional grouping columns, such as the run or the city.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.functions.numbers import rounded
from basketwatch.functions.text import lower_trim
from basketwatch.sources.tables import read_observations
from basketwatch.sources.workspace import materialize

# Service fees are only included for records that also have a delivery fee.
METRIC_EXPRESSIONS = {
    "price": "product_price",
    "fee": "delivery_fee",
    "service": "if(delivery_fee IS NULL, NULL, service_fee)",
    "minutes": "estimated_delivery_minutes",
    "total": "total_final_price",
}
ADDITIVE_COLUMNS = (
    "records",
    "promoted",
    *(f"{metric}_{stat}" for metric in METRIC_EXPRESSIONS for stat in ("sum", "count")),
)

# Together with the platform, the finest grain at which any mean is computed.
SEGMENT_COLUMNS = ("city", "zone_type", "product_name")


def measures(observations: DataFrame) -> DataFrame:
    """Return one measure row per observation, including failures and duplicates, with ``zone_type`` normalized."""
    measure_exprs = {
        "records": "1L",
        "promoted": "bigint(active_promotions IS NOT NULL)",
    }
    for metric, source_expr in METRIC_EXPRESSIONS.items():
        measure_exprs[metric] = source_expr
        measure_exprs[f"{metric}_sum"] = f"double({source_expr})"
        measure_exprs[f"{metric}_count"] = f"bigint({source_expr} IS NOT NULL)"
    measure_exprs |= {
        "minutes_min": METRIC_EXPRESSIONS["minutes"],
        "minutes_max": METRIC_EXPRESSIONS["minutes"],
    }
    return observations.withColumn("zone_type", lower_trim("zone_type")).selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in measure_exprs.items())
    )


def read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures(read_observations(spark, data_dir))


def filter_successful(df: DataFrame) -> DataFrame:
    return df.filter("scrape_success")


def roll_up(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate measures to one row per combination of ``keys``."""
    return df.groupBy(*dict.fromkeys(keys)).agg(*_rollup_aggregates())


def mean(metric: str, digits: int) -> Column:
    """Compute a metric's rounded mean from its sum and count; null if the count is zero."""
    return rounded(F.try_divide(f"{metric}_sum", f"{metric}_count"), digits)


def promotion_rate() -> Column:
    """Compute the rounded percentage of records with a non-null promotion, including empty strings."""
    return rounded(F.expr("promoted / records * 100"), 1)


def aggregate_by_level(
    df: DataFrame, levels: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each platform's measures and rounded means, overall and by each column in ``levels``.

    In the result, ``level`` is 'platform' or a column name from ``levels``, and ``item`` is that column's value.
    Failed records are aggregated separately under level 'failed'.
    """
    if levels:
        df = roll_up(df, [*by, "scrape_success", "platform", *levels])
    map_entries = ", ".join(f"'{level}', {level}" for level in ("platform", *levels))
    exploded = df.selectExpr(
        "*",
        f"explode(if(scrape_success, map({map_entries}), map('failed', platform))) AS (level, item)",
    )
    means = {
        metric: mean(metric, 1 if metric == "minutes" else 2)
        for metric in METRIC_EXPRESSIONS
    }
    return roll_up(
        exploded.filter("item IS NOT NULL"), [*by, "platform", "level", "item"]
    ).withColumns({**means, "promotion_rate": promotion_rate()})


def digest(
    observations: DataFrame, grains: Sequence[tuple[str, ...]], by: Sequence[str] = ()
) -> dict[tuple[str, ...], DataFrame]:
    """Pre-aggregate and materialize measures per platform at each of ``grains`` in a single pass.

    Downstream results all reflect the same snapshot of the input and never rescan it.
    """
    grains = list(dict.fromkeys(grains))
    common_keys = [*by, "scrape_success", "platform"]
    grain_keys = list(dict.fromkeys(column for grain in grains for column in grain))
    grain_id = F.concat_ws(
        ",",
        *(
            F.expr(f"if(grouping({name}) = 0, '{name}', NULL)")
            for name in sorted(grain_keys)
        ),
    )
    aggregated = materialize(
        measures(observations)
        .groupingSets(
            [[*common_keys, *grain] for grain in grains], *common_keys, *grain_keys
        )
        .agg(grain_id.alias("grain"), *_rollup_aggregates())
    )
    return {
        grain: aggregated.filter(F.col("grain") == ",".join(sorted(grain)))
        for grain in grains
    }


def _rollup_aggregates() -> list[Column]:
    return [
        *(F.expr(f"sum({name}) AS {name}") for name in ADDITIVE_COLUMNS),
        F.expr("min(minutes_min) AS minutes_min"),
        F.expr("max(minutes_max) AS minutes_max"),
    ]
