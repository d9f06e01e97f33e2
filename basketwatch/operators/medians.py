"""Exact medians for groups of any size.

Spark's ``median`` buffers all values of a group in one task's memory. Here each group is pre-aggregated to
counts per value before the shuffle, and the median is the value at which the cumulative count crosses half the total.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.operators.ranking import with_running_total


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``count``, ``mean``, ``median``, ``min`` and ``max`` of each group's non-null values.

    Each row counts ``weight_col`` times, and the columns in ``sums`` are also summed. For an even count, the
    median averages the two middle values. An all-null group is kept with count 0. Rows with a null key are
    dropped.
    """
    sum_aggs = [F.sum(name).alias(name) for name in sums]
    counts = (
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(
            F.expr(f"sum(nvl2({value_col}, {weight_col or 1}, 0)) AS times"), *sum_aggs
        )
    )
    lower_median = "min(double(value)) FILTER (WHERE 2 * running_total >= grand_total)"
    upper_median = "min(double(value)) FILTER (WHERE 2 * running_total > grand_total)"
    return (
        with_running_total(counts, keys, ["value"], "times")
        .groupBy(*keys)
        .agg(
            F.expr("sum(times) AS count"),
            F.expr("try_divide(sum(double(value) * times), sum(times)) AS mean"),
            F.expr(f"({lower_median} + {upper_median}) / 2 AS median"),
            F.expr("min(value) AS min"),
            F.expr("max(value) AS max"),
            *sum_aggs,
        )
    )
