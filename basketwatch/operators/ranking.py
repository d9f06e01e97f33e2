"""Top-N selection, row numbering and running totals for groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.functions import ColumnOrName
from basketwatch.operators.sizing import HotKeys, is_small
from basketwatch.sources.workspace import materialize


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by ``order``. Nulls sort lowest and the remaining columns break ties.

    This is an aggregation, so each task shuffles at most one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order, *other_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``position``.

    For limits up to 1,000, Spark also applies the rank filter before the shuffle, so no key is shuffled in full.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add a 1-based row number per key as ``position``. The ``order`` values must be unique within each key."""
    numbered = with_running_total(df.withColumn("_one", F.lit(1)), keys, order, "_one")
    return numbered.select(*df.columns, F.col("running_total").alias("position"))


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add each key's cumulative sum of ``value_col`` as ``running_total`` and its overall sum as ``grand_total``.

    Keys must not be null. Uses one window partition per key, or range partitioning if any key is too large for a task.
    """
    if not is_small(df):
        df = materialize(df)
        if hot_keys := HotKeys.of(df, keys):
            num_partitions = max(
                hot_keys.shards, df.sparkSession.sparkContext.defaultParallelism
            )
            return _running_total_by_range_partition(
                df.repartitionByRange(num_partitions, *keys, *order),
                keys,
                order,
                value_col,
            )
    return _running_total_by_window(df, keys, order, value_col)


def _running_total_by_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy(*order)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "running_total": F.sum(value_col).over(running_window),
            "grand_total": F.sum(value_col).over(full_window),
        }
    )


def _running_total_by_range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Compute running totals within each range partition, then offset them by the totals of preceding partitions.

    The partitioning is materialized first, because Spark resamples the range boundaries on every evaluation.
    """
    partitioned = materialize(df.withColumn("_range", F.spark_partition_id()))
    partition_keys = [*keys, "_range"]
    partition_sums = partitioned.groupBy(*partition_keys).agg(
        F.sum(value_col).alias("_sum")
    )
    offsets = _running_total_by_window(
        partition_sums, keys, ["_range"], "_sum"
    ).selectExpr(*partition_keys, "running_total - _sum AS _shift", "grand_total")
    return (
        partitioned.withColumn(
            "_within",
            F.sum(value_col).over(Window.partitionBy(*partition_keys).orderBy(*order)),
        )
        .join(offsets, partition_keys)
        .select(*df.columns, F.expr("_shift + _within AS running_total"), "grand_total")
    )
