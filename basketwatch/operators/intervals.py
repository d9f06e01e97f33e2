"""A point-in-interval range join that avoids a per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.operators.joins import salted_join

# Bin width grows by this many bits per level.
LEVEL_BITS = 4


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    point: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join points to intervals on ``keys`` where ``start < point <= end``; all three are 32-bit numbers.

    Each interval is binned at the first level whose bins are at least as wide as it is, so it spans at most two bins.
    Each point probes its own bin at every level in use, so it is compared only with intervals that are nearby
    relative to their length.
    """
    level_expr = f"int(ceil(length(bin(bigint({end}) - {start})) / {LEVEL_BITS})) * {LEVEL_BITS} AS _bits"
    with_level = intervals.filter(f"{end} > {start}").selectExpr("*", level_expr)
    active_levels = F.lit(
        sorted(with_level.agg(F.collect_set("_bits")).first()[0])
    ).cast("array<int>")

    def bin_expr(column: str) -> str:
        return f"shiftright(bigint({column}), _bits)"

    binned_intervals = with_level.selectExpr(
        "*", f"explode(sequence({bin_expr(start)}, {bin_expr(end)})) AS _cell"
    )
    probes = points.withColumn("_bits", F.explode(active_levels)).selectExpr(
        "*", f"{bin_expr(point)} AS _cell"
    )
    candidates = salted_join(probes, binned_intervals, [*keys, "_bits", "_cell"], point)
    return candidates.filter(f"{start} < {point} AND {point} <= {end}").drop(
        "_bits", "_cell"
    )
