"""Temporal joins that avoid a per-key cross product of probes and events.

Probes and events both have the join keys and an integer time ``at``; events also have a struct
``event``. The two are unioned into one timeline and matched using running aggregates.
The result contains only the matched probes, with the match in ``event``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.functions.times import to_micros
from basketwatch.operators.joins import union_all
from basketwatch.operators.ranking import greatest_per_key
from basketwatch.operators.sequences import SLICE_DURATION
from basketwatch.operators.sizing import HotKeys

LANES_PER_BLOCK = 1_000


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    hot_keys: HotKeys,
) -> DataFrame:
    """Join each probe to the latest event at or before it, within ``tolerance``, and add that event's ``age``.

    Ties on time go to the greatest event. Negate the times on both sides for a forward as-of join.
    The timelines of ``hot_keys`` are partitioned into time slices that can be processed in parallel.
    """
    timed_events = events.selectExpr(*keys, "at", "struct(at, event) AS _seen")
    if hot_keys:
        # Keep one event per key and timestamp, so duplicates cannot skew a slice.
        deduplicated = greatest_per_key(
            timed_events.filter(hot_keys.condition), ["at", *keys], ["_seen"]
        )
        timed_events = union_all(
            [timed_events.filter(f"NOT {hot_keys.condition}"), deduplicated]
        )
    timeline = union_all(
        [probes.selectExpr("*", "true AS _probe"), timed_events]
    ).selectExpr(
        "*",
        f"if({hot_keys.condition}, at div {to_micros(SLICE_DURATION)}, xxhash64({', '.join(keys)})) AS _lane",
    )
    if hot_keys:
        timeline = union_all(
            [
                timeline,
                _get_carry_forward_events(
                    timeline.filter(hot_keys.condition), keys, tolerance
                ),
            ]
        )
    return (
        timeline.withColumn(
            "_seen",
            F.max("_seen").over(Window.partitionBy("_lane", *keys).orderBy("at")),
        )
        .filter(f"_probe AND at - _seen.at <= {tolerance}")
        .selectExpr(*probes.columns, "_seen.event", "at - _seen.at AS age")
    )


def _get_carry_forward_events(
    timeline: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """For each slice with a probe, return the latest event from earlier slices. Its null ``at`` makes it sort first."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timeline.groupBy("_lane", *keys)
        .agg(
            F.max("_seen").alias("_seen"),
            F.expr("min(at) FILTER (WHERE _probe) AS _first_probe"),
        )
        .withColumn("_seen", F.max("_seen").over(preceding_window))
        .filter(f"_first_probe - _seen.at <= {tolerance}")
        .drop("_first_probe")
    )


def join_min_within_radius(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    radius: int,
    hot_keys: HotKeys,
) -> DataFrame:
    """Join each distinct probe to the minimum event at most ``radius`` before or after it.

    Time is bucketed into blocks of twice the radius, so a probe's range is a suffix of one block and a
    prefix of the next. A backward and a forward running minimum over each block cover both.
    The blocks of ``hot_keys`` are split into sub-partitions (lanes), each seeded with the minimum of those before it.
    """
    direction = F.explode(F.array(F.lit(-1), F.lit(1))).alias("_way")
    min_per_timestamp = events.groupBy(*keys, "at").agg(F.min("event").alias("event"))
    lane_width = max(2 * radius // LANES_PER_BLOCK, 1)
    timeline = union_all(
        [
            probes.select("*", direction).withColumn(
                "_edge", F.expr(f"at + _way * bigint({radius})")
            ),
            min_per_timestamp.select(
                *keys, "event", direction, F.col("at").alias("_edge")
            ),
        ]
    ).selectExpr(
        "*",
        f"_edge - pmod(_edge, {2 * radius}) AS _block",
        f"if({hot_keys.condition}, _way * (pmod(_edge, {2 * radius}) div {lane_width}), 0) AS _lane",
    )
    block_keys = ["_block", "_way", *keys]
    if hot_keys:
        preceding_window = (
            Window.partitionBy(*block_keys)
            .orderBy("_lane")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        lane_mins = (
            timeline.filter(hot_keys.condition)
            .groupBy(*block_keys, "_lane")
            .agg(F.min("event").alias("event"))
        )
        timeline = union_all(
            [
                timeline,
                lane_mins.withColumn("event", F.min("event").over(preceding_window)),
            ]
        )
    running_window = Window.partitionBy(*block_keys, "_lane").orderBy(
        F.expr("_edge * _way")
    )
    return (
        timeline.withColumn("event", F.min("event").over(running_window))
        .filter("at IS NOT NULL AND event IS NOT NULL")
        .groupBy(*probes.columns)
        .agg(F.min("event").alias("event"))
    )
