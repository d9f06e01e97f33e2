"""Lag, gaps-and-islands and sessionization operators for skewed time series.

A window over a whole series sorts it in one task, which only suits series of ordinary length. Those
are shuffled and sorted once, regardless of the operations applied. Hot series are first processed in
short time slices, each in its own window partition (``_lane``). After that, only the first and last row of
each slice still lack a neighbour. Only these boundary rows move to a shared partition, so a task's share
of a hot series is bounded by the time span rather than the row count.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.functions.times import to_micros, micros_between, time_bucket
from basketwatch.operators.ranking import greatest_per_key
from basketwatch.operators.sizing import HotKeys

SLICE_DURATION = timedelta(minutes=5)


@dataclass(frozen=True)
class TimeSeries:
    """Multiple time series in one table. ``order`` starts with the timestamp and identifies a row within its series."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary_rows: DataFrame
    hot_rows: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], hot_keys: HotKeys
    ) -> "TimeSeries":
        # An ordinary series is one window partition. Sorting by the key hash first avoids most string comparisons.
        ordinary_rows = df.filter(f"NOT {hot_keys.condition}").withColumn(
            "_lane", F.xxhash64(*keys)
        )
        hot_rows = (
            df.filter(hot_keys.condition).withColumn(
                "_lane", time_bucket(order[0], SLICE_DURATION)
            )
            if hot_keys
            else None
        )
        return cls(keys, order, ordinary_rows, hot_rows)

    def corrected(self, version_col: str) -> "TimeSeries":
        """Deduplicate on the key and order columns, keeping one row with the highest ``version_col``."""
        superseded = " AND ".join(
            f"lead({name}) {self._over(*self.order, version_col)} <=> {name}"
            for name in self.order
        )
        flagged = self.ordinary_rows.withColumn("_superseded", F.expr(superseded))
        dedup_keys = ["_lane", *self.keys, *self.order]
        return replace(
            self,
            ordinary_rows=flagged.filter("NOT _superseded").drop("_superseded"),
            hot_rows=(
                None
                if self.hot_rows is None
                else greatest_per_key(self.hot_rows, dedup_keys, [version_col])
            ),
        )

    def with_previous(self, value_col: str, output_col: str) -> DataFrame:
        """Add the previous row's ``value_col`` as ``output_col``, which is null for the first row of a series.

        ``value_col`` must not contain nulls.
        """
        over_clause = self._over(*self.order)

        def fill_previous(df: DataFrame) -> DataFrame:
            return df.withColumn(
                output_col,
                F.expr(f"coalesce({output_col}, lag({value_col}) {over_clause})"),
            )

        return self._lane_by_lane(
            ["*", f"{_typed_null(value_col)} AS {output_col}"],
            fill_previous,
            at_edge=f"{output_col} IS NULL OR lead(1) {over_clause} IS NULL",
        )

    def stretches(self, state: str, amounts: Sequence[str] = ()) -> DataFrame:
        """Return one row per island (maximal run of consecutive rows with the same ``state``); null counts as a state.

        The result has the keys, the state, the island's ``length`` and ``sum_x`` for each column x in
        ``amounts``, which must not contain nulls. For these and the order columns, ``first_x`` and ``last_x``
        come from the island's first and last rows. ``before_x`` and ``after_x`` come from the adjacent
        rows and are null at the ends of the series.
        """
        time_col = self.order[0]
        boundary_cols = [*self.order, *amounts]
        single_row_island_exprs = [
            "_lane",
            *self.keys,
            state,
            "1L AS length",
            *(f"{name} AS sum_{name}" for name in amounts),
            *(
                f"{name} AS {prefix}_{name}"
                for name in boundary_cols
                for prefix in ("first", "last")
            ),
            *(
                f"{_typed_null(name)} AS {prefix}_{name}"
                for name in boundary_cols
                for prefix in ("before", "after")
            ),
        ]
        merge_islands = partial(self._joined_up, state=state, amounts=amounts)
        return self._lane_by_lane(
            single_row_island_exprs,
            merge_islands,
            at_edge=f"before_{time_col} IS NULL OR after_{time_col} IS NULL",
        )

    def _lane_by_lane(
        self,
        projection: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        at_edge: str,
    ) -> DataFrame:
        """Apply ``transform`` to the projected rows, then again to combine hot slices' boundary rows (``at_edge``)."""
        result = transform(self.ordinary_rows.selectExpr(*projection))
        if self.hot_rows is not None:
            sliced = transform(self.hot_rows.selectExpr(*projection))
            result = result.unionByName(
                transform(
                    sliced.withColumn("_lane", F.expr(f"if({at_edge}, NULL, _lane)"))
                )
            )
        return result.drop("_lane")

    def _joined_up(
        self, islands: DataFrame, state: str, amounts: Sequence[str]
    ) -> DataFrame:
        """Merge adjacent islands with the same state within each window partition.

        A neighbour that is already resolved always has a different state.
        """
        time_col = self.order[0]
        boundary_cols = [*self.order, *amounts]
        over_clause = self._over(*(f"first_{name}" for name in self.order))

        def boundary_expr(offset_fn: str) -> str:
            return f"{offset_fn}(length) {over_clause} IS NULL OR {offset_fn}({state}) {over_clause} IS DISTINCT FROM {state}"

        window_exprs = {
            "_begins": f"before_{time_col} IS NOT NULL OR {boundary_expr('lag')}",
            "_ends": f"after_{time_col} IS NOT NULL OR {boundary_expr('lead')}",
            **{
                f"before_{name}": f"coalesce(before_{name}, lag(last_{name}) {over_clause})"
                for name in boundary_cols
            },
            **{
                f"after_{name}": f"coalesce(after_{name}, lead(first_{name}) {over_clause})"
                for name in boundary_cols
            },
        }
        start_cols = [
            f"{prefix}_{name}"
            for prefix in ("before", "first")
            for name in boundary_cols
        ]
        end_cols = [
            f"{prefix}_{name}" for prefix in ("last", "after") for name in boundary_cols
        ]
        sum_cols = ["length", *(f"sum_{name}" for name in amounts)]
        return (
            islands.withColumns(
                {name: F.expr(expr) for name, expr in window_exprs.items()}
            )
            .withColumn("_stretch", F.expr(f"count_if(_begins) {over_clause}"))
            .groupBy("_lane", *self.keys, state, "_stretch")
            .agg(
                *(
                    F.expr(f"max({name}) FILTER (WHERE _begins) AS {name}")
                    for name in start_cols
                ),
                *(
                    F.expr(f"max({name}) FILTER (WHERE _ends) AS {name}")
                    for name in end_cols
                ),
                *(F.expr(f"sum({name}) AS {name}") for name in sum_cols),
            )
            .drop("_stretch")
        )

    def _over(self, *order: str) -> str:
        return f"OVER (PARTITION BY _lane, {', '.join(self.keys)} ORDER BY {', '.join(order)})"


def _typed_null(column: str) -> str:
    return f"if(false, {column}, NULL)"


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, sums: Sequence[str]
) -> DataFrame:
    """Merge intervals (``started_at``, ``ended_at``) that overlap or are at most ``gap`` apart, totalling ``sums``.

    Intervals that start in the same time bucket of length ``gap`` always share a session, so they are
    pre-aggregated before the shuffle, leaving at most one row per key and bucket.
    """
    session_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in sums),
    ]
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, time_bucket("started_at", gap))
        .agg(*session_aggs)
        .withColumn(
            "_begins", micros_between(max_previous_end, "started_at") > to_micros(gap)
        )
        .withColumn(
            "_session",
            F.count_if("_begins").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
