"""Streaming jobs that raise alerts by comparing quotes close in time, and recompute them when late quotes arrive."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.times import to_micros, utc_day
from basketwatch.operators.joins import salted_join
from basketwatch.operators.quotes import (
    QUOTE_PREDICATE,
    RECENCY_COLUMNS,
    SERIES_KEYS,
    SERIES_BUCKET_EXPR,
    get_distinct_quotes,
)
from basketwatch.operators.sizing import HotKeys
from basketwatch.operators.temporal import join_min_within_radius
from basketwatch.rivalry.timing import ITEM_KEYS, detect_price_changes
from basketwatch.sources.outputs import OutputFolder, collect_partition_values
from basketwatch.sources.workspace import materialize, run_concurrently
from basketwatch.streaming.base import StreamJob, is_batch_applied, with_day

COMPETITOR_WINDOW = timedelta(minutes=30)


def detect_price_jumps(observations: DataFrame) -> DataFrame:
    """Return quotes whose price differs by at least 10% from the previous price in their series."""
    return (
        detect_price_changes(observations)
        .filter("10 * abs(price - previous_price) >= previous_price")
        .selectExpr(
            "record_id",
            *SERIES_KEYS,
            "time AS scrape_timestamp",
            "price AS product_price",
            "previous_price",
            "if(price > previous_price, 'up', 'down') AS direction",
        )
    )


def detect_undercuts(observations: DataFrame, focal: str) -> DataFrame:
    """Return focal quotes whose total is more than 3% above the lowest competitor total within 30 minutes."""
    priced_df = observations.filter("total_final_price IS NOT NULL").withColumn(
        "at", F.unix_micros("scrape_timestamp")
    )
    focal_df = get_distinct_quotes(
        priced_df.filter(F.col("platform") == focal),
        *ITEM_KEYS,
        "at",
        "total_final_price",
    )
    competitor_df = priced_df.filter(QUOTE_PREDICATE).filter(F.col("platform") != focal)
    competitor_df = competitor_df.withColumn(
        "event", F.struct("total_final_price", "record_id", "platform")
    )
    return (
        join_min_within_radius(
            focal_df,
            competitor_df,
            ITEM_KEYS,
            to_micros(COMPETITOR_WINDOW),
            HotKeys.of(priced_df, ITEM_KEYS),
        )
        .filter("100 * total_final_price > 103 * event.total_final_price")
        .selectExpr(
            "record_id",
            *ITEM_KEYS,
            "total_final_price AS focal_total",
            "event.platform AS competitor",
            "event.record_id AS competitor_record_id",
            "event.total_final_price AS competitor_total",
            "timestamp_micros(at) AS scrape_timestamp",
        )
    )


class AlertJob(StreamJob):
    """Appends incoming quotes to the ``quotes`` table and recomputes the affected rows of ``alerts``."""

    # Grouping keys: alerts are computed independently for each combination of these columns.
    keys: tuple[str, ...]

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        self.log = folder.table("quotes", partition_by=["day"])
        self.table = folder.table("alerts", partition_by=["day"])

    @abstractmethod
    def alerts(self, quotes_df: DataFrame) -> DataFrame:
        """Compute the alerts for the given quotes, including the key columns and ``scrape_timestamp``."""

    @abstractmethod
    def reach(self, batch_df: DataFrame) -> DataFrame:
        """Return the keys and days whose quotes must be read; ``revised`` flags those whose alerts may change."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        columns = (
            *SERIES_KEYS,
            *RECENCY_COLUMNS,
            "scrape_success",
            "product_price",
            "total_final_price",
        )
        return with_day(stream_df.filter(QUOTE_PREDICATE).select(*columns))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_to_log() -> None:
            if not is_batch_applied(self.log, batch_id):
                self.log.append(batch_df, batch=batch_id)

        if self.table.exists():
            append_to_log()
            self._revise(batch_df)
        else:
            run_concurrently(
                batch_df.sparkSession,
                append_to_log,
                lambda: self.table.replace(with_day(self.alerts(batch_df))),
            )

    def _revise(self, batch_df: DataFrame) -> None:
        join_keys = [*self.keys, "day"]
        required_df = materialize(
            self.reach(batch_df)
            .groupBy(*join_keys)
            .agg(F.bool_or("revised").alias("revised"))
        )
        affected_df = required_df.filter("revised")
        days = collect_partition_values(affected_df, "day")

        quotes_df = salted_join(
            self.log.read(collect_partition_values(required_df, "day")),
            required_df,
            join_keys,
            "record_id",
            "left_semi",
        )
        recomputed_df = salted_join(
            materialize(with_day(self.alerts(quotes_df))),
            affected_df,
            join_keys,
            "record_id",
            "left_semi",
        )
        existing_df = self.table.read(days)
        unchanged_df = salted_join(
            existing_df, affected_df, join_keys, "record_id", "left_anti"
        )
        self.table.replace_partitions(
            unchanged_df.unionByName(recomputed_df).select(*existing_df.columns), days
        )


class PriceAlerts(AlertJob):
    """Alerts on price jumps. The ``calendar`` table indexes the days on which each series has quotes.

    The previous and next quotes may be any number of days away; the index locates them without scanning the log.
    """

    keys = SERIES_KEYS

    def alerts(self, quotes_df: DataFrame) -> DataFrame:
        return detect_price_jumps(quotes_df)

    def reach(self, batch_df: DataFrame) -> DataFrame:
        calendar = self.folder.table("calendar", partition_by=["bucket"])
        index_exprs = (*SERIES_KEYS, "day", SERIES_BUCKET_EXPR)
        batch_days_df = materialize(batch_df.selectExpr(*index_exprs).distinct())
        # Duplicate entries from separate or replayed micro-batches are harmless.
        calendar.append(
            batch_days_df
            if calendar.exists()
            else self.log.read().selectExpr(*index_exprs).distinct()
        )
        index_df = calendar.read(
            collect_partition_values(batch_days_df, "bucket")
        ).join(batch_days_df, list(SERIES_KEYS), "left_semi")
        return (
            batch_days_df.join(
                index_df.groupBy(*SERIES_KEYS).agg(
                    F.sort_array(F.collect_set("day")).alias("days")
                ),
                list(SERIES_KEYS),
            )
            .withColumn("step", F.expr("explode(array(-1, 0, 1))"))
            .selectExpr(
                *SERIES_KEYS,
                "get(days, int(array_position(days, day)) - 1 + step) AS day",
                "step >= 0 AS revised",
            )
            .filter("day IS NOT NULL")
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("day")


class UndercutAlerts(AlertJob):
    """Alerts on focal quotes that a competitor undercuts, regardless of arrival order."""

    keys = ITEM_KEYS

    def __init__(self, folder: OutputFolder, focal: str):
        super().__init__(folder)
        self.focal = focal

    def alerts(self, quotes_df: DataFrame) -> DataFrame:
        return detect_undercuts(quotes_df, self.focal)

    def reach(self, batch_df: DataFrame) -> DataFrame:
        first_day, last_day = (
            utc_day(F.col("scrape_timestamp") + offset)
            for offset in (-COMPETITOR_WINDOW, COMPETITOR_WINDOW)
        )
        return (
            batch_df.select(
                *ITEM_KEYS, first_day.alias("first"), last_day.alias("last")
            )
            .withColumn(
                "step", F.expr("explode(sequence(-1, datediff(last, first) + 1))")
            )
            .selectExpr(
                *ITEM_KEYS,
                "date_add(first, step) AS day",
                "step BETWEEN 0 AND datediff(last, first) AS revised",
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("day", "scrape_timestamp")
