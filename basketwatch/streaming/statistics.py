"""Streaming jobs that maintain running aggregates. As in the batch comparisons, rows are not deduplicated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.numbers import percent_change, price_position
from basketwatch.functions.times import (
    HOUR,
    hour_start,
    to_micros,
    micros_between,
    utc_week,
)
from basketwatch.sources.outputs import OutputFolder, collect_partition_values
from basketwatch.sources.workspace import materialize
from basketwatch.streaming.base import StreamJob, merge_batch_totals, is_batch_applied

MAX_DELAY = timedelta(hours=24)

OUTAGE_WINDOW_HOURS = 6
MIN_OUTAGE_RECORDS = 8
OUTAGE_FAILURE_RATE = 0.75


def _is_late() -> Column:
    """Flag late rows by their own event and arrival times. A watermark would depend on micro-batch boundaries."""
    return micros_between("scrape_timestamp", "received_at") > to_micros(MAX_DELAY)


class LateRows(StreamJob):
    """Appends rows received more than a day after they were scraped to ``late_rows``, with all columns."""

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        self.table = folder.table("late_rows")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(_is_late())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(self.table, batch_id):
            self.table.append(batch, batch=batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyPrices(StreamJob):
    """Maintains ``hourly_prices`` from rows that have a price, excluding late arrivals."""

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        self.table = folder.table("hourly_prices", partition_by=["week"])

    def transform(self, stream: DataFrame) -> DataFrame:
        priced = stream.filter(
            "scrape_success AND product_name IS NOT NULL AND product_price IS NOT NULL"
        )
        return priced.filter(~_is_late()).select(
            utc_week("scrape_timestamp").alias("week"),
            hour_start("scrape_timestamp").alias("hour_start"),
            "platform",
            "product_name",
            F.lit(1).alias("sample_count"),
            *(
                F.col("product_price").alias(name)
                for name in ("price_sum", "min_price", "max_price")
            ),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        aggregations = [
            F.sum("sample_count").alias("sample_count"),
            F.sum("price_sum").alias("price_sum"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        ]
        merge_batch_totals(
            self.table,
            batch,
            ["week", "hour_start", "platform", "product_name"],
            aggregations,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "hour_start",
            "platform",
            "product_name",
            "sample_count",
            "price_sum / sample_count AS mean_price",
            "min_price",
            "max_price",
        )


class CityPosition(StreamJob):
    """Maintains ``city_position``. The state is only one row per city, so it uses Spark's built-in state store."""

    output_mode = "update"

    def __init__(self, folder: OutputFolder, focal: str):
        super().__init__(folder)
        self.focal = focal
        self.table = folder.table("city_position")

    def transform(self, stream: DataFrame) -> DataFrame:
        is_focal = F.col("platform") == self.focal
        focal_price, competitor_price = (
            F.when(condition, F.col("product_price"))
            for condition in (is_focal, ~is_focal)
        )
        position = F.when(
            F.least("focal_records", "competitor_records") == 0, "insufficient_data"
        ).otherwise(price_position(percent_change("focal_price", "competitor_price")))
        return (
            stream.filter(
                "scrape_success AND city IS NOT NULL AND product_price IS NOT NULL"
            )
            .groupBy("city")
            .agg(
                F.count(focal_price).alias("focal_records"),
                F.avg(focal_price).alias("focal_price"),
                F.count(competitor_price).alias("competitor_records"),
                F.avg(competitor_price).alias("competitor_price"),
            )
            .withColumn("price_position", position)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert by city. The batch holds the full totals of each updated city, so the write is idempotent."""
        if self.table.exists():
            updates = materialize(batch)
            batch = (
                self.table.read()
                .join(updates, "city", "left_anti")
                .unionByName(updates)
            )
        self.table.replace(batch)

    def result(self) -> DataFrame:
        return self.table.read()


class OutageAlarms(StreamJob):
    """Maintains sliding-window counts in ``windows`` and writes windows with a high failure rate to ``alarms``."""

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        self.windows = folder.table("windows", partition_by=["week"])
        self.table = folder.table("alarms", partition_by=["week"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "platform",
            hour_start("scrape_timestamp").alias("hour_start"),
            "scrape_success",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by hour so that only the hourly counts are exploded into the six windows.
        counts = materialize(
            batch.groupBy("platform", "hour_start")
            .agg(
                F.count("*").alias("records"),
                F.expr("count_if(scrape_success IS NOT TRUE) AS failures"),
            )
            .withColumn(
                "hours_back", F.explode(F.lit(list(range(OUTAGE_WINDOW_HOURS))))
            )
            .withColumn(
                "window_start", F.col("hour_start") - F.col("hours_back") * F.lit(HOUR)
            )
            .withColumn("week", utc_week("window_start"))
        )
        aggregations = [F.sum(name).alias(name) for name in ("records", "failures")]
        merge_batch_totals(
            self.windows,
            counts,
            ["week", "platform", "window_start"],
            aggregations,
            batch_id,
        )
        weeks = collect_partition_values(counts, "week")
        is_outage = f"records >= {MIN_OUTAGE_RECORDS} AND failures > {OUTAGE_FAILURE_RATE} * records"
        alarms = self.windows.read(weeks).filter(is_outage)
        self.table.replace_partitions(
            alarms.withColumn("failure_pct", F.expr("100 * failures / records")), weeks
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("week")
