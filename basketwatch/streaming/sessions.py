"""Streaming job that sessionizes product records into store visits."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.times import utc_day
from basketwatch.operators.joins import salted_join
from basketwatch.operators.sequences import merge_sessions
from basketwatch.sources.outputs import OutputFolder, collect_partition_values
from basketwatch.sources.workspace import materialize
from basketwatch.streaming.base import (
    StreamJob,
    deduplicate_batch,
    is_batch_applied,
    with_day,
)

SESSION_GAP = timedelta(seconds=120)
SESSION_KEYS = ("platform", "address_label")


class VisitSessions(StreamJob):
    """Maintains ``sessions``, partitioned by end day, and tracks processed record IDs in ``seen``.

    Sessions can be merged in the same way as individual records, so a late record only requires the adjacent
    stored sessions, and only their day partitions are overwritten.
    """

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        self.sessions = folder.table("sessions", partition_by=["day"])
        self.table = folder.table("seen", partition_by=["day"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_day(
            stream_df.select(
                "record_id",
                *SESSION_KEYS,
                "scrape_timestamp",
                "scrape_success",
                "product_price",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self.table, batch_id):
            return
        records_df = materialize(deduplicate_batch(batch_df, self.table))
        # Write the IDs last, so a retried micro-batch treats the same records as new.
        if not is_batch_applied(self.sessions, batch_id):
            self._merge(records_df, batch_id)
        self.table.append(records_df.select("record_id", "day"), batch=batch_id)

    def _merge(self, records_df: DataFrame, batch_id: int) -> None:
        intervals_df = records_df.selectExpr(
            *SESSION_KEYS,
            "scrape_timestamp AS started_at",
            "scrape_timestamp AS ended_at",
            "1L AS records",
            "bigint(scrape_success IS TRUE) AS successes",
            "coalesce(if(scrape_success, product_price, NULL), 0) AS goods",
        )
        if not self.sessions.exists():
            self.sessions.replace(_sessionise(intervals_df), batch=batch_id)
            return
        affected_df = materialize(self._within_reach(records_df))
        days = collect_partition_values(affected_df, "day")
        unchanged_df = self.sessions.read(days).join(
            affected_df, [*SESSION_KEYS, "started_at"], "left_anti"
        )
        merged_df = _sessionise(intervals_df.unionByName(affected_df.drop("day")))
        self.sessions.replace_partitions(
            merged_df.unionByName(unchanged_df), days, batch=batch_id
        )

    def _within_reach(self, records_df: DataFrame) -> DataFrame:
        """Return the stored sessions within ``SESSION_GAP`` of the new records' time range per session key and day."""
        padded_start = F.col("started_at") - SESSION_GAP
        padded_end = F.col("ended_at") + SESSION_GAP
        min_ts = F.min("scrape_timestamp")
        max_ts = F.max("scrape_timestamp")
        min_day, max_micros = records_df.agg(
            utc_day(min_ts - SESSION_GAP), F.unix_micros(max_ts + SESSION_GAP)
        ).first()
        # Session length is unbounded, so read all later partitions. Parquet statistics skip files with no match.
        candidate_days = [
            day
            for day in self.sessions.partitions()
            if min_day and day >= min_day.isoformat()
        ]
        candidates_df = self.sessions.read(candidate_days).filter(
            F.col("started_at") <= F.timestamp_micros(F.lit(max_micros or 0))
        )

        session_days_df = candidates_df.withColumn(
            "covered", F.explode(F.sequence(utc_day(padded_start), utc_day(padded_end)))
        )
        batch_ranges_df = records_df.groupBy(
            *SESSION_KEYS, F.col("day").alias("covered")
        ).agg(min_ts.alias("first"), max_ts.alias("last"))
        joined_df = salted_join(
            session_days_df, batch_ranges_df, [*SESSION_KEYS, "covered"], "started_at"
        )
        return (
            joined_df.filter(
                (padded_start <= F.col("last")) & (F.col("first") <= padded_end)
            )
            .select(*candidates_df.columns)
            .distinct()
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("day")


def _sessionise(intervals_df: DataFrame) -> DataFrame:
    sessions_df = merge_sessions(
        intervals_df, SESSION_KEYS, SESSION_GAP, ["records", "successes", "goods"]
    )
    return sessions_df.withColumn("day", utc_day("ended_at"))
