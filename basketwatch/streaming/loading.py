"""Streaming jobs that ingest each record or file exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.times import HOUR, to_micros, micros_between
from basketwatch.sources import result_files
from basketwatch.sources.outputs import OutputFolder
from basketwatch.sources.workspace import materialize
from basketwatch.streaming.base import (
    StreamJob,
    deduplicate_batch,
    is_batch_applied,
    with_day,
)


class HistoryAppend(StreamJob):
    """Appends deduplicated records to the ``history`` table, partitioned by observation day."""

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        self.table = folder.table("history", partition_by=["day"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_day(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(self.table, batch_id):
            self.table.append(
                deduplicate_batch(batch_df, self.table), in_place=True, batch=batch_id
            )

    def result(self) -> DataFrame:
        is_late = micros_between("scrape_timestamp", "received_at") > to_micros(HOUR)
        return (
            self.table.read()
            .groupBy("day", "platform")
            .agg(
                F.count("*").alias("records"),
                F.count_if("scrape_success").alias("successes"),
                F.count_if(is_late).alias("late_records"),
                F.zeroifnull(F.sum("product_price")).alias("price_sum"),
            )
        )


class ResultFileLoader(StreamJob):
    """Loads new result files into ``records`` or ``quarantine``, and tracks processed files in ``ledger``."""

    source = "result_files"

    def __init__(self, folder: OutputFolder):
        super().__init__(folder)
        self.table = folder.table("ledger")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(result_files.holds_results())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.exists():
            batch_df = batch_df.join(self.table.read(), "path", "left_anti")
        parsed_df = materialize(result_files.parse_files(batch_df))
        # Write the ledger last, so a retried micro-batch treats the same files as new.
        writes = (
            (
                self.folder.table("records"),
                result_files.valid_records(parsed_df, "path", "run_id"),
            ),
            (self.folder.table("quarantine"), result_files.rejections(parsed_df)),
            (self.table, result_files.file_totals(parsed_df, "run_id", "written_at")),
        )
        for table, df in writes:
            if not is_batch_applied(table, batch_id):
                table.append(df, batch=batch_id)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("run_id")
            .agg(
                F.count("*").alias("files"),
                F.expr("count_if(records = 0) AS empty_files"),
                F.sum("records").alias("records"),
                F.sum("successes").alias("successes"),
                F.max("last_scrape").alias("last_scrape"),
            )
        )
