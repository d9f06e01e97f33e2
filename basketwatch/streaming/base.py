"""Base class and helpers for file-based streaming jobs that apply each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketwatch.functions.times import utc_day
from basketwatch.operators.sieves import bloom_split_by_keys, bloom_split_duplicates
from basketwatch.sources.outputs import (
    OutputFolder,
    OutputTable,
    collect_partition_values,
)
from basketwatch.sources.tables import read_table, stream_table
from basketwatch.sources.workspace import materialize, short_lived_copies

FILES_PER_BATCH = 1_000

# Sentinel batch ID used when the source table has no files yet; Spark's own IDs start at 0.
_EMPTY_BATCH = -1


class StreamJob(ABC):
    """A ``foreachBatch`` job. ``apply`` must be idempotent, as Spark may replay the last micro-batch on restart."""

    source = "observations"
    output_mode = "append"

    # The table that ``apply`` writes last. The stream's checkpoint is kept in its folder.
    table: OutputTable

    def __init__(self, folder: OutputFolder):
        self.folder = folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one transformed micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the output tables."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer for a stream from any source. The caller sets the trigger and starts it."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_copies():
                self.apply(batch_df, batch_id)

        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return writer.option("checkpointLocation", f"{self.table.path}/_checkpoint")

    def catch_up(
        self, data_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process the files that have landed since the last call, then return the result."""
        spark = self.folder.spark
        stream_df = stream_table(spark, data_dir, self.source, files_per_batch)
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        if not self.table.exists():
            self.apply(
                self.transform(read_table(spark, data_dir, self.source).limit(0)),
                _EMPTY_BATCH,
            )
        return self.result()


def is_batch_applied(table: OutputTable, batch_id: int) -> bool:
    """Return whether the table's ``batch`` commit metadata records this micro-batch or a later one."""
    return table.notes().get("batch", batch_id - 1) >= batch_id


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day("scrape_timestamp"))


def deduplicate_batch(batch_df: DataFrame, seen_table: OutputTable) -> DataFrame:
    """Deduplicate the batch and drop records that are already in ``seen_table``.

    A duplicate has the same day as its original, so only the batch's day partitions and ID range are read.
    In a large batch, only potential duplicates are shuffled. These are returned rebalanced by day.
    """
    if not seen_table.exists():
        candidates_df, unique_df = bloom_split_duplicates(batch_df, ["record_id"])
        return candidates_df.distinct().hint("rebalance", "day").unionByName(unique_df)
    days, min_id, max_id = batch_df.selectExpr(
        "collect_set(day)", "min(record_id)", "max(record_id)"
    ).first()
    seen_ids_df = (
        seen_table.read(days)
        .filter(F.col("record_id").between(min_id, max_id))
        .select("record_id")
    )
    duplicate_ids_df = (
        batch_df.select("record_id")
        .union(seen_ids_df)
        .groupBy("record_id")
        .count()
        .filter("count > 1")
    )
    candidates_df, unique_df = bloom_split_by_keys(
        batch_df, ["record_id"], duplicate_ids_df.select("record_id")
    )
    return (
        candidates_df.distinct()
        .join(seen_ids_df, "record_id", "left_anti")
        .hint("rebalance", "day")
        .unionByName(unique_df)
    )


def merge_batch_totals(
    table: OutputTable,
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    batch_id: int,
) -> None:
    """Merge a micro-batch into stored aggregates. ``df`` has the table's schema; ``agg_exprs`` combine such rows."""
    if is_batch_applied(table, batch_id):
        return
    batch_totals_df = df.groupBy(*keys).agg(*agg_exprs)
    if not table.exists():
        table.replace(batch_totals_df, batch=batch_id)
        return
    batch_totals_df = materialize(batch_totals_df)
    affected_partitions = collect_partition_values(
        batch_totals_df, table.partition_by[0]
    )
    merged_df = (
        batch_totals_df.unionByName(table.read(affected_partitions))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    table.replace_partitions(merged_df, affected_partitions, batch=batch_id)
