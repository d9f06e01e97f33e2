"""Table size estimation and key skew detection, used by operators to choose an execution strategy.

These measurements only affect how work is partitioned. Every strategy returns the same rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A table of at most this size may be broadcast, or sorted in one task.
SMALL_TABLE_BYTES = 4 * 1024 * 1024

# A key with more rows than this is hot, and its rows are sharded across several tasks.
ROWS_PER_SHARD = 20_000
MAX_SHARDS = 20_000

# Only the most frequent keys are treated as hot, which bounds the size of the IN list.
# Any other key holds less than a ten-thousandth of the rows and is not sharded.
MAX_HOT_KEYS = 10_000

# Below this much stored input per core, Spark's default partitioning leaves cores idle.
BYTES_PER_CORE = 4 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and assumes filters and aggregations drop no rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= SMALL_TABLE_BYTES


def is_auto_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether the session allows automatic, size-based broadcast joins."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table to parallelise costly per-row work. A large one already has enough partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, F.xxhash64(key))
        if estimate_size_bytes(df) < cores * BYTES_PER_CORE
        else df
    )


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with too many rows for one task. Falsy if there are none."""

    # SQL predicate on the key columns that matches rows with a hot key.
    condition: str
    # Number of shards needed for the most frequent key.
    shards: int

    def __bool__(self) -> bool:
        return self.shards > 1

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by row count, reading only the key columns and partially aggregating before the shuffle."""
        dtypes = dict(df.dtypes)
        # Cast as a join would, so the predicate also applies to a table whose keys have different types.
        typed_keys = [f"try_cast({key} AS {dtypes[key]})" for key in keys]
        key_hash = f"xxhash64(struct({', '.join(typed_keys)}))"
        counts = (
            df.groupBy(F.expr(key_hash)).count().filter(f"count > {ROWS_PER_SHARD}")
        )
        top_counts = dict(counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS))
        if not top_counts:
            return cls("false", 1)
        shards = min(math.ceil(max(top_counts.values()) / ROWS_PER_SHARD), MAX_SHARDS)
        return cls(
            f"({key_hash} IN ({', '.join(f'{value}L' for value in sorted(top_counts))}))",
            shards,
        )
