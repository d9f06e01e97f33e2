"""Versioned state tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so a failure midway loses
the table, and a table cannot be overwritten by a query that reads it. Here every write goes to a new subfolder,
and a small version file, written last, lists the folders that make up the table::

    history/_versions/000000002.json
    history/write=000000001-5e1f09c2/day=2025-09-01/part-....parquet
    history/write=000000002-b07a44d1/day=2025-09-02/part-....parquet

Nothing is ever deleted; ``unused_folders`` lists the folders that a retention job can remove.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwatch.functions import ColumnOrName
from basketwatch.sources.files import Location, partition_value
from basketwatch.sources.formats import PARQUET, FileFormat
from basketwatch.sources.published import PublishedTable
from basketwatch.sources.workspace import new_temp_path, run_concurrently

# Compaction threshold: once a partition has this many folders, the next write compacts the smaller ones.
CROWDED = 8


@dataclass(frozen=True)
class _TableVersion:
    """The contents of a version file. Version 0 means that the table has not been written yet."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class OutputTable:
    """A single-writer Parquet table that supports partial overwrites by its first partition column or by folder.

    Every write accepts commit metadata as ``notes``, such as the last batch applied. It is committed atomically
    with the data, so a restarted job can tell which work has already completed.

    By default, a write shuffles the rows of each partition into a few files. ``in_place`` skips that shuffle, so
    each task writes one file for every partition it holds rows for.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._last_seen = _TableVersion()

    def exists(self) -> bool:
        return self._version().number > 0

    def notes(self) -> dict:
        return self._version().notes

    def partitions(self) -> list[str]:
        """Return the distinct values of the first partition column as strings."""
        return sorted(
            {_parse_partition_value(folder) for folder in self._version().folders}
        )

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """Return the full paths of the current data folders, for tools that read the files directly."""
        return [f"{self.path}/{folder}" for folder in self.folder_names(partitions)]

    def folder_names(self, partitions: Iterable | None = None) -> list[str]:
        """Return the current folders relative to the table root, optionally filtered by partition."""
        selected = None if partitions is None else set(map(str, partitions))
        return [
            folder
            for folder in self._version().folders
            if selected is None or _parse_partition_value(folder) in selected
        ]

    def unused_folders(self) -> list[str]:
        """Return the folders left by superseded or uncommitted writes."""
        write_dirs = [
            name
            for name in Location(self.spark, self.path).names()
            if name.startswith("write=")
        ]
        all_folders = {
            f"{self.path}/{folder}"
            for write_dir in write_dirs
            for folder in self._folders_of(write_dir)
        }
        return sorted(all_folders - set(self.folders()))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition. Later writes do not change the result."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._load(self.folders(partitions))

    def read_folders(self, names: Iterable[str]) -> DataFrame:
        """Read the given folders, adding a ``folder`` column. The table must be partitioned by a date or number."""
        schema = StructType.fromJson(self._version().schema).add("write", "string")
        df = PARQUET.load(
            self.spark, schema, self.path, [f"{self.path}/{name}" for name in names]
        )
        partition_col = self.partition_by[0]
        return df.withColumn(
            "folder",
            F.concat(
                F.lit("write="), "write", F.lit(f"/{partition_col}="), partition_col
            ),
        ).drop("write")

    def stage(self, df: DataFrame, in_place: bool = False) -> list[str]:
        """Write ``df`` to new folders and return their names. Readers only see them once ``replace`` commits them."""
        return self._save(
            df, _new_write_folder_name(self._version().number + 1), in_place
        )

    def replace(
        self, df: DataFrame, in_place: bool = False, staged: Iterable[str] = (), **notes
    ) -> "OutputTable":
        return self._publish(df, list(staged), notes, in_place)

    def append(self, df: DataFrame, in_place: bool = False, **notes) -> "OutputTable":
        return self._publish(df, self._version().folders, notes, in_place)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable,
        in_place: bool = False,
        only: set[str] | None = None,
        **notes,
    ) -> "OutputTable":
        """Overwrite the given partitions with ``df``; a partition that receives no rows becomes empty.

        If ``only`` is given, just those folders are replaced and the rest of each partition is retained.
        """
        replaced = {
            folder
            for folder in self.folder_names(partitions)
            if only is None or folder in only
        }
        retained = [
            folder for folder in self._version().folders if folder not in replaced
        ]
        return self._publish(df, retained, notes, in_place)

    def _version(self) -> _TableVersion:
        """Return the latest version. Streams create many, so they are only listed when the cached one is stale."""
        if (
            not self._last_seen.number
            or Location(
                self.spark, self._version_file(self._last_seen.number + 1)
            ).exists()
        ):
            names = Location(self.spark, f"{self.path}/_versions").names()
            if numbers := [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]:
                latest_file = Location(self.spark, self._version_file(max(numbers)))
                self._last_seen = _TableVersion(**json.loads(latest_file.read_text()))
        return self._last_seen

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:09d}.json"

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        names = Location(self.spark, f"{self.path}/{write_dir}").names()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by[0]}=")
        ]

    def _load(self, folders: list[str]) -> DataFrame:
        return PARQUET.load(
            self.spark, StructType.fromJson(self._version().schema), self.path, folders
        )

    def _to_merge(self, folders: list[str]) -> list[str]:
        """Select folders to compact in fragmented partitions, skipping any larger than all smaller ones combined."""
        by_partition, to_compact = defaultdict(list), []
        for folder in folders:
            by_partition[_parse_partition_value(folder)].append(folder)
        for candidates in by_partition.values():
            if len(candidates) >= CROWDED:
                by_size = sorted(
                    (Location(self.spark, f"{self.path}/{folder}").size(), folder)
                    for folder in candidates
                )
                while len(by_size) > 2 and by_size[-1][0] > sum(
                    size for size, _ in by_size[:-1]
                ):
                    by_size.pop()
                to_compact += [folder for _, folder in by_size]
        return to_compact

    def _save(self, df: DataFrame, write_dir: str, in_place: bool) -> list[str]:
        replace(PARQUET, in_place=in_place).save(
            df, f"{self.path}/{write_dir}", self.partition_by
        )
        return self._folders_of(write_dir)

    def _publish(
        self, df: DataFrame, kept: list[str], notes: dict, in_place: bool
    ) -> "OutputTable":
        previous = self._version()
        number = previous.number + 1
        write_dir = _new_write_folder_name(number)
        if to_compact := self._to_merge(kept):
            compaction_df = self._load(
                [f"{self.path}/{folder}" for folder in to_compact]
            )
            df = df.unionByName(
                compaction_df.hint("rebalance", *self.partition_by)
                if in_place
                else compaction_df
            )
            kept = sorted(set(kept) - set(to_compact))
        new_folders = self._save(df, write_dir, in_place)

        version = _TableVersion(
            number, df.schema.jsonValue(), kept + new_folders, previous.notes | notes
        )
        temp_file = Location(self.spark, f"{self.path}/_versions/{write_dir}.draft")
        temp_file.write_text(json.dumps(asdict(version)))
        temp_file.move_to(self._version_file(number))
        self._last_seen = version
        return self


class OutputFolder:
    """The root folder for a job's tables. Defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None, purpose: str = "output"):
        self.spark = spark
        self.path = path or new_temp_path(spark, purpose)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> OutputTable:
        """Return a versioned state table that a job reads back and updates."""
        return OutputTable(self.spark, f"{self.path}/{name}", partition_by)

    def published(
        self,
        name: str,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
        overwrite_col: str | None = None,
    ) -> PublishedTable:
        """Return a result table that external tools can read directly."""
        return PublishedTable(
            self.spark, self.path, name, file_format, partition_by, overwrite_col
        )

    def subfolder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def replace_all(
        self, dfs: Mapping[str, DataFrame], runs: Sequence[int] | None = None
    ) -> dict[str, PublishedTable]:
        """Publish Parquet tables concurrently. With ``runs``, partition by ``run_id`` and overwrite only those runs."""
        partition_by = [] if runs is None else ["run_id"]
        tables = {name: self.published(name, partition_by=partition_by) for name in dfs}
        run_concurrently(
            self.spark,
            *(
                partial(tables[name].replace_partitions, dfs[name], runs)
                for name in dfs
            ),
        )
        return tables


def collect_partition_values(df: DataFrame, partition_col: ColumnOrName) -> list:
    """Collect the sorted distinct partition values in ``df``. The result grows with partition count, not row count."""
    return sorted(row[0] for row in df.select(partition_col).distinct().collect())


def _new_write_folder_name(number: int) -> str:
    return f"write={number:09d}-{uuid.uuid4().hex[:8]}"


def _parse_partition_value(folder: str) -> str:
    """Extract the partition value from a path such as ``write=.../day=2025-09-01``; empty if unpartitioned."""
    return partition_value(folder.partition("/")[2])
