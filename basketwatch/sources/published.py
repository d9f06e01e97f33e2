"""Output tables for downstream consumers, stored as plain folders that contain only the current files.

Data is written to ``_staging`` and then renamed into place, so a job that fails while writing leaves the old
files readable. The previous version of the overwritten data is kept in ``_replaced``, next to the tables::

    out/json/run_id=7/part-....json
    out/_replaced/json-5e1f09c2/run_id=7/part-....json
"""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketwatch.sources.files import Location, partition_value
from basketwatch.sources.formats import FileFormat

SCHEMA_FILE = "_schema"


class PublishedTable:
    """A single-writer table with partition overwrites by ``overwrite_col`` (default: the first partition column)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        file_format: FileFormat,
        partition_by: Sequence[str] = (),
        overwrite_col: str | None = None,
    ):
        self.spark = spark
        self.path = f"{folder}/{name}"
        self._folder, self._name = folder, name
        self._file_format = file_format
        self._partition_by = list(partition_by)
        self._unit_pattern = "/".join(
            ["*=*"]
            * (1 + (self._partition_by.index(overwrite_col) if overwrite_col else 0))
        )

    def exists(self) -> bool:
        return Location(self.spark, f"{self.path}/{SCHEMA_FILE}").exists()

    def partitions(self) -> list[str]:
        """Return the distinct values of the overwrite partition column as strings."""
        return sorted(set(map(partition_value, self._units(self.path))))

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        if partitions is None:
            return [self.path]
        return [
            f"{self.path}/{subdir}" for subdir in self._units(self.path, partitions)
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table with the schema it was written with, optionally filtered by partition."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = StructType.fromDDL(
            Location(self.spark, f"{self.path}/{SCHEMA_FILE}").read_text()
        )
        return self._file_format.load(
            self.spark, schema, self.path, self.folders(partitions)
        )

    def replace(self, df: DataFrame) -> "PublishedTable":
        return self.replace_partitions(df, None)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable | None
    ) -> "PublishedTable":
        """Overwrite the given partitions and those present in ``df``, or the whole table if ``partitions`` is None."""
        is_new = not self.exists()
        table_dir = Location(self.spark, self.path)
        if is_new and table_dir.names():
            raise FileExistsError(
                f"{self.path} holds files that this library did not write"
            )
        write_id = f"{self._name}-{uuid.uuid4().hex[:8]}"
        staging_path = f"{self._folder}/_staging/{write_id}"
        backup_path = f"{self._folder}/_replaced/{write_id}"
        self._file_format.save(df, staging_path, self._partition_by)
        Location(self.spark, f"{staging_path}/{SCHEMA_FILE}").write_text(
            df.schema.toNullable().toDDL()
        )

        if is_new or partitions is None:
            old_dirs = [""] * table_dir.exists()
            new_dirs = [""]
        else:
            new_dirs = self._units(staging_path)
            old_dirs = self._units(
                self.path, [*partitions, *map(partition_value, new_dirs)]
            )
        for subdir in old_dirs:
            Location(self.spark, f"{self.path}/{subdir}").move_to(
                f"{backup_path}/{subdir}"
            )
        for subdir in new_dirs:
            Location(self.spark, f"{staging_path}/{subdir}").move_to(
                f"{self.path}/{subdir}"
            )
        return self

    def _units(self, root: str, partitions: Iterable | None = None) -> list[str]:
        selected = None if partitions is None else set(map(str, partitions))
        partition_dirs = Location(self.spark, root).matching(self._unit_pattern)
        return [
            subdir
            for subdir in partition_dirs
            if selected is None or partition_value(subdir) in selected
        ]
