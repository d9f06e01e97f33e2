"""Output file formats, with read and write options for lossless round trips."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from posixpath import dirname
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwatch.sources.files import Location

MAX_OPEN_FILES_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Maximum concurrent partition writers per task for ``in_place`` writes. Beyond this, a task sorts its remaining rows.
MAX_OPEN_FILES = 64

# Gzip files are not splittable, so cap the records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": "500000",
}


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)
    # Fixed file name for documents, which have exactly one file per folder.
    file_name: str | None = None
    # Set for large tables: each task writes directly to the output partitions, without a shuffle or sort.
    in_place: bool = False

    def gzipped(self) -> "FileFormat":
        """Return a gzip variant of this text format for large tables. Readers infer the codec from the extension."""
        return replace(
            self, write_options=self.write_options | _GZIP_OPTIONS, in_place=True
        )

    def save(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        """Write a DataFrame to a new folder."""
        if partition_by and self.name == "parquet" and not self.in_place:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            df = df.hint("rebalance", *partition_by)
        with _override_max_open_files(
            df.sparkSession, MAX_OPEN_FILES if partition_by and self.in_place else 0
        ):
            df.write.options(**self.write_options).partitionBy(list(partition_by)).save(
                path, self.name
            )
        if self.file_name:
            for part_file in Location(df.sparkSession, path).matching(
                "*=*/" * len(partition_by) + "part-*"
            ):
                Location(df.sparkSession, f"{path}/{part_file}").move_to(
                    f"{dirname(f'{path}/{part_file}')}/{self.file_name}"
                )

    def load(
        self,
        spark: SparkSession,
        schema: StructType,
        base_path: str,
        folders: list[str],
    ) -> DataFrame:
        """Read the given folders of the table at ``base_path``, including partition columns from their paths."""
        if not folders:
            return spark.range(0).select(
                *(
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                )
            )
        reader = spark.read.schema(schema).options(
            basePath=base_path, **self.read_options
        )
        return reader.load(folders, self.name).select(*schema.names)


_conf_lock = Lock()
_active_write_sessions: list[SparkSession] = []
_conf_reset_callbacks: list[Callable[[], None]] = []


@contextmanager
def _override_max_open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily raise the per-task limit on concurrent file writers to at least ``count``.

    Writes in other threads rely on the same setting, so it is restored only when the last one finishes.
    """
    with _conf_lock:
        if (previous_limit := int(spark.conf.get(MAX_OPEN_FILES_CONF_KEY))) < count:
            spark.conf.set(MAX_OPEN_FILES_CONF_KEY, count)
            _conf_reset_callbacks.append(
                partial(spark.conf.set, MAX_OPEN_FILES_CONF_KEY, previous_limit)
            )
        _active_write_sessions.append(spark)
    try:
        yield
    finally:
        with _conf_lock:
            _active_write_sessions.remove(spark)
            while _conf_reset_callbacks and not _active_write_sessions:
                _conf_reset_callbacks.pop()()


# Write-only options: the readers' default timestamp parser handles this format and is much faster.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARQUET = FileFormat("parquet")
MARKDOWN_REPORT = FileFormat("text", file_name="report.md")
HTML_REPORT = FileFormat("text", file_name="report.html")

# JSON Lines, with null fields written explicitly.
JSON = FileFormat(
    "json", {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}, {"mode": "FAILFAST"}
)

# CSV files with quoted line breaks are not splittable, so cap the records per file.
CSV = FileFormat(
    "csv",
    {**_CSV_DIALECT, **_TIMESTAMP_OPTIONS, "maxRecordsPerFile": "500000"},
    {**_CSV_DIALECT, "multiLine": "true", "mode": "FAILFAST"},
)
