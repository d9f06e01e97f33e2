"""The cluster's shared folder, used for intermediate tables and outputs that have no explicit path."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from basketwatch.sources.files import Location

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketwatch-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, namespaced by application ID."""
    return f"{get_shared_folder(spark)}/basketwatch/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


class _TempTable(Location):
    """An intermediate table in its own temporary folder. These are the only paths that are ever deleted."""

    def __init__(self, rows: DataFrame, compression: str | None = None):
        spark = rows.sparkSession
        folder = new_temp_path(spark, "scratch")
        super().__init__(spark, folder)
        rows.write.parquet(folder, mode="errorifexists", compression=compression)
        self.rows = spark.read.schema(rows.schema).parquet(folder)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


_temp_tables: ContextVar[list[_TempTable]] = ContextVar("short_lived")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a temporary table in the shared folder and read it back.

    Unlike caching, this survives executor loss, truncates the lineage and gives Spark accurate size statistics.
    The table is deleted when the application or the enclosing ``short_lived_copies`` block exits.
    """
    temp_table = _TempTable(rows, compression)
    _temp_tables.get([]).append(temp_table)
    return temp_table.rows


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate tables it created."""
    with short_lived_copies():
        temp_table = _TempTable(compute())
    _temp_tables.get([]).append(temp_table)
    return temp_table.rows


@contextmanager
def short_lived_copies() -> Iterator[None]:
    """Delete the block's temporary tables on exit, so that a long-running job does not fill the shared folder."""
    temp_tables = []
    token = _temp_tables.set(temp_tables)
    try:
        yield
    finally:
        _temp_tables.reset(token)
        for temp_table in temp_tables:
            temp_table.remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
