"""Readers for the input tables at ``<data_dir>/<name>.parquet``: a single file, a folder or a versioned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.operators.sizing import is_small
from basketwatch.sources.files import Location
from basketwatch.sources.outputs import OutputTable
from basketwatch.sources.schemas import TABLE_SCHEMAS, to_ddl


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = OutputTable(spark, table_path(data_dir, name))
    df = (
        table.read()
        if table.exists()
        else spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(table.path)
    )
    return df.select(*TABLE_SCHEMAS[name])


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def read_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lookup table, adding a broadcast hint if its files are small enough."""
    df = read_table(spark, data_dir, name)
    return F.broadcast(df) if is_small(df) else df


def read_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the optional platform ``name`` and ``colour`` for charts; empty if missing, e.g. after an import."""
    if Location(spark, table_path(data_dir, "platforms")).exists():
        return read_list(spark, data_dir, "platforms")
    return spark.range(0).selectExpr("string(NULL) AS name", "string(NULL) AS colour")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream that picks up both existing and new files."""
    path = table_path(data_dir, name)
    if OutputTable(spark, path).exists():
        raise ValueError(
            f"{path} is rewritten by merges, so its files are no stream of arrivals"
        )
    if not Location(spark, path).is_folder():
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path).select(*TABLE_SCHEMAS[name])


def validate_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate a table's Parquet footers against its declared schema, without reading any rows."""
    actual_types = dict(
        spark.read.option("mergeSchema", True)
        .parquet(table_path(data_dir, name))
        .dtypes
    )
    mismatches = [
        f"{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in TABLE_SCHEMAS[name].items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
