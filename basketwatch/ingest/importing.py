"""Bootstrap the tables of a data directory from collector result files on disk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.operators.joins import salted_join
from basketwatch.operators.ranking import number_rows
from basketwatch.sources import result_files
from basketwatch.sources.result_files import (
    LIVE_CSV_FILE,
    LIVE_FILE,
    PLATFORM_FILE_SUFFIX,
    SAMPLE_FILE,
)
from basketwatch.sources.schemas import TABLE_SCHEMAS
from basketwatch.sources.tables import table_path
from basketwatch.sources.workspace import materialize


def import_results(spark: SparkSession, results_dir: str, data_dir: str) -> DataFrame:
    """Import the records under ``results_dir`` into new ``observations`` and ``quarantine`` tables in ``data_dir``.

    Each folder with result files becomes a run, numbered in path order. Returns the totals for each
    imported file. The import fails rather than overwriting an existing table.
    """
    parsed = materialize(
        result_files.parse_files(
            _select_source_per_run(result_files.read_folder(spark, results_dir))
        )
    )
    observations = result_files.valid_records(
        parsed, "run_id", "written_at"
    ).withColumns(
        {
            "record_id": F.monotonically_increasing_id(),
            "received_at": F.col("written_at"),
        }
    )
    observations.select(*TABLE_SCHEMAS["observations"]).write.parquet(
        table_path(data_dir, "observations")
    )
    result_files.rejections(parsed).write.parquet(table_path(data_dir, "quarantine"))
    return result_files.file_totals(parsed, "run_id")


def _select_source_per_run(files: DataFrame) -> DataFrame:
    """Select each folder's highest-priority format, since collectors write the same records in several formats."""
    name = result_files.file_name()
    preference = (
        F.when(name == LIVE_FILE, 1)
        .when(name == LIVE_CSV_FILE, 2)
        .when(name.endswith(PLATFORM_FILE_SUFFIX), 3)
        .when(name == SAMPLE_FILE, 4)
    )
    ranked = files.withColumns(
        {"folder": result_files.folder_name(), "preference": preference}
    )
    candidates = ranked.filter("preference IS NOT NULL")
    preferred_formats = candidates.groupBy("folder").agg(
        F.min("preference").alias("preference")
    )
    runs = number_rows(preferred_formats, [], ["folder"]).withColumnRenamed(
        "position", "run_id"
    )
    return salted_join(candidates, runs, ["folder", "preference"], "path")
