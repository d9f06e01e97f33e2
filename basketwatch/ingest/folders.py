"""File selection, loading and recovery summaries for collector output folders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.extraction.planning import get_enabled_platforms
from basketwatch.functions.text import platform_key
from basketwatch.operators.joins import cross_join_options
from basketwatch.sources.result_files import (
    LIVE_FILE,
    PLATFORM_FILE_SUFFIX,
    SAMPLE_FILE,
    file_name,
    file_totals,
    folder_name,
    parse_json,
    valid_records,
)
from basketwatch.sources.workspace import materialize


def select_preferred_files(files: DataFrame) -> DataFrame:
    """Select each ``folder``'s live results file, falling back to its sample, and record the choice in ``source``.

    Selection depends only on file existence, so that a corrupt live file is reported, not masked by demo data.
    """
    files = files.withColumn("folder", folder_name())
    live = files.filter(file_name() == LIVE_FILE)
    samples = files.filter(file_name() == SAMPLE_FILE).join(
        live.select("folder"), "folder", "left_anti"
    )
    return live.withColumn("source", F.lit("live")).unionByName(
        samples.withColumn("source", F.lit("sample"))
    )


def load_preferred_records(files: DataFrame) -> DataFrame:
    """Return the valid records that a dashboard would load from each ``folder``, with their ``source``."""
    return valid_records(
        materialize(parse_json(select_preferred_files(files))), "folder", "source"
    )


def summarize_folder_sources(files: DataFrame) -> DataFrame:
    """Return one row per folder with the source that a dashboard would load and its record counts."""
    file_stats = file_totals(
        parse_json(select_preferred_files(files)), "folder", "source"
    ).drop("path", "last_scrape")
    return (
        files.select(folder_name().alias("folder"))
        .distinct()
        .join(file_stats, "folder", "left")
        .fillna(
            {
                "source": "none",
                "readable": False,
                "records": 0,
                "rejected": 0,
                "successes": 0,
            }
        )
        .withColumn(
            "success_rate_pct",
            F.expr("coalesce(try_divide(100 * successes, records), 0)"),
        )
    )


def find_unmerged_files(files: DataFrame) -> DataFrame:
    """Return the per-platform files, with their ``folder``, from collectors that stopped before merging them."""
    files = files.withColumn("folder", folder_name())
    completed_folders = files.filter(file_name() == LIVE_FILE).select("folder")
    return files.filter(file_name().endswith(PLATFORM_FILE_SUFFIX)).join(
        completed_folders, "folder", "left_anti"
    )


def summarize_recovery(parsed: DataFrame, platforms: DataFrame) -> DataFrame:
    """Summarize, per folder, the records recovered from parsed unmerged files and the platforms to collect again."""
    file_stats = file_totals(parsed, "folder")
    expected_files = get_enabled_platforms(platforms).withColumn(
        "name", F.concat(platform_key("platform"), F.lit(PLATFORM_FILE_SUFFIX))
    )
    missing_platforms = (
        cross_join_options(parsed.select("folder").distinct(), expected_files)
        .join(
            file_stats.filter("readable").select("folder", file_name().alias("name")),
            ["folder", "name"],
            "left_anti",
        )
        .groupBy("folder")
        .agg(
            F.array_join(F.sort_array(F.collect_list("platform")), "|").alias(
                "missing_platforms"
            )
        )
    )
    return (
        file_stats.groupBy("folder")
        .agg(
            F.expr("count_if(readable) AS files_read"),
            F.expr("count_if(NOT readable) AS files_broken"),
            F.sum("records").alias("records"),
            F.sum("successes").alias("successes"),
        )
        .join(missing_platforms, "folder", "left")
        .fillna({"missing_platforms": ""})
    )
