"""Table maintenance jobs. Rerunning with the same ``output_dir`` resumes from the existing state."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.history import derived, legacy, merge, validation
from basketwatch.settings import QUOTE_BATCH_CUTS, SUMMARY_REFRESH_CUT
from basketwatch.sources.outputs import OutputFolder
from basketwatch.sources.tables import (
    read_list,
    read_observations,
    read_table,
    validate_schema,
)
from basketwatch.sources.workspace import materialize


def observation_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split distinct observations into clean and quarantine tables; return one row per record and failed check."""
    for name in ("observations", "addresses", "products"):
        validate_schema(spark, data_dir, name)
    addresses = read_table(spark, data_dir, "addresses")
    products = read_list(spark, data_dir, "products")
    validated = materialize(
        validation.with_validation_errors(
            read_observations(spark, data_dir), addresses, products
        )
    )
    tables = {
        "clean": validation.get_valid_records(validated),
        "quarantine": validation.get_invalid_records(validated),
    }
    quarantine = (
        OutputFolder(spark, output_dir).replace_all(tables)["quarantine"].read()
    )
    return quarantine.select(
        "record_id", F.explode("problems").alias("problem"), "platform", "deliveries"
    )


def legacy_record_migration(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Match legacy records to current addresses and products, and migrate full matches to the current format."""
    matched = materialize(
        legacy.match_records(
            read_observations(spark, data_dir),
            read_table(spark, data_dir, "addresses"),
            read_list(spark, data_dir, "products"),
        )
    )
    tables = {
        "migrated": legacy.migrate_matched_records(matched),
        "to_review": legacy.get_unresolved_records(matched),
    }
    OutputFolder(spark, output_dir).replace_all(tables)
    return matched.select(
        "record_id", "new_label", "edits", "new_product_id", "zone_type"
    )


def history_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered result files into the history, initializing it from the observations if needed.

    Returns every key of the merged history and whether it was inserted, updated or kept.
    """
    folder = OutputFolder(spark, output_dir)
    history = folder.table("history", partition_by=["day"])
    observations = read_observations(spark, data_dir)
    files = read_table(spark, data_dir, "result_files")
    merge.update_history(history, folder, observations, files)
    return merge.get_last_merge_outcome(history)


def latest_quote_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[datetime] = QUOTE_BATCH_CUTS,
    output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest quote per platform, address and product, in batches by arrival time."""
    table = OutputFolder(spark, output_dir).table(
        "current_quotes", partition_by=["bucket"]
    )
    for batch_name, batch in derived.iter_arrival_batches(
        read_observations(spark, data_dir), cuts
    ):
        derived.upsert_quotes(table, batch, batch_name)
    return table.read().drop("bucket")


def daily_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = SUMMARY_REFRESH_CUT,
    output_dir: str | None = None
) -> DataFrame:
    """Refresh the daily summary with records received since ``cut``, rewriting only the affected day partitions.

    If there is no summary yet, it is first built from the records received before ``cut``.
    """
    observations = read_observations(spark, data_dir)
    table = OutputFolder(spark, output_dir).table("daily_summary", partition_by=["day"])
    if not table.exists():
        derived.build_summary(table, observations.filter(F.col("received_at") < cut))
    derived.refresh_summary(table, observations, cut)
    return table.read()
