"""Upsert delivered and newly collected records into a history table partitioned by observation day.

Only records that may have a duplicate key or an update are shuffled, and only folders containing an updated record
are rewritten. Most of a large history is written once, without a shuffle, during the initial load.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from basketwatch.functions.times import utc_day
from basketwatch.operators.joins import union_all
from basketwatch.operators.ranking import greatest_per_key, number_rows
from basketwatch.operators.sieves import bloom_split_by_keys, bloom_split_duplicates
from basketwatch.sources import result_files
from basketwatch.sources.files import partition_value
from basketwatch.sources.outputs import (
    OutputFolder,
    OutputTable,
    collect_partition_values,
)
from basketwatch.sources.result_files import INVALID, VALID
from basketwatch.sources.schemas import RECORD_FIELDS
from basketwatch.sources.workspace import materialize, run_concurrently

# Result files have no record id, so delivered records are matched on this natural key.
MERGE_KEY = ["scrape_timestamp", "platform", "address_label", "product_name"]

# Records collected from snapshots are keyed by visit and product, and never matched against delivered records.
COLLECTED_MERGE_KEY = ["visit_id", "product_id"]

# When a key is delivered more than once, keep the record that sorts highest by these columns.
PRECEDENCE_COLUMNS = ["written_at", "path", "product_price", "total_final_price"]


def update_history(
    history: OutputTable,
    folder: OutputFolder,
    observations: DataFrame,
    files: DataFrame,
    collected: DataFrame | None = None,
) -> int | None:
    """Merge result files and ``collected`` visit records into the history, initializing it from observations if new.

    Invalid records and those without a product name are quarantined in ``folder``. Nothing is deleted from the
    history. Updated records keep their ids; inserted records get ids above any in the history or the observations.

    Returns the highest id originating from the observations if this call initialized the history, otherwise None.
    """
    is_new = not history.exists()
    parsed = materialize(
        _reject_unnamed(
            result_files.parse_files(files.filter(result_files.holds_results()))
        )
    )
    delivered = result_files.valid_records(parsed, "path", "run_id", "written_at")

    def initialize_if_needed() -> tuple[int, set[str]]:
        if is_new:
            return _initialize_history(history, folder, observations, delivered)
        return observations.agg(F.max("record_id")).first()[0] or 0, set()

    def write_quarantine() -> None:
        folder.published("quarantine").replace(result_files.rejections(parsed))

    (max_id, skip_folders), _ = run_concurrently(
        folder.spark, initialize_if_needed, write_quarantine
    )
    changes = [_detect_delivered_changes(history, delivered, skip_folders)]
    if collected is not None:
        changes.append(
            _detect_collected_changes(history, materialize(collected), skip_folders)
        )
    _apply_changes(
        history, union_all(changes), max(max_id, history.notes().get("last_id", 0))
    )
    return max_id if is_new else None


def get_last_merge_outcome(history: OutputTable) -> DataFrame:
    """Return every history key with its price, total and the action taken by the latest merge."""
    is_changed = f"merge_number = {history.notes()['merges']}"
    return history.read().selectExpr(
        "platform",
        "address_label",
        "product_name",
        "scrape_timestamp",
        f"if({is_changed}, action, 'kept') AS action",
        "product_price",
        "total_final_price",
        f"if({is_changed}, source_path, NULL) AS source_path",
    )


def compute_control_totals(
    history: DataFrame, observations: DataFrame, max_observed_id: int | None = None
) -> DataFrame:
    """Count the history's records, distinct ids and ids absent from the observations, per platform.

    For a new history, pass the result of ``update_history`` as ``max_observed_id`` to avoid a join on the ids.
    An existing history needs the join, since the observations may have changed after the initial load.
    """
    id_counts = (
        history.repartition("record_id").groupBy("record_id", "platform").count()
    )
    if max_observed_id is None:
        known_ids = (
            observations.select("record_id").distinct().withColumn("known", F.lit(True))
        )
        id_counts = id_counts.join(known_ids, "record_id", "left")
    else:
        id_counts = id_counts.withColumn(
            "known", F.when(F.col("record_id") <= max_observed_id, True)
        )
    return id_counts.groupBy("platform").agg(
        F.expr("sum(count) AS records"),
        F.expr("count(record_id) AS record_ids"),
        F.expr("count(record_id) - count(known) AS new_ids"),
    )


def _initialize_history(
    history: OutputTable,
    folder: OutputFolder,
    observations: DataFrame,
    delivered: DataFrame,
) -> tuple[int, set[str]]:
    """Load the last written observation per key into the history, and quarantine those without a product name.

    Records whose key is unique across observations and delivered records are written to separate folders, which
    the current merge can skip. Returns the maximum observation id and the names of those folders.
    """
    write_metrics = []

    def observe_max_id(df: DataFrame) -> DataFrame:
        write_metrics.append(Observation())
        return df.observe(write_metrics[-1], F.max("record_id").alias("highest_id"))

    def with_merge_defaults(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *observations.columns,
            "bigint(NULL) AS visit_id",
            "string(NULL) AS source_path",
            "string(NULL) AS action",
            "0 AS merge_number",
            "day",
        )

    folder.published("unnamed_observations").replace(
        observe_max_id(observations.filter("product_name IS NULL").distinct())
    )
    named = observations.filter("product_name IS NOT NULL").withColumn(
        "day", utc_day("scrape_timestamp")
    )
    combined = union_all(
        [named.withColumn("observed", F.lit(True)), delivered.select(MERGE_KEY)]
    )
    possible_duplicates, unique = (
        df.filter("observed").drop("observed")
        for df in bloom_split_duplicates(combined, MERGE_KEY)
    )
    latest = greatest_per_key(possible_duplicates, MERGE_KEY, ["record_id"]).hint(
        "rebalance", "day"
    )
    staged_folders = history.stage(
        observe_max_id(with_merge_defaults(unique)), in_place=True
    )
    history.replace(
        observe_max_id(with_merge_defaults(latest)),
        in_place=True,
        staged=staged_folders,
        merges=0,
    )
    return max(metrics.get["highest_id"] or 0 for metrics in write_metrics), set(
        staged_folders
    )


def _reject_unnamed(parsed: DataFrame) -> DataFrame:
    """Mark parsed records without a product name as invalid, since their merge key is incomplete."""
    is_unnamed = F.expr(f"status = '{VALID}' AND product_name IS NULL")
    return parsed.withColumns(
        {
            "status": F.when(is_unnamed, INVALID).otherwise(F.col("status")),
            "reason": F.when(is_unnamed, "product_name is missing").otherwise(
                F.col("reason")
            ),
        }
    )


def _read_affected_partitions(
    history: OutputTable, incoming: DataFrame, skip_folders: set[str]
) -> DataFrame:
    folders = history.folder_names(
        collect_partition_values(incoming, utc_day("scrape_timestamp"))
    )
    return history.read_folders(name for name in folders if name not in skip_folders)


def _detect_delivered_changes(
    history: OutputTable, delivered: DataFrame, skip_folders: set[str]
) -> DataFrame:
    """Return delivered records that are new or change a price or total. Updates carry the stored id and ``folder``."""
    amounts = "struct(product_price, total_final_price)"
    stored = bloom_split_by_keys(
        _read_affected_partitions(history, delivered, skip_folders).filter(
            "visit_id IS NULL"
        ),
        MERGE_KEY,
        delivered.select(MERGE_KEY),
    ).caught
    return (
        greatest_per_key(delivered, MERGE_KEY, PRECEDENCE_COLUMNS)
        .join(
            stored.selectExpr(
                *MERGE_KEY, "record_id", "folder", f"{amounts} AS stored"
            ),
            MERGE_KEY,
            "left",
        )
        .filter(f"stored IS DISTINCT FROM {amounts}")
        .withColumnsRenamed({"path": "source_path", "written_at": "received_at"})
        .withColumn("visit_id", F.expr("bigint(NULL)"))
        .drop("stored")
    )


def _detect_collected_changes(
    history: OutputTable, collected: DataFrame, skip_folders: set[str]
) -> DataFrame:
    """Return collected records that are new or have changed, for example because of a late-arriving snapshot."""
    fields = f"struct({', '.join(RECORD_FIELDS)})"
    stored = _read_affected_partitions(history, collected, skip_folders).filter(
        "visit_id IS NOT NULL"
    )
    stored_values = stored.selectExpr(
        *COLLECTED_MERGE_KEY, "record_id", "folder", f"{fields} AS stored"
    )
    return (
        collected.join(stored_values, COLLECTED_MERGE_KEY, "left")
        .filter(f"stored IS DISTINCT FROM {fields}")
        .withColumn("received_at", F.current_timestamp())
        .drop("stored")
    )


def _apply_changes(history: OutputTable, changes: DataFrame, last_id: int) -> None:
    """Commit all changes at once, appending inserts and rewriting only the folders that contain updated records."""
    merge_number = history.notes()["merges"] + 1
    action = F.expr("if(record_id IS NULL, 'inserted', 'updated')")
    changes = materialize(
        changes.withColumns(
            {
                "action": action,
                "merge_number": F.lit(merge_number),
                "day": utc_day("scrape_timestamp"),
            }
        )
    )
    updates = changes.filter("action = 'updated'")
    inserts = changes.filter("action = 'inserted'")
    inserts_with_ids = number_rows(
        inserts, ["action"], [*MERGE_KEY, *COLLECTED_MERGE_KEY]
    )
    inserts_with_ids = inserts_with_ids.withColumn(
        "record_id", F.col("position") + last_id
    ).drop("position")

    folders = collect_partition_values(updates, "folder")
    possible_matches, unmatched = bloom_split_by_keys(
        history.read_folders(folders), ["record_id"], updates.select("record_id")
    )
    unchanged = possible_matches.join(
        updates.select("record_id"), "record_id", "left_anti"
    )
    merged = (
        union_all([unchanged, updates, inserts_with_ids])
        .hint("rebalance", "day")
        .unionByName(unmatched)
        .drop("folder")
    )
    metadata = {"merges": merge_number, "last_id": last_id + inserts.count()}
    history.replace_partitions(
        merged,
        map(partition_value, folders),
        in_place=True,
        only=set(folders),
        **metadata,
    )
