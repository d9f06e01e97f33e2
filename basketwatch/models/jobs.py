"""Model fitting jobs. Predictive jobs save their model under ``model`` and its test metrics under ``quality``."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.extraction.captures import (
    NODE_KEY,
    get_labelled_nodes,
    join_nodes_to_visits,
    filter_visits_by_runs,
)
from basketwatch.models import node_roles, predictions, price_level, segments, strength
from basketwatch.settings import FOCAL_PLATFORM, LABEL_TRAINING_CUT, TRAINING_CUT
from basketwatch.sources.outputs import OutputFolder
from basketwatch.sources.tables import read_list, read_observations, read_table
from basketwatch.sources.workspace import materialize, run_concurrently


def mix_adjusted_price_level(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Compute each platform's price level, both raw and adjusted for address and product mix."""
    return price_level.compute_price_levels(read_observations(spark, data_dir), focal)


def platform_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the platforms in each city by how likely they are to be cheaper than a competitor."""
    return strength.estimate_platform_strengths(read_observations(spark, data_dir))


def address_segments(
    spark: SparkSession, data_dir: str, *, count: int = 4, output_dir: str | None = None
) -> DataFrame:
    """Cluster addresses into market segments (four by default) and write each segment's centroid and size."""
    segmented_df = segments.with_segment(
        materialize(
            segments.build_address_profiles(read_observations(spark, data_dir))
        ),
        count,
    )
    OutputFolder(spark, output_dir).published("segment_centres").replace(
        segments.segment_centres(segmented_df)
    )
    return segmented_df


def delivery_fee_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = TRAINING_CUT,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute missing delivery fees and evaluate the model on fees observed at or after ``cut``."""
    folder = OutputFolder(spark, output_dir)
    scored_df = materialize(
        predictions.impute_fees(
            read_observations(spark, data_dir), cut, folder.subfolder("model")
        )
    )
    folder.table("quality").replace(
        predictions.compute_mean_absolute_errors(
            scored_df, "delivery_fee", "predicted_fee"
        )
    )
    return scored_df.drop("baseline")


def scrape_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = TRAINING_CUT,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the failure probability of each quote at or after ``cut`` from platform, product, hour and address."""
    folder = OutputFolder(spark, output_dir)
    observations_df = read_observations(spark, data_dir)
    scored_df = materialize(
        predictions.predict_failure_probabilities(
            observations_df, cut, folder.subfolder("model")
        )
    )
    folder.table("quality").replace(predictions.compute_auc_and_calibration(scored_df))
    return scored_df


def delivery_time_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = TRAINING_CUT,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest forecasts of the quoted delivery time per platform, city and hour on data at or after ``cut``."""
    folder = OutputFolder(spark, output_dir)
    observations_df = read_observations(spark, data_dir)
    scored_df = materialize(
        predictions.backtest_delivery_times(
            observations_df, cut, folder.subfolder("model")
        )
    )
    folder.table("quality").replace(
        predictions.compute_mean_absolute_errors(
            scored_df, "actual_minutes", "forecast_minutes"
        )
    )
    return scored_df.drop("baseline")


def node_role_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: datetime = LABEL_TRAINING_CUT,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on labelled nodes from runs before ``cut`` and predict the role of every node in runs at or after it.

    The path of the saved Spark ML pipeline is recorded in the ``quality`` table's notes.
    """
    nodes_df = read_table(spark, data_dir, "page_nodes")
    labels_df = read_table(spark, data_dir, "node_labels")
    visits_df = read_table(spark, data_dir, "visits")
    runs_df = read_list(spark, data_dir, "scrape_runs")
    train_visits_df = filter_visits_by_runs(
        visits_df, runs_df.filter(F.col("started_at") < cut)
    )
    test_visits_df = filter_visits_by_runs(
        visits_df, runs_df.filter(F.col("started_at") >= cut)
    )
    model = node_roles.fit(
        get_labelled_nodes(nodes_df, join_nodes_to_visits(labels_df, train_visits_df))
    )

    folder = OutputFolder(spark, output_dir)
    model_path = f"{folder.path}/model/{uuid.uuid4().hex}"

    def score_test_nodes() -> DataFrame:
        predicted_df = node_roles.with_predicted_role(
            join_nodes_to_visits(nodes_df, test_visits_df), model
        )
        deduplicated_df = predicted_df.select(*NODE_KEY, "predicted_role").distinct()
        return materialize(
            deduplicated_df.join(labels_df, NODE_KEY, "left").select(
                *NODE_KEY, "node_role", "predicted_role"
            )
        )

    scored_df, _ = run_concurrently(
        spark, score_test_nodes, lambda: model.save(model_path)
    )
    folder.table("quality").replace(
        node_roles.compute_precision_recall(scored_df), model=model_path
    )
    return scored_df
