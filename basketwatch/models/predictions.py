"""Predict missing fees, scrape failures and delivery times. Each model uses a time-based train/test split."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.functions.text import lower_trim
from basketwatch.functions.times import hour_start, utc_hour, utc_weekday
from basketwatch.models.effects import EffectModel, Grouping
from basketwatch.operators.quotes import deduplicate_records
from basketwatch.sources.outputs import OutputFolder

# Fitting the platform first and without shrinkage makes the baseline equal to the platform mean.
FEE_GROUPINGS = (
    Grouping(("platform",)),
    Grouping(("weekend", "hour"), prior_rows=8),
    Grouping(("platform", "town", "zone"), prior_rows=12),
    Grouping(("platform", "address_label"), prior_rows=6),
)
FAILURE_GROUPINGS = (
    Grouping(("platform", "product_name"), prior_rows=40),
    Grouping(("hour",), prior_rows=40),
    Grouping(("platform", "address_label"), prior_rows=15),
)
MINUTES_GROUPINGS = (
    Grouping(("platform",)),
    Grouping(("weekend", "hour"), prior_rows=8),
    Grouping(("platform", "town"), prior_rows=16),
)

# Probabilities are clipped to [MIN_PROBABILITY, 1 - MIN_PROBABILITY] and rounded to four decimal places.
MIN_PROBABILITY = 0.01


def impute_fees(
    observations_df: DataFrame, cutoff: datetime, model_folder: OutputFolder
) -> DataFrame:
    """Predict the delivery fee for successful records that either have no fee or are in the test set."""
    columns = [
        "platform",
        "weekend",
        "hour",
        "town",
        "zone",
        "address_label",
        "delivery_fee",
    ]
    df = _with_features(observations_df.filter("scrape_success"), "scrape_timestamp")
    df = df.withColumn("zone", lower_trim("zone_type"))
    is_train = F.col("delivery_fee").isNotNull() & (F.col("scrape_timestamp") < cutoff)
    model = EffectModel.fit(
        deduplicate_records(df.filter(is_train), *columns),
        "delivery_fee",
        FEE_GROUPINGS,
        model_folder,
    )
    return model.predict(
        deduplicate_records(df.filter(~is_train), *columns), "record_id"
    ).selectExpr(
        "record_id",
        "platform",
        "if(delivery_fee IS NULL, 'imputed', 'test') AS role",
        "delivery_fee",
        "greatest(prediction, 0) AS predicted_fee",
        "baseline",
    )


def predict_failure_probabilities(
    observations_df: DataFrame, cutoff: datetime, model_folder: OutputFolder
) -> DataFrame:
    """Predict the failure probability of each test record using only features available before the visit."""
    columns = ["platform", "product_name", "hour", "address_label", "failure"]
    df = _with_features(observations_df, "scrape_timestamp")
    df = df.withColumn("failure", F.expr("int(scrape_success IS NOT TRUE)"))
    is_train = F.col("scrape_timestamp") < cutoff
    model = EffectModel.fit(
        deduplicate_records(df.filter(is_train), *columns),
        "failure",
        FAILURE_GROUPINGS,
        model_folder,
    )
    clipped_probability = F.least(
        F.greatest("prediction", F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    return model.predict(
        deduplicate_records(df.filter(~is_train), *columns), "record_id"
    ).select(
        "record_id",
        "platform",
        (F.col("failure") == 1).alias("failed"),
        F.round(clipped_probability, 4).alias("failure_probability"),
    )


def backtest_delivery_times(
    observations_df: DataFrame, cutoff: datetime, model_folder: OutputFolder
) -> DataFrame:
    """Return the forecast and actual mean delivery time per platform, city and hour in the test set."""
    valid_df = observations_df.filter(
        "scrape_success AND city IS NOT NULL AND estimated_delivery_minutes IS NOT NULL"
    )
    valid_df = valid_df.withColumns(
        {
            "hour_start": hour_start("scrape_timestamp"),
            "minutes": F.col("estimated_delivery_minutes"),
        }
    )
    columns = ["platform", "city", "hour_start", "minutes"]
    is_train = F.col("scrape_timestamp") < cutoff
    train_df = deduplicate_records(valid_df.filter(is_train), *columns)
    test_df = deduplicate_records(valid_df.filter(~is_train), *columns)
    model = EffectModel.fit(
        _with_features(train_df, "hour_start"),
        "minutes",
        MINUTES_GROUPINGS,
        model_folder,
    )
    hourly_df = test_df.groupBy("platform", "city", "hour_start").agg(
        F.count("*").alias("records"), F.avg("minutes").alias("actual_minutes")
    )
    return forecast_minutes(model, hourly_df)


def forecast_minutes(model: EffectModel, hourly_df: DataFrame) -> DataFrame:
    """Add ``forecast_minutes`` and ``baseline`` to a DataFrame with ``platform``, ``city`` and ``hour_start``."""
    predicted_df = model.predict(_with_features(hourly_df, "hour_start"), "hour_start")
    return predicted_df.selectExpr(
        *hourly_df.columns, "greatest(prediction, 0) AS forecast_minutes", "baseline"
    )


def compute_mean_absolute_errors(
    scored_df: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Compute model and baseline mean absolute error per platform, plus an overall row with a null platform."""
    return (
        scored_df.filter(F.col(actual_col).isNotNull())
        .rollup("platform")
        .agg(
            F.expr("count(*) AS tested"),
            F.expr(f"avg(abs({predicted_col} - {actual_col})) AS model_error"),
            F.expr(f"avg(abs(baseline - {actual_col})) AS baseline_error"),
        )
    )


def compute_auc_and_calibration(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and calibration per platform, plus an overall row with a null platform.

    Probabilities have four decimal places, so each window covers at most 10,000 thresholds rather than every record.
    """
    threshold_counts_df = scored_df.rollup("failure_probability", "platform").agg(
        F.expr("double(count_if(failed)) AS failures"),
        F.expr("double(count_if(NOT failed)) AS successes"),
    )
    cumulative_successes = F.sum("successes").over(
        Window.partitionBy("platform").orderBy("failure_probability")
    )
    return (
        threshold_counts_df.filter("failure_probability IS NOT NULL")
        .withColumn("outranked", cumulative_successes - F.col("successes") / 2)
        .groupBy("platform")
        .agg(
            F.expr("bigint(sum(failures + successes)) AS tested"),
            F.expr(
                "try_divide(sum(failures * outranked), sum(failures) * sum(successes)) AS roc_area"
            ),
            F.expr("sum(failures) / sum(failures + successes) AS failed_share"),
            F.expr(
                "sum(failure_probability * (failures + successes)) / sum(failures + successes) AS mean_probability"
            ),
        )
    )


def _with_features(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the ``weekend``, ``hour`` and ``town`` features. For deliveries, the weekend includes Friday."""
    return df.withColumns(
        {
            "weekend": utc_weekday(timestamp_col) >= 5,
            "hour": utc_hour(timestamp_col),
            "town": lower_trim("city"),
        }
    )
