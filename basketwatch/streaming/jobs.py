"""Entry points that run each streaming job until all available input files are processed.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes only new
files. The final tables are the same regardless of arrival order, batching or restarts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketwatch.settings import FOCAL_PLATFORM
from basketwatch.sources.outputs import OutputFolder
from basketwatch.sources.workspace import run_concurrently
from basketwatch.streaming.alerts import PriceAlerts, UndercutAlerts
from basketwatch.streaming.loading import HistoryAppend, ResultFileLoader
from basketwatch.streaming.sessions import VisitSessions
from basketwatch.streaming.statistics import (
    CityPosition,
    HourlyPrices,
    LateRows,
    OutageAlarms,
)


def stream_history_append(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append deduplicated observations to the history table and return its totals per day and platform."""
    return HistoryAppend(OutputFolder(spark, output_dir)).catch_up(data_dir)


def stream_result_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new JSON or CSV result file exactly once and return load statistics per run."""
    return ResultFileLoader(OutputFolder(spark, output_dir)).catch_up(data_dir)


def stream_hourly_prices(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the price count, mean and range per hour, platform and product, storing very late rows separately."""
    folder = OutputFolder(spark, output_dir)
    jobs = HourlyPrices(folder), LateRows(folder)
    hourly_df, _ = run_concurrently(
        spark, *(partial(job.catch_up, data_dir) for job in jobs)
    )
    return hourly_df


def stream_city_position(
    spark: SparkSession,
    data_dir: str,
    *,
    focal: str = FOCAL_PLATFORM,
    output_dir: str | None = None
) -> DataFrame:
    """Track whether the focal platform is priced below, above or in line with its competitors in each city."""
    return CityPosition(OutputFolder(spark, output_dir), focal).catch_up(data_dir)


def stream_outage_alarms(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track the six-hour windows in which a platform's failure rate exceeds 75%."""
    return OutageAlarms(OutputFolder(spark, output_dir)).catch_up(data_dir)


def stream_price_alerts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for price changes of at least 10% at an address."""
    return PriceAlerts(OutputFolder(spark, output_dir)).catch_up(data_dir)


def stream_undercut_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    focal: str = FOCAL_PLATFORM,
    output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for focal quotes priced more than 3% above a competitor quote within 30 minutes."""
    return UndercutAlerts(OutputFolder(spark, output_dir), focal).catch_up(data_dir)


def stream_visit_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sessionize records into store visits using a two-minute gap, with completeness metrics for each visit."""
    return VisitSessions(OutputFolder(spark, output_dir)).catch_up(data_dir)
