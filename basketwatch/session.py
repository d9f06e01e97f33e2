"""Spark session setup for the CLI. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One pass over runs or one micro-batch overflows the default codegen cache, evicting classes before reuse.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # There are no session-specific JARs, so avoid a remote class loader lookup for every name in generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes building plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the cluster's configured master is used."""
    builder = SparkSession.builder.appName("basketwatch").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
