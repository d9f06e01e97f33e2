"""Batch entry points: process new collection runs, analyse the stored history, or combine the two."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from basketwatch.comparison.tables import COMPARISONS, Analysis
from basketwatch.extraction.assembly import assemble_observations
from basketwatch.extraction.captures import Captures
from basketwatch.findings.assessment import assess
from basketwatch.history import merge
from basketwatch.operators.joins import union_all
from basketwatch.plans.runs import RunOptions, process_pending_runs
from basketwatch.reporting.dashboard import render_findings
from basketwatch.settings import FOCAL_PLATFORM
from basketwatch.sources.exports import load_sample
from basketwatch.sources.outputs import OutputFolder
from basketwatch.sources.tables import read_observations, read_table

# Dimension tables referenced by analyses of the history.
HISTORY_DIMENSION_TABLES = ("addresses", "platforms", "products", "scrape_runs")


def full_run(
    spark: SparkSession,
    data_dir: str,
    *,
    focal: str = FOCAL_PLATFORM,
    address_cap: int | None = None,
    sample_only: bool = False,
    sample_file: str | None = None,
    runs_per_pass: int = 200,
    output_dir: str | None = None,
) -> DataFrame:
    """Collect, save, analyse and report every pending run, falling back to sample data for runs with no successes.

    Returns a row per run and top finding, or one numbered 0 for a run without findings. Rerunning
    with the same ``output_dir`` processes only the remaining runs. ``sample_file``, such as one
    written by ``stratified_demo_sample``, overrides the table of demo records.
    """
    return process_pending_runs(
        Captures.read(spark, data_dir),
        (
            load_sample(spark, sample_file)
            if sample_file
            else read_table(spark, data_dir, "sample_observations")
        ),
        OutputFolder(spark, output_dir),
        RunOptions(focal, address_cap, sample_only),
        runs_per_pass,
    )


def full_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    focal: str = FOCAL_PLATFORM,
    as_views: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the seven comparisons and the competitive position as tables, from one pass over the history.

    Returns all their metrics in long format. ``as_views`` also registers the tables as temporary views.
    """
    results = Analysis(read_observations(spark, data_dir)).results(focal)
    saved_results = {
        name: table.read()
        for name, table in OutputFolder(spark, output_dir).replace_all(results).items()
    }
    if as_views:
        for name, df in saved_results.items():
            df.createOrReplaceTempView(name)
    return _combine_analysis_metrics(saved_results, focal)


def collect_merge_analyse(
    spark: SparkSession,
    data_dir: str,
    *,
    focal: str = FOCAL_PLATFORM,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge captured visits and delivered files into one history, and write its comparisons and top findings.

    The history is written to ``output_dir`` as ``observations``, along with its dimension tables, so other batch jobs
    can use it as their ``data_dir``. Returns the written metrics and control totals of the ids, in long format.
    """
    folder = OutputFolder(spark, output_dir)
    captures = Captures.read(spark, data_dir)
    observations = read_observations(spark, data_dir)
    files = read_table(spark, data_dir, "result_files")
    table = folder.table("observations.parquet", partition_by=["day"])
    high_watermark = merge.update_history(
        table, folder, observations, files, assemble_observations(captures)
    )

    history = read_observations(spark, folder.path)
    analysis = Analysis(history)
    results = analysis.results(focal) | {
        "top_findings": render_findings(assess(analysis.measures, focal), focal)
    }
    dimensions = {
        f"{name}.parquet": read_table(spark, data_dir, name)
        for name in HISTORY_DIMENSION_TABLES
    }
    published = folder.replace_all(results | dimensions)
    saved_results = {name: published[name].read() for name in results}

    finding_exprs = (
        "rule_seq || ':' || outcome AS rule",
        "insight_number",
        "focal_value",
        "other_value",
        "diff",
    )
    findings = (
        saved_results["top_findings"]
        .selectExpr(*finding_exprs)
        .withColumn("platform", F.lit(focal))
    )
    return union_all(
        [
            _combine_analysis_metrics(saved_results, focal),
            _unpivot_metrics("top_findings", findings, "rule"),
            _unpivot_metrics(
                "history",
                merge.compute_control_totals(history, observations, high_watermark),
                None,
            ),
        ]
    )


def _combine_analysis_metrics(results: dict[str, DataFrame], focal: str) -> DataFrame:
    position = (
        results["competitive_position"]
        .filter("status = 'computed'")
        .withColumn("platform", F.lit(focal))
    )
    return union_all(
        [
            *(
                _unpivot_metrics(name, results[name], comparison.item)
                for name, comparison in COMPARISONS.items()
            ),
            _unpivot_metrics("competitive_position", position, "price_position"),
        ]
    )


def _unpivot_metrics(
    result_name: str, df: DataFrame, item_col: str | None
) -> DataFrame:
    metrics = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    labelled = df.withColumns(
        {
            "result": F.lit(result_name),
            "item": F.col(item_col) if item_col else F.lit(""),
        }
    )
    metric_cols = [F.col(name).cast("double").alias(name) for name in metrics]
    return labelled.unpivot(
        ["result", "platform", "item"], metric_cols, "metric", "value"
    )
