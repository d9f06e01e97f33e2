"""Reporting jobs over the stored history and raw collector files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketwatch.comparison.measures import (
    SEGMENT_COLUMNS,
    measures,
    read_measures,
    roll_up,
)
from basketwatch.comparison.tables import Analysis
from basketwatch.findings.assessment import assess, rank_findings
from basketwatch.ingest.folders import load_preferred_records
from basketwatch.operators.joins import union_all
from basketwatch.reporting import charts, dashboard, report
from basketwatch.reporting.dashboard import DEFAULT_SELECTION, FilterSelection
from basketwatch.settings import FOCAL_PLATFORM
from basketwatch.sources.exports import export_records
from basketwatch.sources.outputs import OutputFolder, collect_partition_values
from basketwatch.sources.schemas import RECORD_FIELDS
from basketwatch.sources.tables import read_colours, read_observations, read_table
from basketwatch.sources.workspace import materialize, run_concurrently


def report_build(
    spark: SparkSession,
    data_dir: str,
    *,
    focal: str = FOCAL_PLATFORM,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the executive report as Markdown and HTML, and return its formatted metrics."""
    assessment = assess(read_measures(spark, data_dir), focal)
    # Coalesce so the single row is written as exactly one file, regardless of input partitioning.
    contents = materialize(report.build_report_contents(assessment, focal)).coalesce(1)
    folder = OutputFolder(spark, output_dir)
    run_concurrently(
        spark,
        *(
            partial(
                folder.published(name, layout.file_format).replace,
                report.render_reports(contents, layout),
            )
            for name, layout in report.LAYOUTS.items()
        ),
    )
    return report.get_formatted_metrics(contents)


def executive_summary(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return the dashboard summary for the unfiltered history: counts, position with deltas, and top findings."""
    return dashboard.build_summary_items(assess(read_measures(spark, data_dir), focal))


def chart_series(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the bar chart data, partitioned by chart, and an index that flags empty charts."""
    bars = charts.build_chart_bars(
        read_measures(spark, data_dir), read_colours(spark, data_dir)
    )
    folder = OutputFolder(spark, output_dir)
    published_bars = (
        folder.published("charts", partition_by=["chart"]).replace(bars).read()
    )
    folder.published("chart_index").replace(charts.chart_index(published_bars))
    return published_bars


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which charts have data and which need a no-data notice, per platform and city."""
    return charts.compute_presence_flags(read_measures(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the platform, city, product and zone filters."""
    return dashboard.get_filter_options(read_observations(spark, data_dir))


def dashboard_view(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: FilterSelection = DEFAULT_SELECTION,
    focal: str = FOCAL_PLATFORM,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the tables, charts and findings for a filter selection, and return its dashboard summary."""
    analysis = Analysis(selection.apply(read_observations(spark, data_dir)))
    folder = OutputFolder(spark, output_dir)

    def write_panels_and_summarize() -> DataFrame:
        assessment = materialize(assess(analysis.measures, focal))
        folder.replace_all(
            dashboard.build_panels(
                analysis.measures, assessment, read_colours(spark, data_dir), focal
            )
        )
        return dashboard.build_summary_items(assessment)

    summary, _ = run_concurrently(
        spark,
        write_panels_and_summarize,
        lambda: folder.replace_all(
            dashboard.apply_display_names(analysis.comparisons())
        ),
    )
    return summary


def run_dashboards(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: FilterSelection = DEFAULT_SELECTION,
    focal: str = FOCAL_PLATFORM,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the bar charts, heat map and rendered findings for every stored run, both unfiltered and filtered.

    Returns their union. ``chart_index`` flags the empty charts for each run and scope.
    """
    group_keys = ["run_id", "scope"]
    flagged_measures = read_measures(spark, data_dir).withColumn(
        "selected", selection.condition()
    )
    aggregates = materialize(
        roll_up(
            flagged_measures,
            ["run_id", "selected", "scrape_success", "platform", *SEGMENT_COLUMNS],
        )
    )
    scoped_df = aggregates.selectExpr(
        "*", "explode(if(selected, array('all', 'selection'), array('all'))) AS scope"
    )
    panels = dashboard.build_panels(
        scoped_df,
        assess(scoped_df, focal, group_keys),
        read_colours(spark, data_dir),
        focal,
        group_keys,
    )

    folder = OutputFolder(spark, output_dir)
    run_ids = collect_partition_values(aggregates, "run_id")
    bars, heat_map, findings = (
        table.read(run_ids) for table in folder.replace_all(panels, run_ids).values()
    )
    all_scopes = (
        aggregates.select("run_id")
        .distinct()
        .selectExpr("run_id", "explode(array('all', 'selection')) AS scope")
    )
    index = charts.chart_index(
        union_all([bars, heat_map, all_scopes]),
        [*charts.CHARTS, charts.HEAT_MAP],
        group_keys,
    )
    folder.replace_all({"chart_index": index}, run_ids)
    chart_exprs = (
        "'finding' AS chart",
        "string(insight_number) AS x",
        "rule_seq || ':' || outcome AS series",
    )
    finding_rows = findings.selectExpr(
        *group_keys,
        *chart_exprs,
        "diff AS y",
        "category",
        "priority",
        *dashboard.FINDING_TEXT_COLUMNS,
    )
    return union_all([bars, heat_map, finding_rows])


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: FilterSelection = DEFAULT_SELECTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the selected raw records, including failures, as CSV and JSON; return them read back from JSON."""
    filtered_df = selection.apply(read_observations(spark, data_dir)).select(
        *RECORD_FIELDS
    )
    return export_records(filtered_df, OutputFolder(spark, output_dir))["json"].read()


def folder_findings(
    spark: SparkSession, data_dir: str, *, focal: str = FOCAL_PLATFORM
) -> DataFrame:
    """Return the top findings per collector folder, computed from its live results or sample before ingestion."""
    group_keys = ["folder", "source"]
    records = load_preferred_records(read_table(spark, data_dir, "result_files"))
    return rank_findings(assess(measures(records), focal, group_keys), group_keys)
