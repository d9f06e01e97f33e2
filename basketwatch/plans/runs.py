"""Process collection runs from captured pages to reports. Runs are batched, with separate results for each."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.comparison.tables import Analysis
from basketwatch.extraction.assembly import assemble_observations
from basketwatch.extraction.captures import Captures
from basketwatch.extraction.planning import limit_addresses
from basketwatch.findings.assessment import assess, rank_findings
from basketwatch.operators.joins import cross_join_options
from basketwatch.reporting import report
from basketwatch.reporting.dashboard import build_panels
from basketwatch.sources.exports import export_records
from basketwatch.sources.outputs import OutputFolder, collect_partition_values
from basketwatch.sources.schemas import RECORD_FIELDS
from basketwatch.sources.workspace import (
    materialize,
    run_concurrently,
    short_lived_copies,
)

RUN_KEYS = ["run_id"]


@dataclass(frozen=True)
class RunOptions:
    focal: str
    # Use only visits to the first N addresses in the list; None for all.
    address_cap: int | None = None
    # Skip the captures and use sample data for every run.
    sample_only: bool = False


def process_pending_runs(
    captures: Captures,
    sample: DataFrame,
    folder: OutputFolder,
    options: RunOptions,
    batch_size: int,
) -> DataFrame:
    """Process every run that has visits but is not yet in the ``summary`` table, and return that table.

    A run is appended to the summary only after its other outputs are written, and those overwrite any
    partial output from an interrupted attempt. A restart therefore neither repeats finished runs nor duplicates rows.
    """
    summary = folder.table("summary")
    if summary.exists() and summary.notes() != asdict(options):
        raise ValueError(
            f"{folder.path} holds runs made with other options: {summary.notes()}"
        )
    if not summary.exists():
        pending = collect_partition_values(captures.visits, "run_id")
    else:
        pending = collect_partition_values(
            captures.visits.select("run_id").subtract(summary.read().select("run_id")),
            "run_id",
        )
        if not pending:
            return summary.read()

    # Process one batch even if there are no runs, so every table is created with its schema.
    for start in range(0, max(len(pending), 1), batch_size):
        runs = pending[start : start + batch_size]
        with short_lived_copies():
            summary.append(
                _process_runs(captures, sample, runs, folder, options),
                **asdict(options),
            )
    return summary.read()


def get_records_with_sample_fallback(
    captures: Captures, sample: DataFrame, runs: Sequence[int], options: RunOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the records of ``runs`` and each run's ``source``. Runs with no successful scrape use sample data."""
    runs_df = sample.sparkSession.range(1).select(
        F.explode(F.lit(list(runs)).cast("array<bigint>")).alias("run_id")
    )
    if options.sample_only:
        return cross_join_options(sample, runs_df).select(
            "run_id", *RECORD_FIELDS
        ), runs_df.withColumn("source", F.lit("sample"))

    captures = replace(
        captures, visits=captures.visits.filter(F.col("run_id").isin(list(runs)))
    )
    if options.address_cap is not None:
        captures = replace(
            captures, addresses=limit_addresses(captures.addresses, options.address_cap)
        )
    # Rebalance by run_id so that an export task does not open a file for every run.
    collected = materialize(
        assemble_observations(captures).drop("visit_id").hint("rebalance", "run_id")
    )
    is_live = F.col("run_id").isin(
        collect_partition_values(collected.filter("scrape_success"), "run_id")
    )
    records = collected.filter(is_live).unionByName(
        cross_join_options(sample, runs_df.filter(~is_live))
    )
    return records, runs_df.withColumn(
        "source", F.when(is_live, "live").otherwise("sample")
    )


def _process_runs(
    captures: Captures,
    sample: DataFrame,
    runs: Sequence[int],
    folder: OutputFolder,
    options: RunOptions,
) -> DataFrame:
    """Write all outputs of these runs and return their summary rows."""
    records, sources = get_records_with_sample_fallback(captures, sample, runs, options)
    analysis, _ = run_concurrently(
        folder.spark,
        partial(Analysis, records, RUN_KEYS),
        partial(export_records, records, folder, runs=runs),
    )
    assessment = materialize(assess(analysis.measures, options.focal, RUN_KEYS))
    contents = report.build_report_contents(assessment, options.focal, RUN_KEYS)

    def save_results() -> None:
        folder.replace_all(analysis.results(options.focal), runs)

    def save_panels() -> None:
        folder.replace_all(
            build_panels(
                analysis.measures,
                assessment,
                captures.platforms,
                options.focal,
                RUN_KEYS,
            ),
            runs,
        )

    def save_report(name: str, layout: report.ReportLayout) -> None:
        documents = report.render_reports(contents, layout, RUN_KEYS)
        folder.published(name, layout.file_format, RUN_KEYS).replace_partitions(
            documents, runs
        )

    report_writers = (
        partial(save_report, name, layout) for name, layout in report.LAYOUTS.items()
    )
    run_concurrently(folder.spark, save_results, save_panels, *report_writers)
    return (
        sources.join(
            assessment.select("run_id", "records", "successes"), "run_id", "left"
        )
        .join(rank_findings(assessment, RUN_KEYS), "run_id", "left")
        .fillna(0, ["records", "successes", "insight_number"])
    )
