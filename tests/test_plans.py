import json
from pathlib import Path

import pytest

from basketwatch.comparison import sql
from basketwatch.comparison.tables import COMPARISONS
from basketwatch.estimates.jobs import stratified_demo_sample
from basketwatch.extraction.jobs import collection_run
from basketwatch.findings.jobs import top_findings
from basketwatch.plans import jobs
from basketwatch.sources.formats import CSV, JSON
from basketwatch.sources.tables import read_observations
from tests.builders import (
    FOCAL,
    RIVAL,
    address,
    timestamp_at,
    make_class_rule,
    node,
    make_observation,
    make_platform,
    make_product,
    make_result_file,
    run,
    visit,
    make_large_observations,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.interruptions import stopped_while_writing

RESULT_TABLES = [*COMPARISONS, "competitive_position"]
SUMMARY_COLUMNS = (
    "run_id",
    "source",
    "records",
    "successes",
    "insight_number",
    "outcome",
)

# Run 1 captures prices from both platforms, run 2 is blocked, and run 3 succeeds only at the second address.
VISITS = [
    visit(1),
    visit(2, platform=RIVAL),
    visit(3, run_id=2, exc_text="blocked"),
    visit(4, run_id=3, address_label="Town-Edge"),
]
CAPTURE_TABLES = {
    "visits": VISITS,
    "page_nodes": [
        row
        for visit_id, price in {1: "$120", 2: "$100", 4: "$100"}.items()
        for row in (
            node(visit_id, 0, "Burger", "card", last_ordinal=1),
            node(visit_id, 1, price, "amount"),
        )
    ],
    "selector_rules": [
        make_class_rule(field, 1, css_class, platform)
        for platform in (FOCAL, RIVAL)
        for field, css_class in {"product": "card", "price": "amount"}.items()
    ],
    "platforms": [make_platform(FOCAL), make_platform(RIVAL)],
    "addresses": [address("Town-Centre", 0), address("Town-Edge", 1)],
    "products": [make_product("burger", "Burger")],
    "scrape_runs": [run(1), run(2), run(3)],
}
SAMPLE_OBSERVATIONS = [
    make_observation(FOCAL, 50),
    make_observation(RIVAL, 100),
    make_observation(RIVAL, None, scrape_success=False),
]


def test_restarted_job_processes_only_remaining_runs(spark, tables, output):
    data_dir = tables(**CAPTURE_TABLES, sample_observations=SAMPLE_OBSERVATIONS)
    with stopped_while_writing("summary", after_writes=1):
        jobs.full_run(spark, data_dir, runs_per_pass=2, output_dir=output.path)
    completed_folders = output.published("json").folders([1, 2])

    for _ in range(2):
        assert sorted(
            collect_sorted_rows(
                jobs.full_run(spark, data_dir, output_dir=output.path), *SUMMARY_COLUMNS
            )
        ) == [
            (1, "live", 2, 2, 1, "more_expensive"),
            (1, "live", 2, 2, 2, "higher"),
            (2, "sample", 3, 2, 1, "cheaper"),
            (3, "live", 1, 1, 0, None),
        ]
    assert output.published("json").folders([1, 2]) == completed_folders
    for table in (output.published("json", JSON), output.published("csv", CSV)):
        assert collect_sorted_rows(table.read().groupBy("run_id").count()) == [
            (1, 2),
            (2, 3),
            (3, 1),
        ]
    assert all(output.published(name).exists() for name in (*RESULT_TABLES, "findings"))
    prices_df = (
        output.published("charts").read().filter("chart = 'price' AND run_id < 3")
    )
    expected = [(1, FOCAL, 120), (1, RIVAL, 100), (2, FOCAL, 50), (2, RIVAL, 100)]
    assert collect_sorted_rows(prices_df, "run_id", "series", "y") == expected
    assert collect_sorted_rows(
        output.published("competitive_position").read(), "run_id", "status"
    )[2] == (3, "insufficient_data")
    assert (
        "50.0% below"
        in Path(
            *output.published("report_markdown").folders([2]), "report.md"
        ).read_text()
    )
    with pytest.raises(ValueError, match="other options"):
        jobs.full_run(spark, data_dir, focal=RIVAL, output_dir=output.path)


def test_skips_report_for_run_without_records(spark, tables, output):
    summary_df = jobs.full_run(
        spark,
        tables(**CAPTURE_TABLES),
        focal=RIVAL,
        address_cap=1,
        output_dir=output.path,
    )
    assert sorted(
        collect_sorted_rows(summary_df.filter("insight_number < 2"), *SUMMARY_COLUMNS)
    ) == [
        (1, "live", 2, 2, 1, "lower"),
        (2, "sample", 0, 0, 0, None),
        (3, "sample", 0, 0, 0, None),
    ]
    assert output.published("report_html").partitions() == ["1"]


def test_sample_only_mode_ignores_captures(spark, tables):
    summary_df = jobs.full_run(
        spark,
        tables(**CAPTURE_TABLES, sample_observations=SAMPLE_OBSERVATIONS),
        sample_only=True,
    )
    assert collect_sorted_rows(summary_df, *SUMMARY_COLUMNS) == [
        (run_id, "sample", 3, 2, 1, "cheaper") for run_id in (1, 2, 3)
    ]


def test_full_analysis_overwrites_published_tables(spark, tables, odd_data_dir, output):
    jobs.full_analysis(
        spark, tables(observations=[make_observation()]), output_dir=output.path
    )
    fees_df = output.published("delivery_fee_comparison").read()
    assert fees_df.isEmpty() and "mean_service_fee" in fees_df.columns

    jobs.full_analysis(spark, odd_data_dir, as_views=True, output_dir=output.path)
    for name in RESULT_TABLES:
        assert_matches_sql(spark.table(name), getattr(sql, name.upper()), odd_data_dir)


def test_stratified_sample_can_be_used_as_fallback(spark, tables, output_dir):
    stratified_demo_sample(
        spark, tables(observations=SAMPLE_OBSERVATIONS), output_dir=output_dir
    )
    summary_df = jobs.full_run(
        spark,
        tables(**CAPTURE_TABLES),
        sample_file=f"{output_dir}/sample/sample_data.json",
    )
    assert collect_sorted_rows(summary_df.filter("run_id = 2"), *SUMMARY_COLUMNS) == [
        (2, "sample", 2, 2, 1, "cheaper")
    ]


def test_captures_and_result_files_are_merged_and_analysed(spark, tables, output_dir):
    def make_json_result_file(
        file_name: str, platform_name: str, price: float, hours: int
    ) -> dict:
        key_fields = {
            "platform": platform_name,
            "address_label": "Town-Centre",
            "product_name": "Burger",
        }
        scrape_fields = {
            "product_price": price,
            "scrape_success": True,
            "scrape_timestamp": timestamp_at(hours=hours).isoformat(),
        }
        return make_result_file(file_name, json.dumps([key_fields | scrape_fields]))

    def read_history() -> dict:
        return {
            row.record_id: row for row in read_observations(spark, output_dir).collect()
        }

    # The second file's record has the same key as the first visit's record; both are kept.
    existing_rows = [make_observation(FOCAL, 1), make_observation(RIVAL, 100)]
    files = [
        make_json_result_file("a.json", FOCAL, 130, 0),
        make_json_result_file("b.json", FOCAL, 150, 6),
    ]
    initial_data_dir = tables(
        **CAPTURE_TABLES | {"visits": VISITS[:3]},
        observations=existing_rows,
        result_files=files,
    )
    metrics_df = jobs.collect_merge_analyse(
        spark, initial_data_dir, output_dir=output_dir
    )
    totals = collect_sorted_rows(
        metrics_df.filter(f"result = 'history' AND platform = '{FOCAL}'"),
        "metric",
        "value",
    )
    assert totals == [("new_ids", 3), ("record_ids", 4), ("records", 4)]
    assert ("focal_value", 133.33) in collect_sorted_rows(
        metrics_df.filter("item = '1:more_expensive'"), "metric", "value"
    )
    history_before = read_history()
    assert [
        history_before[row["record_id"]].product_price for row in existing_rows
    ] == [130, 100]

    updated_data_dir = tables(
        **CAPTURE_TABLES,
        observations=existing_rows,
        result_files=[*files, make_json_result_file("c.json", RIVAL, 100, 9)],
    )
    with stopped_while_writing("observations.parquet"):
        jobs.collect_merge_analyse(spark, updated_data_dir, output_dir=output_dir)
    assert read_history() == history_before
    jobs.collect_merge_analyse(spark, updated_data_dir, output_dir=output_dir)
    history_after = read_history()
    assert len(history_after) == 8 and history_before.items() <= history_after.items()
    assert all(
        None not in (row.record_id, row.run_id, row.received_at)
        for row in history_after.values()
    )
    assert collect_sorted_rows(
        top_findings(spark, output_dir).filter("rule_seq = 1"),
        "focal_value",
        "other_value",
    ) == [(125, 100)]


def test_id_lookup_reads_observations_only_when_history_already_exists(
    spark, tables, output_dir
):
    def run_merge(observations: list[dict]) -> tuple[dict, bool]:
        data_dir = tables(**CAPTURE_TABLES, observations=observations)
        metrics_df = jobs.collect_merge_analyse(spark, data_dir, output_dir=output_dir)
        totals_df = (
            metrics_df.filter("result = 'history'").groupBy("metric").sum("value")
        )
        return dict(collect_sorted_rows(totals_df)), any(
            f"{data_dir}/" in path for path in metrics_df.inputFiles()
        )

    existing_rows = [
        make_observation(),
        make_observation(),
        make_observation(RIVAL),
        make_observation(product_name=None),
    ] * 2
    existing_rows += [
        make_observation(record_id=None, product_name="Tea"),
        make_observation(record_id=-1, product_name="Fries"),
    ]
    existing_rows += [make_observation(RIVAL, record_id=-1, product_name="Fries")]
    assert run_merge(existing_rows) == (
        {"records": 9, "record_ids": 8, "new_ids": 4},
        False,
    )
    assert run_merge(existing_rows[:2]) == (
        {"records": 9, "record_ids": 8, "new_ids": 7},
        True,
    )


def test_collect_merge_analyse_avoids_full_history_shuffle(
    spark, tables, shuffled_bytes
):
    metrics_df = jobs.collect_merge_analyse(
        spark, tables(**CAPTURE_TABLES, observations=make_large_observations(200))
    )
    totals_df = metrics_df.filter("result = 'history'").groupBy("metric").sum("value")
    assert collect_sorted_rows(totals_df) == [
        ("new_ids", 4),
        ("record_ids", 204),
        ("records", 204),
    ]
    assert 0 < sum(shuffled_bytes) < 200_000
