from pathlib import Path

import pytest

from basketwatch.comparison.tables import COMPARISONS
from basketwatch.findings import sql
from basketwatch.reporting import jobs
from basketwatch.reporting.dashboard import FilterSelection
from basketwatch.reporting.report import LAYOUTS
from tests import brute_force
from tests.builders import FOCAL, RIVAL, load, make_observation
from tests.compare import assert_rows_equal, run_duckdb_query, collect_sorted_rows


def read_reports(output) -> list[str]:
    return [
        Path(*output.published(name).folders(), layout.file_format.file_name).read_text(
            encoding="utf-8"
        )
        for name, layout in LAYOUTS.items()
    ]


def test_both_report_formats_contain_returned_metrics(spark, tables, output):
    rows = [
        make_observation(
            FOCAL, 1000, estimated_delivery_minutes=14, city="<b>Town</b>"
        ),
        make_observation(FOCAL, 1409, estimated_delivery_minutes=15),
        make_observation(RIVAL, 1204.6, estimated_delivery_minutes=30),
        make_observation(RIVAL, scrape_success=None),
    ]
    metrics = dict(
        collect_sorted_rows(
            jobs.report_build(spark, tables(observations=rows), output_dir=output.path)
        )
    )
    expected = {
        "records": "4",
        "successes": "3",
        "focal_price": "$1204.50",
        "price_difference_pct": "+0.0%",
    }
    expected |= {
        "focal_minutes": "14",
        "focal_fee": None,
        "finding_1": "PRICING/MEDIUM",
        "finding_3": "STRATEGY/MEDIUM",
    }
    assert expected.items() <= metrics.items()
    for report in read_reports(output):
        assert all(value in report for value in metrics.values() if value)
        assert report.count("Recommendation") == report.count("Impact") == 3
        assert "Town" in report and "<b>" not in report and "null" not in report


def test_report_omits_position_without_competitors(spark, tables, output):
    metrics_df = jobs.report_build(
        spark, tables(observations=[make_observation()]), output_dir=output.path
    )
    assert collect_sorted_rows(metrics_df) == [("records", "1"), ("successes", "1")]
    assert all(
        "Position" not in report and "no finding" in report
        for report in read_reports(output)
    )


def test_chart_index_flags_empty_charts(spark, tables, output):
    jobs.chart_series(
        spark, tables(observations=[make_observation()]), output_dir=output.path
    )
    empty_charts = {
        chart
        for (chart,) in collect_sorted_rows(
            output.published("chart_index").read().filter("NOT has_data"), "chart"
        )
    }
    assert empty_charts == {
        "total_cost",
        "delivery_fee",
        "service_fee",
        "delivery_time",
    }
    assert output.published("charts").partitions() == [
        "city_total",
        "price",
        "promotion",
        "zone_fee",
        "zone_price",
    ]


def test_dashboard_view_publishes_filtered_tables(spark, tables, output):
    rows = [
        make_observation(FOCAL, 10, zone_type=" Wealthy"),
        make_observation(FOCAL, 99),
        make_observation(RIVAL, 99, city=None),
    ]
    jobs.dashboard_view(
        spark,
        tables(observations=rows),
        selection=FilterSelection(zones=["wealthy"]),
        output_dir=output.path,
    )
    assert all(output.published(name).exists() for name in COMPARISONS)
    assert collect_sorted_rows(
        output.published("price_comparison").read(), "Platform", "Mean price", "Samples"
    ) == [(FOCAL, 10, 1)]
    assert collect_sorted_rows(
        output.published("charts").read().filter("chart = 'zone_price'"), "x", "y"
    ) == [("Alta", 10)]


@pytest.mark.parametrize("job", [jobs.dashboard_view, jobs.dashboard_export])
def test_empty_filter_returns_no_rows(spark, tables, job):
    assert job(
        spark,
        tables(observations=[make_observation()]),
        selection=FilterSelection(products=[]),
    ).isEmpty()


def test_findings_are_computed_per_folder(spark, data_dir, tables):
    content_by_path = {
        file["path"]: file["content"] for file in load(data_dir, "result_files")
    }
    folders = sorted({path.rpartition("/")[0] for path in content_by_path})
    rows, source_by_folder = [], {}
    for run_id, folder in enumerate(folders):
        source_by_folder[folder] = (
            "live" if f"{folder}/scraped_data.json" in content_by_path else "sample"
        )
        path = (
            f"{folder}/scraped_data.json"
            if source_by_folder[folder] == "live"
            else f"{folder}/sample_data.json"
        )
        rows += [
            record | {"run_id": run_id}
            for record in brute_force.parse_result_file(path, content_by_path.get(path))
            or []
            if record
        ]

    ranked_sql = sql.ranked_findings_sql("observations", "run_id")
    query = f"SELECT scope, insight_number, {sql.FINDING_COLUMNS} FROM {ranked_sql} WHERE insight_number <= 5"
    expected = collect_sorted_rows(run_duckdb_query(query, tables(observations=rows)))
    assert len({run_id for run_id, *_ in expected}) > 1
    assert_rows_equal(
        collect_sorted_rows(jobs.folder_findings(spark, data_dir)),
        [
            (folders[run_id], source_by_folder[folders[run_id]], *finding)
            for run_id, *finding in expected
        ],
    )


def test_dashboards_are_built_per_run_and_scope(spark, tables, output):
    rows = [
        make_observation(FOCAL, 120, total_final_price=130),
        make_observation(RIVAL, 100, total_final_price=130, city="Port"),
        make_observation(run_id=2, scrape_success=False),
    ]
    data_dir = tables(observations=rows)
    town_filter = FilterSelection(cities=["Town"])
    for _ in range(2):
        charts_df = jobs.run_dashboards(
            spark, data_dir, selection=town_filter, output_dir=output.path
        )
    assert_rows_equal(
        collect_sorted_rows(
            charts_df.filter("chart IN ('price', 'heat_map', 'finding')"),
            "scope",
            "chart",
            "x",
            "series",
            "y",
        ),
        [
            ("all", "price", "Burger", FOCAL, 120.0),
            ("all", "price", "Burger", RIVAL, 100.0),
            ("all", "heat_map", "Town", FOCAL, 130.0),
            ("all", "heat_map", "Town", RIVAL, None),
            ("all", "heat_map", "Port", FOCAL, None),
            ("all", "heat_map", "Port", RIVAL, 130.0),
            ("all", "finding", "1", "1:more_expensive", 20.0),
            ("selection", "price", "Burger", FOCAL, 120.0),
            ("selection", "heat_map", "Town", FOCAL, 130.0),
        ],
    )
    (finding,) = spark.read.parquet(f"{output.path}/findings").collect()
    assert (
        "20.0%" in finding.finding
        and len({finding.title, finding.impact, finding.recommendation} - {None}) == 3
    )
    index_df = output.published("chart_index").read().filter("chart = 'heat_map'")
    expected = [
        (run_id, scope, run_id == 1)
        for run_id in (1, 2)
        for scope in ("all", "selection")
    ]
    assert collect_sorted_rows(index_df, "run_id", "scope", "has_data") == expected


def test_free_delivery_sets_fee_flag_but_not_zone_chart_flag(spark, tables):
    rows = [
        make_observation(delivery_fee=0),
        make_observation(delivery_fee=0.009, zone_type="MIDDLE"),
    ]
    rows += [
        make_observation(city="Port", delivery_fee=9, scrape_success=False),
        make_observation(city=None),
    ]
    assert collect_sorted_rows(
        jobs.presence_flags(spark, tables(observations=rows))
    ) == [
        (FOCAL, "Port", False, False, False, False, False, False),
        (FOCAL, "Town", True, False, True, False, True, False),
    ]


def test_facet_values_are_sorted_by_code_point_and_include_failed_scrapes(
    spark, tables
):
    locations = [
        ("Árbol", " Wealthy"),
        ("zona", "wealthy"),
        ("", "rural"),
        (None, None),
    ]
    rows = [
        make_observation(city=city, zone_type=zone, scrape_success=False)
        for city, zone in locations
    ]
    assert collect_sorted_rows(
        jobs.facet_values(spark, tables(observations=rows)).filter(
            "facet IN ('city', 'zone_type')"
        )
    ) == [
        ("city", "", 1, ""),
        ("city", "zona", 2, "zona"),
        ("city", "Árbol", 3, "Árbol"),
        ("zone_type", "rural", 1, "rural"),
        ("zone_type", "wealthy", 2, "Alta"),
    ]
