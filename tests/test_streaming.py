import random
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from basketwatch.sources.tables import stream_table
from basketwatch.sources.workspace import get_shared_folder
from basketwatch.streaming import jobs, sql
from basketwatch.streaming.alerts import PriceAlerts
from tests import brute_force
from tests.builders import (
    FOCAL,
    RIVAL,
    append_parquet_file,
    timestamp_at,
    load,
    make_observation,
    make_large_observations,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.interruptions import stopped_while_writing


@pytest.fixture
def arrive(tmp_path):
    """Return a function that appends rows to a table as a new Parquet file and returns the data directory."""

    def append_rows(rows: list[dict], table_name: str = "observations") -> str:
        append_parquet_file(tmp_path / "data", table_name, rows)
        return str(tmp_path / "data")

    return append_rows


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (jobs.stream_history_append, "history"),
        (jobs.stream_hourly_prices, "hourly_prices"),
        (jobs.stream_city_position, "city_position"),
        (jobs.stream_outage_alarms, "alarms"),
        (jobs.stream_price_alerts, "alerts"),
        (jobs.stream_undercut_alerts, "alerts"),
        (jobs.stream_visit_sessions, "seen"),
    ],
)
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, odd_data_dir, arrive, output_dir, job, last_table
):
    rows = load(odd_data_dir, "observations")
    random.Random(8).shuffle(rows)
    job(spark, arrive(rows[:1500]), output_dir=output_dir)
    with stopped_while_writing(last_table):
        job(spark, arrive(rows[1500:-40]), output_dir=output_dir)
    data_dir = arrive(rows[-40:])
    assert_matches_sql(
        job(spark, data_dir, output_dir=output_dir),
        getattr(sql, job.__name__.upper()),
        data_dir,
    )


def test_stream_processes_one_file_per_batch_and_cleans_up_intermediate_tables(
    spark, arrive, output
):
    def list_intermediate_tables() -> set[Path]:
        return set(
            Path(urlparse(get_shared_folder(spark)).path).glob(
                "basketwatch/*/scratch-*"
            )
        )

    for day, price in enumerate([100, 101, 150]):
        data_dir = arrive(
            [make_observation(price=price, scrape_timestamp=timestamp_at(days=day))]
        )
    tables_before = list_intermediate_tables()
    alerts = PriceAlerts(output)
    query = alerts.writer(
        stream_table(spark, data_dir, "observations", files_per_batch=1)
    ).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(alerts.result(), "previous_price", "product_price") == [
        (101, 150)
    ]
    assert list_intermediate_tables() == tables_before


def test_each_result_file_is_loaded_once(spark, data_dir, arrive, output):
    files = load(data_dir, "result_files")
    jobs.stream_result_files(
        spark, arrive(files[:30], "result_files"), output_dir=output.path
    )
    with stopped_while_writing("ledger"):
        jobs.stream_result_files(
            spark, arrive(files[30:60], "result_files"), output_dir=output.path
        )
    summary_df = jobs.stream_result_files(
        spark, arrive(files[50:], "result_files"), output_dir=output.path
    )

    eligible_files = [
        file
        for file in files
        if file["path"].endswith((".json", ".csv"))
        and not file["path"].endswith("/sample_data.json")
    ]
    expected = []
    for (run_id,), run_files in brute_force.group_rows(
        eligible_files, "run_id"
    ).items():
        records = brute_force.parse_valid_records(run_files, ".json", ".csv")
        empty_file_count = len(run_files) - len({record["path"] for record in records})
        success_count = sum(record["scrape_success"] is True for record in records)
        expected.append(
            (
                run_id,
                len(run_files),
                empty_file_count,
                len(records),
                success_count,
                max((record["scrape_timestamp"] for record in records), default=None),
            )
        )
    assert_rows_equal(collect_sorted_rows(summary_df), expected)
    assert output.table("records").read().count() == sum(row[3] for row in expected)
    quarantine_df = output.table("quarantine").read()
    assert quarantine_df.count() == quarantine_df.distinct().count() > 0


def test_late_quotes_retract_and_emit_price_alerts_across_days(spark, arrive, output):
    def ingest_and_collect_alerts(*daily_prices: tuple[int, float]) -> list[tuple]:
        data_dir = arrive(
            [
                make_observation(price=price, scrape_timestamp=timestamp_at(days=day))
                for day, price in daily_prices
            ]
        )
        return collect_sorted_rows(
            jobs.stream_price_alerts(spark, data_dir, output_dir=output.path),
            "previous_price",
            "product_price",
        )

    assert ingest_and_collect_alerts((0, 50), (1, 100), (40, 110)) == [
        (50, 100),
        (100, 110),
    ]
    unaffected_folders = output.table("alerts").folders([date(2025, 9, 2)])
    assert ingest_and_collect_alerts((20, 105)) == [(50, 100)]
    assert ingest_and_collect_alerts((20, 90)) == [(50, 100), (90, 110), (100, 90)]
    assert output.table("alerts").folders([date(2025, 9, 2)]) == unaffected_folders


def test_undercut_alert_window_spans_midnight(spark, arrive, output_dir):
    def ingest_and_collect_alerts(
        platform: str, total: float, **time_offset
    ) -> list[tuple]:
        data_dir = arrive(
            [
                make_observation(
                    platform,
                    total_final_price=total,
                    scrape_timestamp=timestamp_at(**time_offset),
                )
            ]
        )
        return collect_sorted_rows(
            jobs.stream_undercut_alerts(spark, data_dir, output_dir=output_dir),
            "competitor_total",
        )

    assert ingest_and_collect_alerts(FOCAL, 103, minutes=-10) == []
    assert ingest_and_collect_alerts(RIVAL, 1, minutes=20, microseconds=1) == []
    assert ingest_and_collect_alerts(RIVAL, 99, minutes=20) == [(99,)]


def test_late_arriving_successes_retract_outage_alarms(spark, arrive, output_dir):
    assert (
        jobs.stream_outage_alarms(
            spark,
            arrive([make_observation(scrape_success=None)] * 9),
            output_dir=output_dir,
        ).count()
        == 6
    )
    assert jobs.stream_outage_alarms(
        spark, arrive([make_observation()] * 3), output_dir=output_dir
    ).isEmpty()


def test_rows_over_24_hours_late_are_routed_to_late_rows_table(spark, arrive, output):
    rows = [
        make_observation(price=1, received_at=timestamp_at(hours=24)),
        make_observation(price=2, received_at=timestamp_at(hours=24, microseconds=1)),
    ]
    assert collect_sorted_rows(
        jobs.stream_hourly_prices(spark, arrive(rows), output_dir=output.path),
        "max_price",
    ) == [(1,)]
    assert collect_sorted_rows(output.table("late_rows").read(), "product_price") == [
        (2,)
    ]


def test_stream_starts_with_empty_source_directory(spark, tmp_path, arrive, output_dir):
    (tmp_path / "data" / "observations.parquet").mkdir(parents=True)
    assert jobs.stream_history_append(
        spark, str(tmp_path / "data"), output_dir=output_dir
    ).isEmpty()
    assert collect_sorted_rows(
        jobs.stream_history_append(
            spark, arrive([make_observation()]), output_dir=output_dir
        ),
        "records",
    ) == [(1,)]


def test_late_record_merges_sessions_and_rewrites_only_affected_partitions(
    spark, arrive, output
):
    timestamps = [timestamp_at(days=day, hours=12) for day in range(10)] + [
        timestamp_at(days=3, seconds=-100),
        timestamp_at(days=3, seconds=140),
    ]
    rows = [make_observation(scrape_timestamp=timestamp) for timestamp in timestamps]
    jobs.stream_visit_sessions(spark, arrive(rows), output_dir=output.path)
    folders_before = set(output.table("sessions").folders())

    late_record = make_observation(scrape_timestamp=timestamp_at(days=3, seconds=20))
    sessions_df = jobs.stream_visit_sessions(
        spark, arrive([late_record]), output_dir=output.path
    )
    assert collect_sorted_rows(sessions_df, "records") == [(1,)] * 10 + [(3,)]
    rewritten_folders = folders_before - set(output.table("sessions").folders())
    assert sorted(Path(folder).name for folder in rewritten_folders) == [
        "day=2025-09-03",
        "day=2025-09-04",
    ]


def test_history_append_shuffles_only_duplicate_records(
    spark, arrive, output, shuffled_bytes, no_size_broadcasts
):
    rows = make_large_observations(200)
    jobs.stream_history_append(
        spark, arrive([*rows[:100], rows[0]]), output_dir=output.path
    )
    jobs.stream_history_append(
        spark, arrive([*rows[99:], rows[150]]), output_dir=output.path
    )
    assert collect_sorted_rows(output.table("history").read(), "record_id") == [
        (row["record_id"],) for row in rows
    ]
    assert 0 < sum(shuffled_bytes) < 200_000
