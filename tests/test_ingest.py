"""Ingestion tests. All malformed files and invalid records are synthetic."""

import json
import re

import pytest
from pyspark.errors import AnalysisException
from basketwatch.ingest.importing import import_results
from basketwatch.sources.formats import CSV
from basketwatch.sources.tables import read_table
from tests.builders import FOCAL, timestamp_at, load, make_platform
from tests.compare import collect_sorted_rows


def make_record(**fields) -> dict:
    return {
        "platform": FOCAL,
        "address_label": "Town-Centre",
        "scrape_timestamp": "2025-09-01T00:00:00",
        **fields,
    }


def to_json_array(*records: dict) -> str:
    return json.dumps(list(records), indent=2)


def test_imports_highest_priority_files_from_each_directory(
    spark, tmp_path, tiny_shards
):
    def make_csv(city: str) -> str:
        return f"platform,address_label,scrape_timestamp,city\n{FOCAL},Town-Centre,2025-09-01T00:00:00,{city}\n"

    files = {
        "a/scraped_data.json": to_json_array(
            make_record(city="Xocotlén"),
            make_record(city="Xocotlén"),
            make_record(platform=None),
        ),
        "a/scraped_data.csv": make_csv("Unused"),
        "b/scraped_data.csv": make_csv("From CSV"),
        "b/brincala_results.json": to_json_array(make_record(city="Unused")),
        "c/brincala_results.json": to_json_array(make_record(city="One platform")),
        "c/zorvi_bites_results.json": to_json_array(make_record(city="Other platform")),
        "c/sample_data.json": to_json_array(make_record(city="Unused")),
        "d/notes.json": "not a result",
    }
    for path, content in files.items():
        (tmp_path / "results" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "results" / path).write_text(content, encoding="utf-8")
    directories = str(tmp_path / "results"), str(tmp_path / "tables")

    assert collect_sorted_rows(
        import_results(spark, *directories), "run_id", "rejected"
    ) == [(1, 1), (2, 0), (3, 0), (3, 0)]
    imported_rows = load(directories[1], "observations")
    assert len({row["record_id"] for row in imported_rows}) == len(imported_rows)
    assert sorted((row["run_id"], row["city"]) for row in imported_rows) == [
        (1, "Xocotlén"),
        (1, "Xocotlén"),
        (2, "From CSV"),
        (3, "One platform"),
        (3, "Other platform"),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        import_results(spark, *directories)
