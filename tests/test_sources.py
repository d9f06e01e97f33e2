import gzip
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from basketwatch.operators import sizing
from basketwatch.sources import outputs
from basketwatch.sources import tables as input_tables
from basketwatch.sources.workspace import (
    materialize,
    run_concurrently,
    get_shared_folder,
    short_lived_copies,
)
from tests.builders import load
from tests.compare import collect_sorted_rows
from tests.interruptions import stopped_while_writing


@pytest.fixture
def parts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "part string, value int")


def test_partitions_can_be_overwritten_appended_and_cleared(output, parts):
    table = output.table("numbers", partition_by=["part"])
    table.replace(parts(("a", 1), ("b/50%", 2), ("c", 3)), batch=1, kept="yes")
    snapshot_df = table.read()
    table.append(parts(("a", 4)))
    table.replace_partitions(parts(("b/50%", 5)), ["b/50%", "c"], batch=2)

    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 4), ("b/50%", 5)]
    assert collect_sorted_rows(table.read(["b/50%", "absent"])) == [("b/50%", 5)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b/50%", 2), ("c", 3)]
    assert table.partitions() == ["a", "b/50%"]
    assert table.notes() == {"batch": 2, "kept": "yes"}
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=b%2F50%25",
        "part=c",
    ]


def test_interrupted_write_preserves_existing_table(output, parts):
    table = output.table("numbers").replace(parts(("a", 1)))
    with stopped_while_writing("numbers"):
        table.replace(parts(("a", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert collect_sorted_rows(
        table.replace(table.read().selectExpr("part", "value + 2 AS value")).read()
    ) == [("a", 3)]


def test_reader_sees_commits_from_another_writer(output, parts):
    reader = output.table("numbers").replace(parts(("a", 1)))
    output.table("numbers").append(parts(("a", 2))).append(parts(("a", 3)))
    assert collect_sorted_rows(reader.read(), "value") == [(1,), (2,), (3,)]


def test_small_appends_are_compacted_without_data_loss(output, parts, monkeypatch):
    monkeypatch.setattr(outputs, "CROWDED", 3)
    table = output.table("numbers", partition_by=["part"]).replace(
        parts(*(("a", n) for n in range(20, 20_000)))
    )
    (large_folder,) = table.folders()
    for value in range(20):
        assert len(table.append(parts(("a", value)).coalesce(1)).folders()) <= 3
    assert large_folder in table.folders()
    assert collect_sorted_rows(table.read()) == [
        ("a", value) for value in range(20_000)
    ]


def test_published_folder_contains_only_current_rows(spark, output, parts):
    table = output.published("numbers", partition_by=["part"])
    table.replace(parts(("old", 0))).replace(parts(("a", 1), ("b/50%", 2), ("c", 3)))
    table.replace_partitions(parts(("b/50%", 5), ("d", 6)), ["c"])
    with pytest.raises(Exception, match="stopped by the test"):
        table.replace(
            parts(("a", 9)).selectExpr(
                "part", "int(raise_error('stopped by the test')) AS value"
            )
        )
    assert collect_sorted_rows(spark.read.parquet(table.path), "part", "value") == [
        ("a", 1),
        ("b/50%", 5),
        ("d", 6),
    ]
    assert collect_sorted_rows(table.read(["b/50%", "absent"])) == [("b/50%", 5)]
    assert table.replace(parts()).read().dtypes == parts().dtypes


def test_refuses_to_overwrite_folder_with_unmanaged_files(output, parts):
    unmanaged_file = Path(output.path, "numbers", "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("mine")
    with pytest.raises(FileExistsError):
        output.published("numbers").replace(parts(("a", 1)))
    assert unmanaged_file.read_text() == "mine"


def test_empty_table_preserves_schema(output, parts):
    assert (
        output.table("none", partition_by=["part"]).replace(parts()).read().dtypes
        == parts().dtypes
    )


def test_reading_missing_table_raises(output):
    with pytest.raises(FileNotFoundError):
        output.table("missing").read()


def test_only_small_lookup_tables_are_broadcast(
    spark, odd_data_dir, monkeypatch, capsys
):
    def has_broadcast_hint() -> bool:
        input_tables.read_list(spark, odd_data_dir, "products").explain(extended=True)
        return "broadcast" in capsys.readouterr().out

    assert has_broadcast_hint()
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", 10)
    assert not has_broadcast_hint()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_shared_folder(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session({}))


def test_cleanup_removes_only_data_materialized_within_context(spark, output, parts):
    def get_input_folder(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    existing_df = materialize(parts(("a", 1)))
    with short_lived_copies():
        temp_folders = [
            get_input_folder(df)
            for df in (
                materialize(existing_df),
                *run_concurrently(spark, partial(materialize, existing_df)),
            )
        ]
        published_df = output.table("numbers").replace(existing_df).read()
        assert all(folder.exists() for folder in temp_folders)
    assert not any(folder.exists() for folder in temp_folders)
    assert (
        collect_sorted_rows(existing_df)
        == collect_sorted_rows(published_df)
        == [("a", 1)]
    )
