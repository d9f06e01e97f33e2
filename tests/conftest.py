import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from basketwatch.operators import sizing
from basketwatch.session import build_session
from basketwatch.sources.outputs import OutputFolder
from tests.builders import write_tables
from tests.compare import get_physical_plan
from tests.odd_data import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose jobs that depend on the session time zone.
    # Disable codegen fallback so that compilation failures raise instead of causing a silent slowdown.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.codegen.fallback": "false",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data sets sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given tables to a temporary directory and returns its path."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def output(spark, output_dir) -> OutputFolder:
    return OutputFolder(spark, output_dir)


@pytest.fixture
def tiny_shards(monkeypatch):
    """Lower the hot-key threshold to a few dozen rows and disable broadcasts, so small tables exercise salting."""
    monkeypatch.setattr(sizing, "ROWS_PER_SHARD", 20)
    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", -1)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles run as multiple tasks, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Record the physical plan of every table written, including intermediate tables."""
    plans, original_write = [], DataFrame.write.fget

    def write_with_plan_capture(df: DataFrame):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write_with_plan_capture))
    return plans


@pytest.fixture
def shuffled_bytes(monkeypatch) -> list[int]:
    """Record the uncompressed size of every shuffle upstream of a write. No table is treated as small."""
    sizes, original_write = [], DataFrame.write.fget

    def collect_shuffle_sizes(node) -> None:
        class_name = node.getClass().getSimpleName()
        if class_name == "ShuffleExchangeExec":
            sizes.append(node.metrics().apply("dataSize").value())
        elif class_name == "AdaptiveSparkPlanExec":
            collect_shuffle_sizes(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            collect_shuffle_sizes(node.plan())
        for child_index in range(node.children().size()):
            collect_shuffle_sizes(node.children().apply(child_index))

    def write_with_shuffle_metrics(df: DataFrame):
        df.toArrow()
        collect_shuffle_sizes(df._jdf.queryExecution().executedPlan())
        return original_write(df)

    monkeypatch.setattr(sizing, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(DataFrame, "write", property(write_with_shuffle_metrics))
    return sizes


@pytest.fixture
def no_size_broadcasts(spark):
    """Disable automatic broadcast joins so that small tables are joined as they would be at scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
