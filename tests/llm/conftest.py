import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketwatch.llm import verification


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame of up to three partitions from tuples and a DDL schema."""

    def make_dataframe(rows, schema: str = "doc_id long, text string"):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        return spark.createDataFrame(table).coalesce(3)

    return make_dataframe


@pytest.fixture
def tiny_chunks(monkeypatch):
    """Shrink the chunk size so that a dozen candidates form a large group, verified within and then across chunks."""
    monkeypatch.setattr(verification, "CHUNK_SETS", 4)
    monkeypatch.setattr(verification, "MATRIX_COLUMNS", 16)


@pytest.fixture
def seats_taken(monkeypatch) -> list[int]:
    """Record the number of sets assigned to tiles in each verification pass."""
    counts = []
    original_compare_tiles = verification._compare_tiles

    def count_and_compare_tiles(tile_assignments, *args):
        counts.append(tile_assignments.count())
        return original_compare_tiles(tile_assignments, *args)

    monkeypatch.setattr(verification, "_compare_tiles", count_and_compare_tiles)
    return counts
