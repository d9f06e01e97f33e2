"""Corpus table schemas and helpers shared by the corpus operators."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.operators.sizing import repartition_if_small
from basketwatch.sources.tables import table_path
from basketwatch.sources.workspace import materialize_result

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if it is too small to use all cores."""
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
    return repartition_if_small(df, df.columns[0])


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def sanitize_text(column: str = "text") -> Column:
    """Coerce the column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Catalyst does not share subexpressions between lambdas."""
    return F.transform(F.array(value), body)[0]


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the given zero-based indices. The text is unchanged if ``line_indices`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_indices.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def enrich_documents(
    documents: DataFrame, key: Column, findings: DataFrame, **columns: Column
) -> DataFrame:
    """Left join ``findings`` on ``key`` and set ``columns`` from the match and the document's fields (``row.*``).

    Document columns are wrapped in a struct during the join to avoid name collisions with ``findings``.
    """
    doc_columns = {
        name.lower(): F.col("row")[name].alias(name) for name in documents.columns
    }
    joined = documents.select(F.struct("*").alias("row"), key.alias("key")).join(
        findings, "key", "left"
    )
    return joined.select(
        *(
            doc_columns | {name: value.alias(name) for name, value in columns.items()}
        ).values()
    )


def run_multi_pass(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-pass operator, retaining only its materialized result.

    Each pass writes a table to the shared directory, so its shuffle files are released as soon as it finishes
    instead of at a later garbage collection. Peak disk usage is then that of the largest pass, not the sum of all.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize_result(compute)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
