"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last return
exactly the ``documents`` schema, with ``n_chars`` recomputed. Nulls, empty or very long texts and duplicate rows
are handled as documented by each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.llm.corpus import WORD_PATTERN, read_corpus, resolve_tokenizer_path
from basketwatch.llm.jobs import PACKING_TOKENIZER
from basketwatch.llm.language import fit_profiles, keep_languages
from basketwatch.llm.line_dedup import remove_similar_lines
from basketwatch.llm.near_duplicates import drop_near_duplicates
from basketwatch.llm.packing import pack_documents
from basketwatch.llm.quality import evaluate_quality
from basketwatch.sources.workspace import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are null, too short, repetitive or boilerplate-heavy."""
    return _to_document_schema(evaluate_quality(docs).filter("kept"))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents matching a language profile fitted on ``lang``; drop texts that are null or have no letters.

    If no document has a language label, no profiles can be fitted and every text containing a letter is kept.
    """
    profiles = fit_profiles(docs)
    filtered_docs = (
        keep_languages(docs, profiles)
        if profiles.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )
    return _to_document_schema(filtered_docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no words left."""
    return _to_document_schema(
        remove_similar_lines(docs).filter(F.col("text").rlike(WORD_PATTERN))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the lowest id per group. Drop rows with a null id."""
    return _to_document_schema(drop_near_duplicates(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk with its position, token ids and their checksum."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``. Each result is materialized as Parquet and deleted once the next is written."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_result(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def _to_document_schema(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length("text").cast("long").alias("n_chars"),
    )
