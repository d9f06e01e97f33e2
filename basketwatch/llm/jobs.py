"""Jobs that run the corpus operators on their tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.llm import byte_pairs, cover_trees, language, main_text, quality
from basketwatch.llm.corpus import read_corpus, resolve_tokenizer_path
from basketwatch.llm.line_dedup import remove_similar_lines
from basketwatch.llm.near_duplicates import cluster_duplicates
from basketwatch.llm.packing import pack_documents
from basketwatch.llm.url_templates import UrlRule, classify_urls

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# URL keywords that suggest adult, gambling, pharmacy or advertising spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes filtering after per-source boilerplate removal."""
    evaluated = quality.evaluate_quality(read_corpus(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *quality.STATISTICS, "base_failed", "kept", "n_removed_lines"
    )


def page_main_text(
    spark: SparkSession, data_dir: str, *, training_pages: int = 200
) -> DataFrame:
    """Extract each page's main text using a tree model trained on a sample of pages with article markup."""
    pages = read_corpus(spark, data_dir, "pages")
    labelled = main_text.label_by_markup(main_text.sample_pages(pages, training_pages))
    return main_text.extract_main_text(
        pages, main_text.fit_tree_model(labelled, training_pages)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, flagging the one to keep in each cluster."""
    return cluster_duplicates(read_corpus(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences; return each chunk's position and token id checksum."""
    documents = read_corpus(spark, data_dir, "documents")
    chunks = pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked, training the templates on rule verdicts and spam keywords."""
    has_spam_word = F.col("url").rlike(
        f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])"
    )
    is_bad = F.coalesce(F.col("rule_verdict") == "block", F.when(has_spam_word, True))
    return classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES, is_bad)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and the decoded bytes."""
    ranks = byte_pairs.read_ranks(
        resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return byte_pairs.encode_documents(
        read_corpus(spark, data_dir, "documents"), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", cover_trees.quantize(F.col("embedding")).alias("vector")
    )
    return cover_trees.find_top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = remove_similar_lines(read_corpus(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_lines")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on an 80% split; flag the rest as held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    documents = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    profiles = language.fit_profiles(documents.filter("NOT held_out"))
    return language.identify_language(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
