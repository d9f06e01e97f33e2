"""Quality filters: per-document text statistics and removal of lines repeated across a host's documents.

Uses only native Spark expressions, so no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.corpus import (
    WORD_PATTERN,
    enrich_documents,
    run_multi_pass,
    let,
    remove_lines,
)
from basketwatch.operators.joins import salted_join
from basketwatch.sources.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
NGRAM_SIZE = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def evaluate_quality(
    documents: DataFrame, host: str = "source", **thresholds: float
) -> DataFrame:
    """Remove frequent lines, and add quality flags and statistics of the original text.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty texts) or with over 30% of their
    words in repeated 8-grams. ``kept`` is true when neither ``base_failed`` nor ``depleted`` is. See
    ``remove_frequent_lines`` for ``thresholds`` and all other edge cases.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    with_stats = with_text_statistics(documents).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )
    return remove_frequent_lines(with_stats, host, **thresholds).withColumn(
        "kept", F.expr("NOT (base_failed OR depleted)")
    )


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace count columns computed over the full ``text``. All counts are 0 for null text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words in any 8-gram that occurs more than once).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_stats(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(lines, _count_duplicates),
            let(_hash_ngrams(words), _count_words_in_repeated_ngrams),
        )
        return F.struct(
            *(count.cast("long").alias(name) for count, name in zip(counts, STATISTICS))
        )

    # Use a generator so Spark computes the counts once, even if a downstream filter references several of them.
    stats = F.inline(
        F.transform(
            F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)), compute_stats
        )
    )
    return documents.drop(*STATISTICS).select("*", stats)


def remove_frequent_lines(
    documents: DataFrame,
    host: str = "source",
    *,
    max_documents: int = 4,
    max_share: float = 0.01,
    min_chars_left: int = 80,
    min_share_left: float = 0.25,
) -> DataFrame:
    """Remove ``text`` lines whose per-host document frequency exceeds both ``max_documents`` and ``max_share``.

    Lines are normalized for comparison: lowercased, stripped of punctuation and whitespace, and with numbers
    masked. Adds ``n_removed_lines`` and ``depleted``, which flags documents that had lines removed and retain fewer
    than ``min_chars_left`` alphanumeric characters, or less than ``min_share_left`` of the original count.

    Returns one row per input row, so empty input gives empty output. Documents with identical text count once, so
    duplicates do not cause each other's lines to be removed. Null hosts are grouped together, and a null ``doc_id``
    is treated as a regular id. Null or empty texts and lines with no alphanumeric characters are left unchanged.
    Texts are never truncated. Other columns pass through unless an added column has the same name.
    """
    doc_key = F.struct(
        "doc_id", F.xxhash64(host).alias("host"), F.xxhash64("text").alias("content")
    )

    def find_lines_to_remove() -> DataFrame:
        lines = materialize(_hash_lines(documents.select(doc_key.alias("key"), "text")))
        frequent_lines = materialize(
            _find_frequent_lines(lines, max_documents, max_share)
        )
        remaining_chars = F.sum(F.expr("if(frequent, 0, chars)"))
        return (
            salted_join(lines, frequent_lines, ["line"], "key.content", "left")
            .groupBy("key")
            .agg(
                F.collect_set(F.when(F.col("frequent"), F.col("number"))).alias(
                    "numbers"
                ),
                (remaining_chars / F.sum("chars")).alias("share_left"),
                F.max("text_chars").alias("text_chars"),
            )
            .filter("size(numbers) > 0")
        )

    is_too_short = F.expr(
        f"share_left < {min_share_left}D OR round(share_left * text_chars) < {min_chars_left}"
    )
    return enrich_documents(
        documents,
        doc_key,
        run_multi_pass(documents.sparkSession, find_lines_to_remove),
        text=remove_lines(F.col("row.text"), F.col("numbers")),
        n_removed_lines=F.coalesce(F.array_size("numbers"), F.lit(0)).cast("long"),
        depleted=F.coalesce(is_too_short, F.lit(False)),
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each normalized line's number, length and hash of host and content, so no text is shuffled."""
    normalized_text = F.regexp_replace(
        F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}\n]+", ""), "[0-9]+", "0"
    )
    normalized_docs = texts.select(
        "key", F.explode(F.array(normalized_text)).alias("bare")
    )
    lines = normalized_docs.selectExpr(
        "key",
        r"length(replace(bare, '\n')) AS text_chars",
        r"split(bare, '\n') AS lines",
    ).selectExpr("key", "text_chars", "posexplode_outer(lines) AS (number, form)")
    return lines.filter("form <> ''").selectExpr(
        "key",
        "text_chars",
        "number",
        "length(form) AS chars",
        "xxhash64(key.host, form) AS line",
    )


def _find_frequent_lines(
    lines: DataFrame, max_documents: int, max_share: float
) -> DataFrame:
    """Return the line hashes that exceed both document frequency thresholds for their host.

    The distinct count shuffles by document first, so hot hosts and hot lines do not cause skew.
    """
    doc_count = F.count_distinct("key.content")
    host_counts = lines.groupBy("key.host").agg(doc_count.alias("host_documents"))
    repeated = (
        lines.groupBy("key.host", "line")
        .agg(doc_count.alias("documents"))
        .filter(f"documents > {max_documents}")
    )
    return (
        salted_join(materialize(repeated), materialize(host_counts), ["host"], "line")
        .filter(f"documents > {max_share} * host_documents")
        .selectExpr("line", "true AS frequent")
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _hash_ngrams(windows: Column, width: int = 1) -> Column:
    """Hash every word 8-gram by recursively combining adjacent 1-, 2- and 4-grams."""
    if width == NGRAM_SIZE:
        return windows
    count = F.greatest(F.size(windows) - width, F.lit(0))
    hashes = F.zip_with(
        F.slice(windows, 1, count),
        F.slice(windows, width + 1, count),
        lambda a, b: F.xxhash64(a, b),
    )
    return let(hashes, lambda ngrams: _hash_ngrams(ngrams, 2 * width))


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, index - 1)["hash"],
                F.get(sorted_ngrams, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        next_starts = F.slice(starts, 2, F.size(starts))
        word_counts = F.zip_with(
            starts,
            next_starts,
            lambda start, next_start: F.least(next_start - start, F.lit(NGRAM_SIZE)),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed = F.transform(
        windows,
        lambda ngram, start: F.struct(ngram.alias("hash"), start.alias("start")),
    )
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
