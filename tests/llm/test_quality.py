import random
import re
from collections import Counter

from basketwatch.llm import jobs, sql
from basketwatch.llm.corpus import WORD_PATTERN
from basketwatch.llm.quality import STATISTICS, evaluate_quality
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

SCHEMA = "doc_id long, text string, source string"


def compute_expected_stats(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_statistics_match_reference_implementation(frame):
    rng = random.Random(1)
    texts = (
        EDGE_CASE_TEXTS
        + ["a " * count for count in (7, 8, 9)]
        + [generate_text(1, 19), generate_text(1, 20)]
    )
    texts += [
        f"{generate_text(2, 15)} {generate_text(3, gap_length)} {generate_text(2, 15)}"
        for gap_length in (69, 70, 150_000)
    ]
    texts += [
        "".join(rng.choices(["a ", "a\n", "#<b> ", "\n"], k=90)) for _ in range(60)
    ]
    quality_df = evaluate_quality(
        frame([(n, text, str(n)) for n, text in enumerate(texts)], SCHEMA)
    )
    expected = [
        (
            n,
            *compute_expected_stats(text or ""),
            not compute_expected_stats(text or "")[-1],
            text,
        )
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(
        collect_sorted_rows(
            quality_df, "doc_id", *STATISTICS, "base_failed", "kept", "text"
        ),
        expected,
    )


def test_removes_lines_only_when_frequent_within_host(frame, tiny_shards):
    def make_text_with_footer(page_number: int) -> str:
        return f"{generate_text(page_number, 30)}\n---\n{'PAGE' if page_number % 2 else 'Page'} {page_number}, all  rights reserved!"

    boilerplate = generate_text(99, 40)
    rows = [(n, make_text_with_footer(n), "busy") for n in range(5)] + [
        (n, make_text_with_footer(n), "quiet") for n in range(10, 14)
    ]
    rows += [
        (n, f"{boilerplate}\n{generate_text(n, 30 if n < 24 else 2)}", None)
        for n in range(20, 25)
    ]
    rows += [(n, make_text_with_footer(30), "copies") for n in range(30, 40)]
    expected = [(n, f"{generate_text(n, 30)}\n---", 1, True) for n in range(5)]
    expected += [
        (n, generate_text(n, 30 if n < 24 else 2), 1, n < 24) for n in range(20, 25)
    ]
    expected += [
        (n, text, 0, True) for n, text, source in rows if source in ("quiet", "copies")
    ]
    quality_df = evaluate_quality(frame([*rows, rows[0], (None, *rows[1][1:])], SCHEMA))
    assert_rows_equal(
        collect_sorted_rows(quality_df, "doc_id", "text", "n_removed_lines", "kept"),
        [*expected, expected[0], (None, *expected[1][1:])],
    )


def test_removes_lines_only_above_max_share_per_host(frame):
    rows = [
        (n, generate_text(n, 30) + "\nstock line" * (n < 10), "host")
        for n in range(100)
    ]
    for max_share, expected_count in ((0.1, 0), (0.09, 10)):
        assert (
            evaluate_quality(frame(rows, SCHEMA), max_share=max_share)
            .where("n_removed_lines > 0")
            .count()
            == expected_count
        )


def test_preserves_extra_columns_and_overwrites_output_columns(frame):
    extra_columns = "key string, row string, numbers string, `a.b` string, n_words string, kept string"
    quality_df = evaluate_quality(
        frame([(1, generate_text(1, 25), "s", *"abcdef")], f"{SCHEMA}, {extra_columns}")
    )
    assert collect_sorted_rows(
        quality_df, "key", "row", "numbers", "a.b", "n_words", "kept"
    ) == [(*"abcd", 25, True)]


def test_empty_input_returns_no_rows(frame):
    assert evaluate_quality(frame([], SCHEMA)).isEmpty()


def test_job_matches_reference_sql_without_python_udfs(spark, small_data_dir):
    quality_df = jobs.line_frequency_quality(spark, small_data_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(quality_df))
    assert_matches_sql(
        quality_df.drop("kept", "n_removed_lines"), sql.TEXT_STATISTICS, small_data_dir
    )
