import random
import re
from fractions import Fraction

import pytest

from basketwatch.llm import jobs, line_dedup
from basketwatch.llm.corpus import WORD_PATTERN
from basketwatch.llm.line_dedup import remove_similar_lines
from basketwatch.sources.workspace import materialize
from tests.builders import load
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    generate_words,
)

COLUMNS = ("doc_id", "text", "n_removed_lines")


def brute_force_line_dedup(
    documents: dict[int, str | None], threshold: float
) -> list[tuple]:
    (numerator, denominator), seen_word_sets, result = (
        Fraction(str(threshold)).as_integer_ratio(),
        [],
        [],
    )
    for doc_id, text in sorted(documents.items()):
        retained_lines = []
        lines = (text or "").split("\n")
        for line in lines:
            words = set(re.findall(WORD_PATTERN, line.lower()))
            matches = (
                (denominator + numerator) * len(words & other)
                >= numerator * (len(words) + len(other))
                for other in seen_word_sets
            )
            if not words or not any(matches):
                retained_lines.append(line)
            seen_word_sets.append(words)
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize(
    ("threshold", "hot_bucket"), [(0.8, 20_000), (0.8, 6), (0.5, 20_000), (0.5, 3)]
)
def test_line_dedup_matches_brute_force(
    frame, monkeypatch, tiny_chunks, threshold, hot_bucket
):
    monkeypatch.setattr(line_dedup, "HOT_BUCKET", hot_bucket)
    monkeypatch.setattr(line_dedup, "ENTRIES_PER_SHARD", 5_000)
    rng = random.Random(2)
    vocabulary = generate_words(0, 14)
    lines = [" ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(150)]
    lines += [replace_random_words(generate_text(1, 36), n, n % 7) for n in range(60)]
    # Test subsets exactly at and just below the similarity threshold, near the sizes where bitmap width increases.
    for size in (5, 45, 50, 150, 400, 900, 2_000, 20_000):
        lines += [generate_text(size, size), generate_text(size, size * 4 // 5)]
        lines += [
            generate_text(size + 1, size),
            generate_text(size + 1, size * 4 // 5 - 1),
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    documents = dict(
        enumerate(
            [
                *texts,
                texts[0].upper(),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "same\n" * 300,
            ]
        )
    )
    deduplicated_df = remove_similar_lines(
        frame(reversed(documents.items())), threshold
    )
    assert_rows_equal(
        collect_sorted_rows(deduplicated_df, *COLUMNS),
        brute_force_line_dedup(documents, threshold),
    )


def test_prunes_candidates_when_lines_contain_only_frequent_words(
    frame, monkeypatch, seats_taken
):
    monkeypatch.setattr(line_dedup, "HOT_BUCKET", 100)
    rng = random.Random(3)
    vocabulary = generate_words(0, 60)
    lines = [" ".join(rng.sample(vocabulary, 10)) for _ in range(1_500)]
    documents = dict(enumerate(lines + [line.partition(" ")[2] for line in lines[:40]]))
    deduplicated_df = remove_similar_lines(frame(documents.items()))
    assert_rows_equal(
        collect_sorted_rows(deduplicated_df, *COLUMNS),
        brute_force_line_dedup(documents, 0.8),
    )
    assert sum(seats_taken) < len(lines) / 10


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(frame):
    rows = [
        (1, "a b\nc", "x", "y", "z"),
        (1, "a b\nc", "x", "y", "z"),
        (None, "b a", "x", "y", "z"),
    ]
    documents_df = frame(
        rows, "doc_id long, text string, key string, row string, removed_lines string"
    )
    deduplicated_df = remove_similar_lines(documents_df)
    expected = [
        (1, "c", "x", "y", [0], 1),
        (1, "c", "x", "y", [0], 1),
        (None, "b a", "x", "y", [], 0),
    ]
    assert collect_sorted_rows(deduplicated_df) == expected


def test_unchanged_texts_are_not_shuffled(frame, shuffled_bytes, no_size_broadcasts):
    documents = {
        doc_id: word * 2_000 for doc_id, word in enumerate(generate_words(5, 200))
    } | {200: "a b c d e", 201: "z\na b c d"}
    deduplicated_df = materialize(remove_similar_lines(frame(documents.items())))
    assert_rows_equal(
        collect_sorted_rows(deduplicated_df, *COLUMNS),
        brute_force_line_dedup(documents, 0.8),
    )
    assert 0 < sum(shuffled_bytes) < sum(map(len, documents.values())) / 10


def test_empty_input_returns_no_rows(frame):
    assert remove_similar_lines(frame([])).isEmpty()


def test_job_matches_brute_force(spark, small_data_dir):
    documents = {
        row["doc_id"]: row["text"] for row in load(small_data_dir, "documents")
    }
    assert_rows_equal(
        collect_sorted_rows(jobs.deduplicated_lines(spark, small_data_dir), *COLUMNS),
        brute_force_line_dedup(documents, 0.8),
    )
