import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from basketwatch.llm import jobs, near_duplicates
from basketwatch.llm.corpus import WORD_PATTERN
from basketwatch.llm.near_duplicates import (
    ConsistentSampler,
    drop_near_duplicates,
    cluster_duplicates,
)
from tests.builders import load
from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, replace_random_words, generate_text


def brute_force_duplicate_clusters(documents: dict[int, str | None]) -> list[tuple]:
    def count_shingles(text: str) -> Counter:
        words = re.findall(WORD_PATTERN, text.lower())
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    counts = {text or "": count_shingles(text or "") for text in documents.values()}
    doc_frequencies = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )

    def sum_tfidf(shingles: Counter) -> float:
        return sum(
            tf * (1 + math.log((1 + len(counts)) / (1 + doc_frequencies[shingle])))
            for shingle, tf in shingles.items()
        )

    clusters = {text: {text} for text in counts}
    for a, b in itertools.combinations(counts, 2):
        intersection = (
            not counts[a].keys().isdisjoint(counts[b]) and counts[a] & counts[b]
        )
        if intersection and any(
            5 * weight_fn(intersection) >= 4 * weight_fn(counts[a] | counts[b])
            for weight_fn in (sum_tfidf, Counter.total)
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    min_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(documents.items(), reverse=True)
    }
    cluster_ids = {
        doc_id: min(min_id_by_text[member] for member in clusters[text or ""])
        for doc_id, text in documents.items()
    }
    return sorted(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    )


@pytest.mark.parametrize("elements", [30, 20_000])
def test_sample_collision_rate_approximates_weighted_jaccard(elements):
    rng = np.random.default_rng(1)
    hashes = rng.integers(1 << 64, size=elements, dtype=np.uint64)
    weights_a = rng.lognormal(size=elements).astype(np.float32)
    weights_b = weights_a * rng.choice([0.2, 1, 1, 2], size=elements).astype(np.float32)
    sampler = ConsistentSampler(1_500, seed=0)
    collision_rate = np.mean(
        sampler.sample(hashes, np.log(weights_a))
        == sampler.sample(hashes, np.log(weights_b))
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.04,
    )


def test_clusters_match_brute_force_including_large_groups(
    frame, monkeypatch, tiny_chunks, tiny_shards
):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 100_000)
    texts = [
        replace_random_words(generate_text(base, 300), n, n % 9)
        for base in range(3)
        for n in range(25 * base, 25 * base + 25)
    ]
    texts += itertools.accumulate(
        range(12),
        lambda text, n: replace_random_words(text, n + 100, 3),
        initial=generate_text(7, 300),
    )
    texts += [
        generate_text(8, 60_000),
        replace_random_words(generate_text(8, 60_000), 1, 50),
        generate_text(8, 30_000) + " " + generate_text(9, 30_000),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b " * 50,
        "a b " * 45,
        "a b " * 20,
    ]
    documents = {(n * 37) % 251: text for n, text in enumerate(texts)}
    expected = brute_force_duplicate_clusters(documents)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 70
    assert collect_sorted_rows(cluster_duplicates(frame(documents.items()))) == expected


def test_shared_boilerplate_is_downweighted(frame):
    texts = [f"{generate_text(0, 200)} {generate_text(n, 20)}" for n in range(1, 41)]
    assert cluster_duplicates(frame(enumerate(texts))).filter("kept").count() == 1

    # The last text is the first without the boilerplate. Their count-based Jaccard similarity is only about 2/3.
    texts = [
        *(f"{generate_text(0, 100)} {generate_text(n, 200)}" for n in range(1, 41)),
        generate_text(1, 200),
    ]
    assert collect_sorted_rows(
        cluster_duplicates(frame(enumerate(texts))).filter("NOT kept")
    ) == [(40, 0, False)]


def test_clusters_near_duplicates_regardless_of_group_size(frame):
    small_group, large_group = (
        [
            generate_text(n, 200),
            *(replace_random_words(generate_text(n, 200), n + k, 4) for k in range(n)),
        ]
        for n in (2, 300)
    )
    clusters_df = cluster_duplicates(frame(enumerate(small_group + large_group)))
    assert collect_sorted_rows(clusters_df.groupBy("class_id").count()) == [
        (0, 3),
        (3, 301),
    ]


@pytest.mark.parametrize(("own_words", "classes"), [(7, 1), (1, 1)])
def test_large_group_is_verified_at_linear_cost(
    frame, tiny_chunks, seats_taken, own_words, classes
):
    # Templated pages exceed the threshold by counts alone or by both counts and TF-IDF. The lowest ID is the least similar.
    texts = [
        f"{generate_text(0, 200)} {generate_text(n + 1, own_words if n else 9)}"
        for n in range(120)
    ]
    expected = brute_force_duplicate_clusters(dict(enumerate(texts)))
    assert sum(is_canonical for *_, is_canonical in expected) == classes
    assert collect_sorted_rows(cluster_duplicates(frame(enumerate(texts)))) == expected
    first_pass_cost, second_pass_cost = seats_taken
    assert second_pass_cost <= first_pass_cost


@pytest.mark.parametrize(("own_words", "classes"), [(25, 120), (24, 2)])
def test_large_group_near_threshold_is_verified_at_linear_cost(
    frame, tiny_chunks, seats_taken, own_words, classes
):
    # Templated pages are all just below or all just above the threshold. The lowest ID matches none of the others.
    texts = [
        f"{generate_text(0, 200)} {generate_text(n + 1, own_words if n else 30)}"
        for n in range(120)
    ]
    expected = brute_force_duplicate_clusters(dict(enumerate(texts)))
    assert sum(is_canonical for *_, is_canonical in expected) == classes
    assert collect_sorted_rows(cluster_duplicates(frame(enumerate(texts)))) == expected
    first_pass_cost, second_pass_cost = seats_taken
    assert second_pass_cost <= first_pass_cost


def test_keeps_one_row_per_cluster_and_preserves_columns(frame):
    rows = [
        (doc_id, text, "x", "y")
        for doc_id, text in [
            (None, "a"),
            (2, "a"),
            (2, "a"),
            (3, "A"),
            (4, None),
            (5, ""),
        ]
    ]
    documents_df = frame(rows, "doc_id long, text string, kept string, digest string")
    assert collect_sorted_rows(drop_near_duplicates(documents_df)) == [
        (2, "a", "x", "y"),
        (4, None, "x", "y"),
    ]


def test_texts_with_same_id_are_deduplicated_independently(frame):
    a, b, c, d, e = (generate_text(seed, 300) for seed in range(5))
    near_a, near_b, near_e = (replace_random_words(text, 1, 1) for text in (a, b, e))
    documents_df = frame(
        [
            (3, near_b),
            (5, a),
            (5, b),
            (7, near_a),
            (10, c),
            (11, c),
            (11, d),
            (20, e),
            (20, near_e),
        ]
    )
    expected_clusters = [(3, 3, True), (5, 3, False), (5, 5, True), (7, 5, False)]
    expected_clusters += [
        (10, 10, True),
        (11, 10, False),
        (11, 11, True),
        (20, 20, False),
        (20, 20, True),
    ]
    assert collect_sorted_rows(cluster_duplicates(documents_df)) == expected_clusters
    *leading_rows, last_row = collect_sorted_rows(drop_near_duplicates(documents_df))
    assert leading_rows == [(3, near_b), (5, a), (10, c), (11, d)]
    assert last_row in [(20, e), (20, near_e)]


def test_empty_input_returns_no_rows(frame):
    assert cluster_duplicates(frame([])).isEmpty()


def test_job_matches_brute_force(spark, small_data_dir):
    documents = {
        row["doc_id"]: row["text"] for row in load(small_data_dir, "documents")
    }
    assert collect_sorted_rows(
        jobs.near_duplicate_classes(spark, small_data_dir)
    ) == brute_force_duplicate_clusters(documents)
