import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwatch.llm import cover_trees, jobs, sql
from basketwatch.llm.cover_trees import (
    CoverTree,
    DualTreeSearch,
    quantize,
    find_top_inner_products,
)
from tests.compare import assert_matches_sql, collect_sorted_rows

SCHEMA = "vec_id long, vector array<long>"


def generate_clustered_vectors(
    num_vectors: int, dimensions: int, spread: int
) -> np.ndarray:
    rng = np.random.default_rng(dimensions)
    centres = rng.integers(-200, 200, (20, dimensions))
    return centres[rng.integers(20, size=num_vectors)] + rng.integers(
        -spread, spread + 1, (num_vectors, dimensions)
    )


def brute_force_top_k(
    points: np.ndarray, query_index: int, k: int
) -> list[tuple[int, int]]:
    scores = points @ points[query_index]
    return [
        (n, scores[n])
        for n in np.argsort(-scores, kind="stable")[: k + 1]
        if n != query_index
    ][:k]


def test_tree_satisfies_covering_and_separation_invariants():
    points = generate_clustered_vectors(2_000, 8, 30).astype(float)
    tree = CoverTree.of(points)
    for node in np.flatnonzero(tree.child_counts):
        children = tree.first_children[node] + np.arange(tree.child_counts[node])
        assert sorted(
            np.concatenate([tree.members[child] for child in children])
        ) == sorted(tree.members[node])
        assert (
            np.linalg.norm(
                points[tree.members[node]] - tree.centres[node], axis=1
            ).max()
            <= tree.radii[node]
        )
        distances = np.linalg.norm(
            tree.centres[children, None] - tree.centres[children], axis=2
        )
        assert (
            tree.radii[children].max()
            <= tree.radii[node] / cover_trees.SCALE_STEP
            < distances[distances > 0].min()
        )


@pytest.mark.parametrize(
    ("dimensions", "spread", "scale"),
    [(2, 1, 1), (32, 8, 1), (32, 0, 1), (8, 20, 1_000_003)],
)
def test_search_prunes_most_pairs_and_matches_brute_force(dimensions, spread, scale):
    points = generate_clustered_vectors(20_000, dimensions, spread) * scale
    ids = np.arange(20_000)
    search = DualTreeSearch(ids[::10], points[::10], ids, points, 5)
    assert search.pairs_scored < 0.25 * 2_000 * 20_000
    for query_index in range(0, 2_000, 13):
        assert list(
            zip(search.found[query_index], search.scores[query_index])
        ) == brute_force_top_k(points, 10 * query_index, 5)


def test_block_results_merge_into_global_top_k(frame, monkeypatch):
    monkeypatch.setattr(cover_trees, "BLOCK_ROWS", 100)
    monkeypatch.setattr(cover_trees, "LEAF_POINTS", 4)
    points = np.random.default_rng(0).integers(-2, 3, (450, 3))
    vectors_df = frame(enumerate(points.tolist()), SCHEMA)
    expected = [
        (q, rank, *match)
        for q in range(0, 450, 3)
        for rank, match in enumerate(brute_force_top_k(points, q, 7), 1)
    ]
    assert (
        collect_sorted_rows(
            find_top_inner_products(vectors_df.filter("vec_id % 3 = 0"), vectors_df, 7)
        )
        == expected
    )


def test_skips_invalid_vectors_and_zero_pads_short_vectors(frame):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (1, [0.5, 1.0]),
        (2, [-1.0]),
        (3, []),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = frame(
        [*rows, *enumerate(invalid_vectors, 10)], "vec_id long, embedding array<float>"
    )
    vectors_df = embeddings_df.select(
        "vec_id",
        quantize(F.col("embedding")).alias("vector"),
        F.lit("x").alias("block"),
    )
    matches_df = find_top_inner_products(
        vectors_df.filter("vec_id IN (0, 10, 12)"), vectors_df
    )
    assert collect_sorted_rows(matches_df) == [
        (0, 1, 1, 256 * 128 - 256),
        (0, 2, 3, 0),
        (0, 3, 2, -256 * 256),
    ]


def test_empty_queries_or_candidates_return_no_rows(frame):
    vectors_df = frame([(1, [1])], SCHEMA)
    empty_df = frame([], SCHEMA)
    assert (
        find_top_inner_products(vectors_df, empty_df).isEmpty()
        and find_top_inner_products(empty_df, vectors_df).isEmpty()
    )


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, data_dir), sql.NEAREST_EMBEDDINGS, data_dir
    )
