"""Exact top-k inner product search with two cover trees (Curtin and Ram, "Dual-tree fast exact max-kernel search").

Queries and candidates are hash-partitioned into blocks of bounded size. A task indexes one block of each and
traverses both trees together, pruning node pairs whose covering radii prove that no score can reach the lowest
k-th best score among the node's queries. Spark then merges the per-block results.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.llm.arrays import concat_ranges, iter_chunk_bounds
from basketwatch.operators.tasks import pickle_module_by_value
from basketwatch.sources.workspace import materialize

pickle_module_by_value(__name__)

BLOCK_ROWS = 8_192

# Covering radii shrink by this factor per level. A small factor keeps the fan-out low in high dimensions.
SCALE_STEP = 1.15

# The size up to which a node is not split, and the target number of candidates per matrix multiplication.
LEAF_POINTS = 64
CANDIDATES_PER_STEP = 2_048

# Relative tolerance added to the floating-point bounds so that rounding never prunes a tie.
SLACK = 1e-9

NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to ``floor(scale * x)``.

    Returns null if the vector is null, has a null or non-finite component, or is large enough (squared norm
    of 2^63 or more) that a score could overflow 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    return F.when(squared_norm < 2.0**63, F.transform(scaled, lambda x: F.floor(x)))


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, as produced by ``quantize``. A query never matches its
    own id, and ties go to the smaller id. Rows with a null id or vector are dropped. Ids are deduplicated by keeping
    the greatest vector. Shorter vectors, including empty ones, are zero-padded. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, n_query_blocks), (candidates, n_candidate_blocks) = _assign_blocks(
        queries
    ), _assign_blocks(candidates)
    query_replicas = queries.selectExpr(
        "*", f"explode(sequence(0L, {n_candidate_blocks - 1})) AS other_block"
    )
    candidate_replicas = candidates.selectExpr(
        "*", f"explode(sequence(0L, {n_query_blocks - 1})) AS other_block"
    )
    block_pairs = query_replicas.groupBy("block", "other_block").cogroup(
        candidate_replicas.groupBy("other_block", "block")
    )
    matches = block_pairs.applyInArrow(
        lambda left, right: _search_block_pair(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_blocks(vectors: DataFrame) -> tuple[DataFrame, int]:
    valid_vectors = vectors.selectExpr(
        "CAST(vec_id AS long)", "CAST(vector AS array<long>)"
    ).dropna()
    deduplicated = materialize(
        valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    n_blocks = max(math.ceil(deduplicated.count() / BLOCK_ROWS), 1)
    return (
        deduplicated.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks)),
        n_blocks,
    )


@dataclass
class CoverTree:
    """A cover tree over the points of one block. Node 0 is the root, and siblings have consecutive indices.

    Sibling centres are further apart than their radii, and the first child inherits its parent's centre.
    """

    centres: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray
    members: list[np.ndarray]

    @classmethod
    def of(cls, points: np.ndarray) -> "CoverTree":
        nodes = [(0, np.arange(len(points)))]
        radii = []
        first_children = []
        child_counts = []
        for centre, members in nodes:
            distances = np.linalg.norm(points[members] - points[centre], axis=1)
            radii.append(distances.max())
            should_split = len(members) > LEAF_POINTS and radii[-1] > 0
            children = (
                cls._cover(points, centre, members, distances) if should_split else []
            )
            first_children.append(len(nodes))
            child_counts.append(len(children))
            nodes.extend(children)
        centres, members = zip(*nodes)
        return cls(
            points[list(centres)],
            np.array(radii),
            np.array(first_children),
            np.array(child_counts),
            members,
        )

    @staticmethod
    def _cover(
        points: np.ndarray, centre: int, members: np.ndarray, distances: np.ndarray
    ) -> list:
        """Pick centres by farthest-first traversal until all points are covered, assigning each to its nearest."""
        centred = points[members] - points[centre]
        sq_dists = distances**2
        centres = [centre]
        assignments = np.zeros(len(members), np.int64)
        min_sq_dists = sq_dists.copy()
        while (
            min_sq_dists[farthest := min_sq_dists.argmax()]
            > sq_dists.max() / SCALE_STEP**2
        ):
            new_sq_dists = (
                sq_dists + sq_dists[farthest] - 2 * (centred @ centred[farthest])
            )
            assignments[new_sq_dists < min_sq_dists] = len(centres)
            min_sq_dists = np.minimum(min_sq_dists, new_sq_dists)
            centres.append(members[farthest])
        return [
            (point, members[assignments == child])
            for child, point in enumerate(centres)
        ]


class DualTreeSearch:
    """Top-k search of one candidate block for one query block. Candidates must be sorted by id."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        candidates: np.ndarray,
        k: int,
    ):
        self._query_ids = query_ids
        self._ids = ids
        self._k = k
        self._query_tree = CoverTree.of(queries.astype(float))
        self._tree = CoverTree.of(candidates.astype(float))
        self._reach = np.linalg.norm(self._tree.centres, axis=1) + self._tree.radii
        self._sizes = np.array([len(members) for members in self._tree.members])
        # Float64 products are fast, and exact as long as no sum can exceed 2^53.
        max_score = (
            np.linalg.norm(queries, axis=1).max()
            * np.linalg.norm(candidates, axis=1).max()
        )
        exact_dtype = float if max_score < 2.0**52 else np.int64
        self._queries = queries.astype(exact_dtype)
        self._candidates = candidates.astype(exact_dtype)

        self.scores = np.full((len(queries), k), NO_SCORE)
        self.found = np.zeros((len(queries), k), np.int64)
        self.pairs_scored = 0
        stack = [(0, np.array([0]))]
        while stack:
            stack.extend(self._visit(*stack.pop()))

    def _visit(
        self, query_node: int, nodes: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Expand candidate nodes larger than the query node, then pass them to its children or score them at a leaf."""
        tree = self._tree
        child_count = self._query_tree.child_counts[query_node]
        radius = self._query_tree.radii[query_node] if child_count else -1
        while True:
            nodes = nodes[
                self._bounds(query_node, nodes) >= self._worst_kth(query_node)
            ]
            expand_mask = (tree.child_counts[nodes] > 0) & (tree.radii[nodes] > radius)
            if not expand_mask.any():
                break
            children = concat_ranges(
                tree.first_children[nodes[expand_mask]],
                tree.child_counts[nodes[expand_mask]],
            )
            nodes = np.concatenate([nodes[~expand_mask], children])
        if not child_count:
            self._score_leaves(query_node, nodes)
        return [
            (self._query_tree.first_children[query_node] + child, nodes)
            for child in range(child_count)
        ]

    def _bounds(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score between points in the query node and points in each candidate node."""
        centre = self._query_tree.centres[query_node]
        radius = self._query_tree.radii[query_node]
        centre_norm = np.linalg.norm(centre)
        max_norms = self._reach[nodes]
        margin = centre_norm * self._tree.radii[nodes] + radius * max_norms
        return (
            self._tree.centres[nodes] @ centre
            + margin
            + SLACK * (centre_norm + radius) * max_norms
        )

    def _worst_kth(self, query_node: int) -> int:
        return self.scores[self._query_tree.members[query_node], -1].min()

    def _score_leaves(self, query_node: int, leaves: np.ndarray) -> None:
        """Score leaves in descending order of upper bound, so early results can prune the rest."""
        bounds = self._bounds(query_node, leaves)
        query_idx = self._query_tree.members[query_node]
        order = np.argsort(-bounds)
        for start, stop in iter_chunk_bounds(
            self._sizes[leaves[order]], CANDIDATES_PER_STEP
        ):
            chunk = order[start:stop]
            chunk = chunk[bounds[chunk] >= self._worst_kth(query_node)]
            if not len(chunk):
                break
            candidate_idx = np.sort(
                np.concatenate(
                    [self._tree.members[leaf] for leaf in leaves[chunk].tolist()]
                )
            )
            for offset in range(0, len(query_idx), LEAF_POINTS):
                self._score(query_idx[offset : offset + LEAF_POINTS], candidate_idx)

    def _score(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        self.pairs_scored += len(query_idx) * len(candidate_idx)
        scores = (self._queries[query_idx] @ self._candidates[candidate_idx].T).astype(
            np.int64
        )
        scores[self._query_ids[query_idx, None] == self._ids[candidate_idx]] = NO_SCORE
        rows = np.arange(len(query_idx))
        top_scores = [self.scores[query_idx]]
        top_ids = [self.found[query_idx]]
        for _ in range(min(self._k, len(candidate_idx))):
            columns = scores.argmax(axis=1)
            top_scores.append(scores[rows, columns])
            top_ids.append(self._ids[candidate_idx[columns]])
            scores[rows, columns] = NO_SCORE
        top_scores = np.column_stack(top_scores)
        top_ids = np.column_stack(top_ids)
        order = np.lexsort((top_ids, ~top_scores))[:, : self._k]
        self.scores[query_idx], self.found[query_idx] = (
            top_scores[rows[:, None], order],
            top_ids[rows[:, None], order],
        )


def _search_block_pair(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return pa.table(
            {name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")}
        )
    combined = pa.concat_tables(
        [
            side.select(["vec_id", "vector"]).sort_by("vec_id")
            for side in (queries, candidates)
        ]
    )
    ids = combined["vec_id"].to_numpy()
    vectors = combined["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(combined), max(lengths.max(), 1)), np.int64)
    points[np.arange(points.shape[1]) < lengths[:, None]] = (
        vectors.flatten().fill_null(0).to_numpy()
    )

    n_queries = len(queries)
    search = DualTreeSearch(
        ids[:n_queries], points[:n_queries], ids[n_queries:], points[n_queries:], k
    )
    has_match = search.scores != NO_SCORE
    query_ids = np.repeat(ids[:n_queries], has_match.sum(axis=1))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": search.found[has_match],
            "score": search.scores[has_match],
        }
    )
