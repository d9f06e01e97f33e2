"""Exact Jaccard verification within candidate groups, without materializing a row per pair.

Each group is compared in tiles of bounded size, using one matrix product per tile inside a task. Large groups
are first split into chunks, which resolves nearly every member of a group of true duplicates at linear cost.
Only unresolved members are then compared with all their possible matches, so no required edge is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.arrays import run_start_mask, rebatch_by_bytes
from basketwatch.operators.components import union_edges
from basketwatch.operators.joins import salted_join
from basketwatch.operators.tasks import pickle_module_by_value
from basketwatch.sources.workspace import materialize

pickle_module_by_value(__name__)

# Approximate limits on sets and elements per chunk. A tile contains one or two chunks.
CHUNK_SETS = 500
CHUNK_ELEMENTS = 500_000

# Number of columns of a tile's matrix to fill and multiply at a time.
MATRIX_COLUMNS = 2_048

# Floating-point tolerance, so a similarity equal to the threshold is not rounded to just below it.
SLACK = 1e-12

MEMBER_COLUMNS = ["leader", "id", "size", "place", "fringe"]


class WeightedSets(NamedTuple):
    """Non-empty sets stored in flat arrays. Each element is a 64-bit hash with the same weight in every set.

    ``weights`` may have one row per weighting scheme. Two sets are similar if they match under any scheme.
    """

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


SetReader = Callable[[pa.RecordBatch], WeightedSets]


def verify_groups(
    members: DataFrame,
    items: DataFrame,
    read_sets: SetReader,
    threshold: float,
    settled: str,
    fringe: str = "false",
) -> DataFrame:
    """Compare ``members`` (``leader``, ``id``) pairwise within each group, keyed by ``leader``.

    ``items`` provides each ``id`` with its ``size``, its sort key ``place`` and any columns ``read_sets`` needs.
    Returns one row per member and tile, with ``matched`` (similar to an earlier member of that tile) and ``root``
    (the earliest id in its connected component within the tile).

    ``settled`` is a SQL predicate on those rows that marks a member as resolved, so it skips comparison with the
    other chunks. ``fringe`` is a SQL predicate on ``items``. No two items that satisfy it may be similar, which
    allows those comparisons to be skipped.
    """
    items = items.withColumn("fringe", F.expr(fringe))
    members = materialize(
        salted_join(members, items.select("id", "size", "fringe"), ["id"], "leader")
    )
    large_groups = materialize(
        members.groupBy("leader")
        .agg(_required_chunk_count("chunks"))
        .filter("chunks > 1")
    )
    with_chunks = salted_join(members, large_groups, ["leader"], "id", "left").fillna(
        {"chunks": 1}
    )

    chunk_expr = "explode(if(id = leader, sequence(0L, chunks - 1), array(pmod(xxhash64(id), chunks)))) AS chunk"
    first_pass = materialize(
        _compare_tiles(
            with_chunks.selectExpr("leader", "id", chunk_expr),
            items,
            read_sets,
            threshold,
        )
    )
    if large_groups.isEmpty():
        return first_pass
    unresolved = materialize(
        salted_join(
            first_pass.filter(f"NOT ({settled})"),
            large_groups,
            ["leader"],
            "id",
            "left_semi",
        )
    )
    return first_pass.unionByName(
        _compare_tiles(
            _assign_unmatched_to_tiles(members, unresolved), items, read_sets, threshold
        )
    )


def _assign_unmatched_to_tiles(members: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Pair each bucket of unresolved members with every chunk of its group.

    Chunks paired with unresolved ``fringe`` members contain only non-fringe members.
    """
    join_keys = ["leader", "fringe"]
    candidates = members.withColumn(
        "fringe", F.expr("explode(if(fringe, array(false), array(false, true)))")
    )
    bucket_counts = materialize(
        unresolved.groupBy(join_keys).agg(_required_chunk_count("parties"))
    )
    active_candidates = salted_join(candidates, bucket_counts, join_keys, "id")
    grid_sizes = materialize(
        active_candidates.groupBy(*join_keys, "parties").agg(
            _required_chunk_count("chunks")
        )
    )
    unresolved_assignments = salted_join(
        unresolved, grid_sizes, join_keys, "id"
    ).selectExpr(
        *join_keys,
        "id",
        "pmod(xxhash64(id), parties) AS party",
        "explode(sequence(0L, chunks - 1)) AS chunk",
    )
    candidate_assignments = salted_join(
        candidates, grid_sizes, join_keys, "id"
    ).selectExpr(
        *join_keys,
        "id",
        "explode(sequence(0L, parties - 1)) AS party",
        "pmod(xxhash64(id), chunks) AS chunk",
    )
    return unresolved_assignments.union(candidate_assignments).distinct()


def _required_chunk_count(name: str) -> Column:
    n_chunks = f"ceil(greatest(count(*) / {CHUNK_SETS}, sum(size) / {CHUNK_ELEMENTS}))"
    return F.expr(f"least(count(*), {n_chunks})").alias(name)


def _compare_tiles(
    seats: DataFrame, items: DataFrame, read_sets: SetReader, threshold: float
) -> DataFrame:
    """Compare the members of each tile. All columns of ``seats`` except ``id`` form the tile key."""
    tile_key = F.xxhash64(*seats.drop("id").columns).alias("tile")
    tile_members = seats.select(tile_key, "leader", "id").join(items, "id")
    schema = tile_members.selectExpr(
        *MEMBER_COLUMNS, "true AS matched", "id AS root"
    ).schema
    compare = partial(_compare, read_sets=read_sets, threshold=threshold)
    return (
        tile_members.repartition("tile")
        .sortWithinPartitions("tile", "place")
        .mapInArrow(compare, schema)
    )


def _compare(
    batches: Iterable[pa.RecordBatch], read_sets: SetReader, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(rebatch_by_bytes(batches, "text")):
        matched = np.zeros(len(batch), dtype=bool)
        root_rows = np.arange(len(batch))
        for start, is_similar in _iter_similarity_matrices(
            read_sets(batch), run_start_mask(batch["tile"].to_numpy()), threshold
        ):
            rows, columns = np.nonzero(is_similar)
            matched[start + rows[rows > columns]] = True
            roots = np.arange(len(is_similar))
            union_edges(roots, rows, columns)
            root_rows[start : start + len(is_similar)] = start + roots
        members = batch.select(MEMBER_COLUMNS)
        yield members.append_column("matched", pa.array(matched)).append_column(
            "root", batch["id"].take(root_rows)
        )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans multiple batches."""
    buffer, buffered_tile = [], None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if tiles[-1] != buffered_tile and (buffer or last_tile_start):
            yield pa.concat_batches([*buffer, batch.slice(0, last_tile_start)])
            buffer = []
        buffer.append(batch.slice(last_tile_start))
        buffered_tile = tiles[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_similarity_matrices(
    sets: WeightedSets, is_tile_start: np.ndarray, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tile's first row index and the boolean pairwise similarity matrix of its sets."""
    weights = np.atleast_2d(sets.weights)
    min_overlap = np.add.reduceat(weights, sets.offsets[:-1], axis=1) * (
        threshold / (1 + threshold) - SLACK
    )
    rows = np.repeat(np.arange(len(is_tile_start)), np.diff(sets.offsets))
    tiles = np.cumsum(is_tile_start, dtype=np.uint64)

    # Allocate matrix columns only for elements shared by multiple sets in a tile.
    tile_bits = int(tiles[-1]).bit_length()
    keys = (tiles[rows] << (64 - tile_bits)) | (sets.elements >> tile_bits)
    order = np.argsort(keys)
    is_new = run_start_mask(keys[order])
    is_shared = ~(is_new & np.append(is_new[1:], True))
    order = order[is_shared]
    columns = np.cumsum(is_new[is_shared])
    rows = rows[order]
    sqrt_weights = np.sqrt(weights.take(order, axis=1))

    row_bounds = [*np.flatnonzero(is_tile_start).tolist(), len(is_tile_start)]
    cell_bounds = np.searchsorted(
        tiles[rows], np.arange(1, len(row_bounds) + 1, dtype=np.uint64)
    ).tolist()
    for (start, stop), (cell, cell_stop) in zip(
        pairwise(row_bounds), pairwise(cell_bounds)
    ):
        overlaps = np.zeros((len(weights), stop - start, stop - start))
        while cell < cell_stop:
            end = min(cell_stop, columns.searchsorted(columns[cell] + MATRIX_COLUMNS))
            matrix = np.zeros((stop - start, columns[end - 1] - columns[cell] + 1))
            for overlap, cell_values in zip(overlaps, sqrt_weights):
                matrix[rows[cell:end] - start, columns[cell:end] - columns[cell]] = (
                    cell_values[cell:end]
                )
                overlap += matrix @ matrix.T
            cell = end
        yield start, (
            overlaps
            >= min_overlap[:, start:stop, None] + min_overlap[:, None, start:stop]
        ).any(axis=0)
