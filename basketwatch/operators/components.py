"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every node merges into the neighbour with the lowest hash. This shrinks the graph by a
constant factor, so chains of any length take a logarithmic number of iterations, and no component
has to fit in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.operators.tasks import pickle_module_by_value
from basketwatch.sources.workspace import materialize

pickle_module_by_value(__name__)

# A task contracts about this many edges at once, so iterations use fewer tasks as the graph shrinks.
EDGES_PER_STEP = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per linked ``node`` with its ``component``, given undirected edges (``a``, ``b``).

    Each component is identified by an arbitrary one of its nodes.
    """
    mappings = []
    edges = materialize(edges.select("a", "b").where("a <> b"))
    max_edges = edges.count()
    while True:
        a_hash, b_hash = (
            F.xxhash64(endpoint, F.lit(len(mappings))) for endpoint in "ab"
        )
        num_partitions = max_edges // EDGES_PER_STEP + 1
        hashed = (
            edges.where("a <> b")
            .distinct()
            .coalesce(num_partitions)
            .withColumns({"a_draw": a_hash, "b_draw": b_hash})
        )
        stars = materialize(
            hashed.sortWithinPartitions("a").mapInPandas(
                _contract_to_stars, edges.select("a", "b").schema
            )
        )
        if not (max_edges := stars.count()):
            break
        mapping = materialize(
            stars.selectExpr("explode(array(a, b)) AS node", "b")
            .groupBy("node")
            .agg(F.min(F.struct(b_hash, "b"))["b"].alias("component"))
            .coalesce(num_partitions)
        )
        mappings.append(mapping)
        edges = (
            stars.join(mapping.toDF("a", "merged_a"), "a")
            .select("merged_a", "b")
            .distinct()
            .join(mapping.toDF("b", "merged_b"), "b")
            .selectExpr("merged_a AS a", "merged_b AS b")
        )

    # Compose the mappings in reverse order to avoid skewed join keys, even in a giant component.
    components = mappings.pop() if mappings else stars.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = components.toDF("component", "final")
        components = mapping.join(resolved, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add edges in place to a task-local union-find, where ``roots`` maps each node to its component's lowest node."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _coalesce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_STEP:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _contract_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch of edges with direct edges from every node to the lowest-hash node in its local component.

    This preserves connectivity with fewer and shorter paths, which reduces the number of iterations.
    """
    for batch in _coalesce_batches(batches):
        codes, nodes = pd.factorize(np.concatenate([batch["a"], batch["b"]]))
        hashes = np.empty(len(nodes), dtype=np.int64)
        hashes[codes] = np.concatenate([batch["a_draw"], batch["b_draw"]])
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[codes], 2)

        roots = np.arange(len(nodes))
        union_edges(roots, a, b)
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pd.DataFrame(
            {"a": nodes[hash_order[leaves]], "b": nodes[hash_order[roots[leaves]]]}
        )
