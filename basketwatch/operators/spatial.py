"""Exact nearest-neighbour and radius searches on the globe, without a cross join.

Points are indexed in a tree of bounding boxes, where boxes over capacity (``crowded``) are split.
A search descends the tree with one join per level and prunes boxes by their bounds. At a leaf it
checks every point. At an internal node it checks one sample point and continues to the children.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    great_circle_km,
    cartesian_coordinates,
)
from basketwatch.operators.components import connected_components
from basketwatch.operators.joins import salted_join, union_all
from basketwatch.sources.workspace import materialize

BOX_CAPACITY = 128
SPLITS_PER_AXIS = 4

# Bounds are padded by a millimetre so that rounding errors never cause a box to be pruned.
SLACK_KM = 1e-6

# Distances that agree to this many decimals of a kilometre are ties.
TIE_DECIMALS = 9


def nearest_neighbour_join(
    origins: DataFrame, targets: DataFrame, group_col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Join each origin to the nearest target with the same ``group_col``, at any distance; the lowest label wins ties.

    Both sides have a unique ``label``, ``latitude``, ``longitude`` and the ``carry`` columns. The result
    has these in the structs ``origin`` and ``target``, plus ``distance_km``. Origins whose group has no
    target are dropped.
    """
    point = F.struct(
        "label", group_col, "latitude", "longitude", *cartesian_coordinates(), *carry
    )
    root = F.col(group_col).cast("string")
    levels = _build_box_tree_levels(
        targets.select(root.alias("parent"), root.alias("box"), point.alias("point")),
        AXES,
    )
    origin = F.col("origin")

    # The distance to a box's sample is an upper bound on the nearest distance, which prunes most boxes.
    frontier = origins.select(
        point.alias("origin"), root.alias("parent"), F.lit(math.inf).alias("bound")
    )
    is_within_bound = _distance_to_box(origin, AXES) <= F.col("bound") + SLACK_KM
    nearest_sample_km = F.min(great_circle_km(origin, F.col("sample"))).over(
        Window.partitionBy("origin.label")
    )
    candidate_leaves = []
    for level in levels:
        candidates = materialize(
            salted_join(frontier, level.drop("points"), ["parent"], "origin.label")
            .filter(is_within_bound)
            .withColumn("bound", F.least("bound", nearest_sample_km))
            .filter(is_within_bound)
            .select("origin", "bound", "box", "crowded")
        )
        frontier = candidates.filter("crowded").select(
            "origin", F.col("box").alias("parent"), "bound"
        )
        candidate_leaves.append(
            salted_join(
                candidates.filter("NOT crowded"),
                level.select("box", "points"),
                ["box"],
                "origin.label",
            )
        )

    nearest = (
        union_all(candidate_leaves)
        .select("origin", "bound", F.explode("points").alias("target"))
        .withColumn("distance_km", great_circle_km(origin, F.col("target")))
        .filter(f"distance_km <= bound + {SLACK_KM}")
        .withColumn("rank", F.rint(F.col("distance_km") * 10**TIE_DECIMALS))
        .groupBy("origin")
        .agg(F.min(F.struct("rank", "target", "distance_km")).alias("best"))
    )
    return nearest.select("origin", "best.target", "best.distance_km")


def cluster_places(
    places: DataFrame, group_col: str, value: str, radius_km: float, tolerance: float
) -> DataFrame:
    """Add ``area``, a cluster id for each connected component of linked places.

    Two places with the same ``group_col`` are linked if they are at most ``radius_km`` apart and their ``value``
    differs by at most ``tolerance``. Coordinates and values are bucketed into grid cells small enough that
    all places in a cell are linked, so a single link is enough to connect two nearby cells.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    cell_km = (chord_km - SLACK_KM) / math.sqrt(3)
    point = F.struct(
        "latitude", "longitude", F.col(value).alias("value"), *cartesian_coordinates()
    )
    band = F.floor(F.col("point.value") / tolerance)
    cell = F.concat_ws(
        "|",
        band,
        *(F.floor(F.col("point")[axis] / cell_km) for axis in AXES),
        group_col,
    )
    bucketed = materialize(
        places.withColumn("point", point).withColumns({"band": band, "cell": cell})
    )

    edges = _find_linked_cells(bucketed, group_col, 4 * cell_km, radius_km, tolerance)
    areas = connected_components(edges).toDF("cell", "area")
    return salted_join(bucketed, areas, ["cell"], "label", "left").select(
        *places.columns, F.coalesce("area", "cell").alias("area")
    )


def _find_linked_cells(
    bucketed: DataFrame,
    group_col: str,
    block_km: float,
    radius_km: float,
    tolerance: float,
) -> DataFrame:
    """Return the pairs of cells (``a``, ``b``) connected by two linked places.

    Cells are indexed by blocks at least twice the radius wide, so each place probes at most eight
    blocks, in its own value band and in the next.
    """
    origin = F.col("origin")

    def block_index(axis: str, offset: float = 0) -> Column:
        return F.floor((F.col("point")[axis] + offset) / block_km)

    def is_linked(point: Column) -> Column:
        return (F.abs(origin["value"] - point["value"]) <= tolerance) & (
            great_circle_km(origin, point) <= radius_km
        )

    indexed_points = bucketed.select(
        F.concat_ws("|", "band", *map(block_index, AXES), group_col).alias("parent"),
        F.col("cell").alias("box"),
        F.col("point").withField("cell", F.col("cell")).alias("point"),
    )
    levels = _build_box_tree_levels(indexed_points, (*AXES, "value"))

    search_km = radius_km + SLACK_KM
    probes = bucketed.select(group_col, "point", "cell", "band").distinct()
    probes = probes.withColumn("near_band", F.expr("explode(array(band, band + 1))"))
    for axis in AXES:
        probes = probes.withColumn(
            f"near_{axis}",
            F.explode(
                F.sequence(block_index(axis, -search_km), block_index(axis, search_km))
            ),
        )
    frontier = probes.select(
        F.concat_ws(
            "|", "near_band", *(f"near_{axis}" for axis in AXES), group_col
        ).alias("parent"),
        F.col("point").alias("origin"),
        F.col("cell").alias("a"),
        F.expr("near_band > band AS upwards"),
    )

    edges = []
    for level in levels:
        candidates = (
            salted_join(frontier, level, ["parent"], "origin")
            .withColumn("b", F.col("points")[0]["cell"])
            .filter("upwards OR a < b")
            .filter(
                (_distance_to_box(origin, AXES) <= search_km)
                & (_distance_to_box(origin, ["value"]) <= tolerance)
            )
            .select(
                "origin",
                "upwards",
                "a",
                "b",
                "box",
                "crowded",
                F.exists("points", is_linked).alias("linked"),
            )
        )
        if level is not levels[-1]:
            candidates = materialize(candidates)
        edges.append(candidates.filter("linked").select("a", "b").distinct())
        unresolved = salted_join(
            candidates.filter("crowded AND NOT linked"),
            edges[-1],
            ["a", "b"],
            "origin",
            "left_anti",
        )
        frontier = unresolved.select(
            F.col("box").alias("parent"), "origin", "a", "upwards"
        )
    return union_all(edges)


def _build_box_tree_levels(points: DataFrame, axes: Sequence[str]) -> list[DataFrame]:
    """Split the boxes of (``parent``, ``box``, ``point``) rows until none exceeds capacity; return a table per level.

    Each box has bounds ``low`` and ``high`` and one ``sample`` point. ``points`` holds all of its points,
    or only the sample if it is ``crowded``. Points with identical coordinates are deduplicated, keeping
    the minimum, so splitting always terminates.
    """
    coordinates = {axis: F.col("point")[axis] for axis in axes}

    def child_index(axis: str) -> Column:
        fraction = F.try_divide(
            coordinates[axis] - F.col("low")[axis],
            F.col("high")[axis] - F.col("low")[axis],
        )
        return F.least(F.floor(fraction * SPLITS_PER_AXIS), F.lit(SPLITS_PER_AXIS - 1))

    points = points.groupBy("parent", "box", *coordinates.values()).agg(
        F.min("point").alias("point")
    )
    levels = []
    while True:
        points = materialize(points.select("parent", "box", "point"))
        boxes = points.groupBy("parent", "box").agg(
            (F.count("*") > BOX_CAPACITY).alias("crowded"),
            F.struct(
                *(F.min(column).alias(axis) for axis, column in coordinates.items())
            ).alias("low"),
            F.struct(
                *(F.max(column).alias(axis) for axis, column in coordinates.items())
            ).alias("high"),
            F.min("point").alias("sample"),
        )
        boxes_to_split = boxes.filter("crowded")
        is_last = boxes_to_split.isEmpty()
        leaf_points = (
            points
            if is_last
            else salted_join(
                points, boxes_to_split, ["parent", "box"], "point", "left_anti"
            )
        )
        leaves = leaf_points.groupBy("parent", "box").agg(
            F.collect_list("point").alias("points")
        )
        level = boxes.join(leaves, ["parent", "box"], "left")
        levels.append(
            materialize(
                level.withColumn("points", F.coalesce("points", F.array("sample")))
            )
        )
        if is_last:
            return levels
        points = salted_join(points, boxes_to_split, ["parent", "box"], "point").select(
            F.col("box").alias("parent"),
            F.concat_ws("/", "box", *map(child_index, axes)).alias("box"),
            "point",
        )


def _distance_to_box(point: Column, axes: Sequence[str]) -> Column:
    """Return the Euclidean distance from ``point`` to the row's box, a lower bound for every point inside it."""
    gaps = [
        F.greatest(
            F.col("low")[axis] - point[axis],
            point[axis] - F.col("high")[axis],
            F.lit(0),
        )
        for axis in axes
    ]
    return F.sqrt(sum(gap * gap for gap in gaps))
