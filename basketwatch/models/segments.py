"""Cluster addresses into market segments using k-means on price level, delivery fee and delivery time.

A single k-means run often converges to a poor local optimum, and restarts on the full dataset are expensive.
Restarts therefore run on a histogram with a fixed number of bins, and only the best result is refined
on the full dataset. Results are independent of row order and partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.operators.joins import salted_join
from basketwatch.operators.quotes import aggregate_quote_totals
from basketwatch.sources.workspace import materialize

FEATURES = ("price_level", "mean_fee", "mean_minutes")
SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)

# Grid cells are 0.25 standard deviations wide at the mean and widen towards the tails, with at most 24 per feature.
CELLS_PER_STDDEV = 4
CELLS_PER_SIDE = 12

# Centroids are rounded to nine decimal places, so points within this distance are treated as identical.
SAME_POINT_TOLERANCE = 1e-8

NUM_INITIALISATIONS = 24
MAX_ITERATIONS = 100

# Refinement stops once an iteration reassigns at most this fraction of the addresses.
CONVERGENCE_THRESHOLD = 0.01


def build_address_profiles(observations_df: DataFrame) -> DataFrame:
    """Compute the three features per address, dropping incomplete rows. Prices are relative to the product mean."""
    totals_df = materialize(
        aggregate_quote_totals(observations_df, "address_label", "product_id")
    )
    mean_prices_df = totals_df.groupBy("product_id").agg(
        F.expr("sum(price_sum) / sum(price_count) AS usual_price")
    )
    return (
        salted_join(totals_df, mean_prices_df, ["product_id"], "address_label")
        .groupBy("address_label")
        .agg(
            F.expr("sum(price_sum / usual_price) / sum(price_count) AS price_level"),
            F.expr("try_divide(sum(fee_sum), sum(fee_count)) AS mean_fee"),
            F.expr("try_divide(sum(minutes_sum), sum(minutes_count)) AS mean_minutes"),
        )
        .dropna()
    )


def with_segment(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``segment`` column, numbered from 0 by ascending price level. Scans ``profiles_df`` multiple times."""
    scaled_df = _standardise_features(profiles_df)
    mean_exprs = [F.avg(name).alias(name) for name in SCALED_FEATURES]
    histogram_df = scaled_df.groupBy(*map(_grid_cell_index, SCALED_FEATURES)).agg(
        *mean_exprs, F.count("*").alias("size")
    )
    histogram = sorted(histogram_df.select(*SCALED_FEATURES, "size").collect())
    if not histogram:
        return profiles_df.withColumn("segment", F.lit(0))
    histogram = np.round(histogram, 9)
    centroids = _add_missing_centroids(
        _fit_weighted_kmeans(histogram[:, :-1], histogram[:, -1], num_clusters),
        scaled_df,
        num_clusters,
    )

    previous_segment = F.lit(-1)
    for _ in range(MAX_ITERATIONS):
        segment = _nearest_centroid_index(centroids)
        clusters = (
            scaled_df.groupBy(segment)
            .agg(*mean_exprs, F.count_if(segment != previous_segment).alias("moved"))
            .collect()
        )
        if (
            sum(cluster["moved"] for cluster in clusters)
            <= CONVERGENCE_THRESHOLD * histogram[:, -1].sum()
        ):
            break
        previous_segment = segment
        for cluster in clusters:
            centroids[cluster[0]] = np.round(
                [cluster[name] for name in SCALED_FEATURES], 9
            )
    return scaled_df.select(*profiles_df.columns, previous_segment.alias("segment"))


def segment_centres(segmented_df: DataFrame) -> DataFrame:
    mean_exprs = (F.avg(name).alias(name) for name in FEATURES)
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("addresses"), *mean_exprs
    )


def _standardise_features(profiles_df: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Features that are constant up to rounding are set to 0."""
    feature_stats = profiles_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    return profiles_df.withColumns(
        {
            scaled_name: (
                (F.col(name) - mean) / stddev
                if stddev and stddev > 1e-12 * abs(mean)
                else F.lit(0.0)
            )
            for name, scaled_name, (mean, stddev) in zip(
                FEATURES, SCALED_FEATURES, feature_stats
            )
        }
    )


def _grid_cell_index(feature: str) -> Column:
    cell_idx = F.floor(F.asinh(feature) * CELLS_PER_STDDEV)
    return F.least(
        F.greatest(cell_idx, F.lit(-CELLS_PER_SIDE)), F.lit(CELLS_PER_SIDE - 1)
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value:.9f}D, 2)"
            for name, value in zip(SCALED_FEATURES, centroid)
        )
        for centroid in centroids
    )
    return F.array(*map(F.expr, distance_exprs))


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _add_missing_centroids(
    centroids: np.ndarray, scaled_df: DataFrame, num_clusters: int
) -> np.ndarray:
    """Add the farthest addresses as centroids when an outlier has compressed the rest into too few grid cells."""
    while len(centroids) < num_clusters:
        farthest_point = F.max(
            F.struct(F.array_min(_squared_distances(centroids)), *SCALED_FEATURES)
        )
        squared_distance, *point = scaled_df.agg(farthest_point).first()[0]
        if squared_distance < SAME_POINT_TOLERANCE**2:
            break
        centroids = np.array(sorted([*centroids.tolist(), np.round(point, 9).tolist()]))
    return centroids


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run weighted k-means with k-means++ restarts and return the sorted centroids with the lowest squared error."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    rng, candidates = np.random.default_rng(0), []
    for _ in range(NUM_INITIALISATIONS):
        centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while (
            len(centroids) < num_clusters
            and (
                sampling_weights := weights * squared_distances(centroids).min(axis=1)
            ).any()
        ):
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        for _ in range(MAX_ITERATIONS):
            membership_weights = (
                np.eye(len(centroids))[squared_distances(centroids).argmin(axis=1)].T
                * weights
            )
            sizes = membership_weights.sum(axis=1, keepdims=True)
            new_centroids = np.divide(
                membership_weights @ points,
                sizes,
                out=centroids.copy(),
                where=sizes > 0,
            )
            if np.allclose(new_centroids, centroids):
                break
            centroids = new_centroids
        candidates.append(
            (
                weights @ squared_distances(centroids).min(axis=1),
                sorted(centroids.tolist()),
            )
        )
    return np.array(min(candidates)[1])
