"""Estimate Bradley-Terry platform strengths per city from pairwise comparisons of total cost."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.operators.quotes import offers
from basketwatch.operators.tasks import pickle_module_by_value
from basketwatch.rivalry.contests import CITY_CELL_KEYS

pickle_module_by_value(__name__)

MAX_NEWTON_STEPS = 200
TOLERANCE = 1e-12


def estimate_platform_strengths(observations_df: DataFrame) -> DataFrame:
    """Return the comparison count, wins and strength per city and platform. Strengths sum to 1 within each city.

    Individual pairwise comparisons are never materialized. Wins are derived from a platform's price rank in each
    comparison group, and pair counts from how often each combination of platforms occurs.
    """
    price_window = Window.partitionBy(*CITY_CELL_KEYS).orderBy("total_final_price")
    unbounded_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offers_df = offers(
        observations_df.dropna(subset=["city", "total_final_price"]),
        "total_final_price",
        cell=CITY_CELL_KEYS,
    )
    pair_counts_df = (
        offers_df.withColumns(
            {
                "line_up": F.sort_array(
                    F.collect_list("platform").over(unbounded_window)
                ),
                "place": (F.rank().over(price_window) + F.count("*").over(price_window))
                / 2,
            }
        )
        .filter("size(line_up) >= 2")
        .groupBy("city", "platform", "line_up")
        .agg(
            F.count("*").alias("contests"), F.expr("sum(size(line_up) - place) AS wins")
        )
        .withColumn("opponent", F.explode("line_up"))
        .groupBy("city", "platform", "opponent")
        .agg(F.sum("contests").alias("contests"), F.sum("wins").alias("wins"))
    )
    return pair_counts_df.groupBy("city").applyInArrow(
        _fit_city,
        "city string, platform string, matches bigint, wins double, strength double",
    )


def _fit_city(tallies: pa.Table) -> pa.Table:
    """Fit one city's strengths from its pair counts. Rows where ``platform`` equals ``opponent`` hold total wins."""
    rows = tallies.to_pylist()
    platform_to_idx = {
        platform: idx
        for idx, platform in enumerate(sorted({row["platform"] for row in rows}))
    }
    num_platforms = len(platform_to_idx)
    pair_counts = np.zeros((num_platforms, num_platforms), np.int64)
    wins = np.zeros(num_platforms)
    for row in rows:
        if row["platform"] == row["opponent"]:
            wins[platform_to_idx[row["platform"]]] = row["wins"]
        else:
            pair_counts[
                platform_to_idx[row["platform"]], platform_to_idx[row["opponent"]]
            ] = row["contests"]

    # Regularise with one pseudo-tie per platform pair to keep the solution finite and unique.
    strengths = _fit_bradley_terry(
        pair_counts + 1 - np.eye(num_platforms), wins + (num_platforms - 1) / 2
    )
    return pa.table(
        {
            "city": [rows[0]["city"]] * num_platforms,
            "platform": list(platform_to_idx),
            "matches": pair_counts.sum(axis=1),
            "wins": wins,
            "strength": strengths,
        }
    )


def _fit_bradley_terry(pair_counts: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """Fit strengths using Newton's method in log space, with the first platform's log strength fixed at zero."""
    log_strengths = np.zeros(len(wins))
    for _ in range(MAX_NEWTON_STEPS):
        win_probability = 1 / (
            1 + np.exp(log_strengths[None, :] - log_strengths[:, None])
        )
        variance = pair_counts * win_probability * win_probability.T
        hessian = np.diag(variance.sum(axis=1)) - variance
        step = np.linalg.solve(
            hessian[1:, 1:], (wins - (pair_counts * win_probability).sum(axis=1))[1:]
        )
        log_strengths[1:] += step / max(1, np.abs(step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    return np.exp(log_strengths) / np.exp(log_strengths).sum()
