"""A cluster bootstrap of the focal platform's price index.

Quotes from the same address are correlated, so each replicate resamples a product's n addresses n times, with
replacement. Addresses are partitioned into blocks of bounded size. Each block independently computes its sample
count per replicate and sums the sampled addresses' totals, so no task holds more than one block at a time.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.operators.quotes import get_distinct_quotes
from basketwatch.operators.ranking import with_running_total
from basketwatch.operators.tasks import pickle_module_by_value
from basketwatch.sources.workspace import materialize

pickle_module_by_value(__name__)

BLOCK_ADDRESSES = 4_096
DRAWS = 8_000
DRAWS_AT_ONCE = 100
MIN_ADDRESSES = 20
TOTALS = ["focal_sum", "focal_count", "rival_sum", "rival_count"]


def compute_price_index_intervals(observations: DataFrame, focal: str) -> DataFrame:
    """Compute the exact price index and 95% percentile interval per product with both focal and competitor quotes."""
    flagged = observations.withColumn("is_focal", F.col("platform") == focal)
    address_totals = materialize(
        get_distinct_quotes(
            flagged, "product_id", "address_label", "is_focal", "product_price"
        )
        .groupBy("product_id", "address_label")
        .agg(
            F.lit(1).alias("one"),
            *(
                F.expr(
                    f"double(coalesce({stat}(product_price) FILTER (WHERE {side_filter}), 0)) AS {side}_{stat}"
                )
                for side, side_filter in {
                    "focal": "is_focal",
                    "rival": "NOT is_focal",
                }.items()
                for stat in ("sum", "count")
            ),
        )
    )
    numbered = with_running_total(
        address_totals, ["product_id"], ["address_label"], "one"
    )
    # Blocks are small but CPU-intensive, so repartition explicitly to stop AQE from coalescing them into one task.
    bounds = (
        numbered.where(F.col("grand_total") >= MIN_ADDRESSES)
        .withColumn("block", F.expr(f"(running_total - 1) div {BLOCK_ADDRESSES}"))
        .repartition(
            observations.sparkSession.sparkContext.defaultParallelism,
            "product_id",
            "block",
        )
        .groupBy("product_id", "block")
        .applyInPandas(
            _resample_block,
            f"product_id string, draw long, {' double, '.join(TOTALS)} double",
        )
        .groupBy("product_id", "draw")
        .agg(_price_index())
        .groupBy("product_id")
        .agg(F.percentile("price_index", [0.025, 0.975]).alias("bounds"))
    )
    return (
        address_totals.groupBy("product_id")
        .agg(F.count("*").alias("addresses"), _price_index())
        .where("price_index IS NOT NULL")
        .join(bounds, "product_id", "left")
        .selectExpr(
            "product_id",
            "addresses",
            "price_index",
            "bounds[0] AS low",
            "bounds[1] AS high",
        )
    )


def sample_block_counts(block: int, addresses: int) -> np.ndarray:
    """Return the number of samples allocated to ``block`` in each bootstrap replicate.

    The block range is bisected down to this block, with a binomial split of the counts at each step. Each split is
    seeded by its range, so all blocks in that range compute the same split and the counts sum to ``addresses``.
    """
    counts = np.full(DRAWS, addresses)
    start = 0
    end = -(-addresses // BLOCK_ADDRESSES)
    while end - start > 1:
        mid = (start + end) // 2
        p_left = (
            (mid - start)
            * BLOCK_ADDRESSES
            / (min(end * BLOCK_ADDRESSES, addresses) - start * BLOCK_ADDRESSES)
        )
        left_counts = np.random.default_rng([start, end]).binomial(counts, p_left)
        counts, start, end = (
            (left_counts, start, mid)
            if block < mid
            else (counts - left_counts, mid, end)
        )
    return counts


def _price_index() -> Column:
    """Aggregate sums and counts into the price index; null if either side has no quotes."""
    focal, competitor = (
        F.try_divide(F.sum(f"{side}_sum"), F.sum(f"{side}_count"))
        for side in ("focal", "rival")
    )
    return (100 * focal / competitor).alias("price_index")


def _resample_block(rows: pd.DataFrame) -> pd.DataFrame:
    product_id, block, num_addresses = rows[
        ["product_id", "block", "grand_total"]
    ].iloc[0]
    totals = rows.sort_values("running_total")[TOTALS].to_numpy()
    rng = np.random.default_rng([block, block + 1])
    sums = []
    for counts in sample_block_counts(block, num_addresses).reshape(-1, DRAWS_AT_ONCE):
        indices = rng.integers(len(rows), size=counts.sum()) + np.repeat(
            len(rows) * np.arange(len(counts)), counts
        )
        sums.append(
            np.bincount(indices, minlength=len(counts) * len(rows)).reshape(
                len(counts), -1
            )
            @ totals
        )
    return pd.DataFrame(np.concatenate(sums), columns=TOTALS).assign(
        product_id=product_id, draw=np.arange(DRAWS)
    )
