"""Estimate platform price levels by regressing log prices on platform, address and product fixed effects.

There are too many address effects to solve for, so they are absorbed by demeaning within each address
(Frisch-Waugh-Lovell theorem). The remaining normal equations are solved with a matrix-free block Krylov method: each
pass over the materialized addresses multiplies the normal matrix by a block of search directions, and the system is
solved in the subspace spanned so far. Every pass extends the subspace, so the method terminates at the exact minimum.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.text import map_lookup
from basketwatch.operators.quotes import SERIES_KEYS, get_distinct_quotes
from basketwatch.operators.tasks import pickle_module_by_value
from basketwatch.sources.workspace import materialize

pickle_module_by_value(__name__)

# Limits the broadcast size: each search direction has one entry per platform and one per product.
MAX_CATALOGUE_SIZE = 1_000_000

DIRECTIONS_PER_PASS = 32
TOLERANCE = 1e-11


def compute_price_levels(observations_df: DataFrame, focal_platform: str) -> DataFrame:
    """Return adjusted and raw price levels per platform (focal = 100). Empty if the focal platform has no quotes."""
    terms_sql = (
        "'platform:' || platform AS platform, 'product:' || product_id AS product"
    )
    series_struct = F.expr(f"struct({terms_sql}, quotes, prices, logs)")
    addresses_df = materialize(
        get_distinct_quotes(observations_df, *SERIES_KEYS, "product_price")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("quotes"),
            F.sum("product_price").alias("prices"),
            F.sum(F.log("product_price")).alias("logs"),
        )
        .groupBy("address_label")
        .agg(F.collect_list(series_struct).alias("cells"))
        .select("cells")
    )
    series_df = addresses_df.select(F.inline("cells"))
    exploded_df = series_df.withColumn(
        "name", F.explode(F.array("platform", "product"))
    )
    terms_df = exploded_df.groupBy("name").agg(F.sum("quotes").alias("quotes"))
    effects = _fit_fixed_effects(
        addresses_df, terms_df.limit(MAX_CATALOGUE_SIZE + 1).toArrow().sort_by("name")
    )

    platform_effects = {
        name: effect for name, effect in effects.items() if name.startswith("platform:")
    }
    platforms_df = (
        series_df.groupBy("platform")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.expr("sum(prices) / sum(quotes) AS price"),
        )
        .withColumn("effect", map_lookup(platform_effects or {"": 0.0}, "platform"))
        .withColumn("platform", F.substr("platform", F.lit(len("platform:") + 1)))
    )
    focal_stats = (
        platforms_df.filter(F.col("platform") == focal_platform)
        .select(F.struct("effect", "price"))
        .scalar()
    )
    return (
        platforms_df.withColumn("own", focal_stats)
        .filter("own IS NOT NULL")
        .selectExpr(
            "platform",
            "quotes",
            "100 * exp(effect - own.effect) AS price_level",
            "100 * (price / own.price) AS raw_level",
        )
    )


def _fit_fixed_effects(addresses_df: DataFrame, terms: pa.Table) -> dict[str, float]:
    if len(terms) > MAX_CATALOGUE_SIZE:
        raise ValueError(f"More than {MAX_CATALOGUE_SIZE} platforms and products")
    if not len(terms):
        return {}
    # Precondition by quote count so that a rare platform is not treated as rounding noise next to a very large one.
    scale = np.sqrt(terms["quotes"].to_numpy())[:, None]

    def apply_operator(directions: np.ndarray) -> np.ndarray:
        broadcast = addresses_df.sparkSession.sparkContext.broadcast(
            (terms["name"].combine_chunks(), directions / scale)
        )
        partial_sums_df = addresses_df.mapInArrow(
            partial(_compute_matrix_products, shared=broadcast),
            "entry long, value double",
        )
        sums = (
            partial_sums_df.groupBy("entry")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        broadcast.destroy()
        matrix_products = np.zeros((len(terms), directions.shape[1] + 1))
        matrix_products.flat[sums["entry"].to_numpy()] = sums["value"].to_numpy()
        return matrix_products / scale

    return dict(
        zip(
            terms["name"].to_pylist(),
            (_solve_linear_system(apply_operator, len(terms)) / scale[:, 0]).tolist(),
        )
    )


def _solve_linear_system(
    apply_operator: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Solve ``A @ x = b``, where ``apply_operator(V)`` returns ``A @ V`` with ``b`` appended as the last column."""
    basis = np.empty((size, 0))
    matrix_products = np.empty((size, 0))
    block = np.linalg.qr(
        np.random.default_rng(0).normal(size=(size, DIRECTIONS_PER_PASS))
    ).Q
    while True:
        augmented = apply_operator(block)
        basis = np.hstack([basis, block])
        matrix_products = np.hstack([matrix_products, augmented[:, :-1]])
        rhs = augmented[:, -1]
        coefficients = np.linalg.lstsq(
            basis.T @ matrix_products, basis.T @ rhs, rcond=TOLERANCE
        )[0]
        residual = rhs - matrix_products @ coefficients
        if np.linalg.norm(residual) <= TOLERANCE * max(np.linalg.norm(rhs), 1):
            return basis @ coefficients

        block = np.column_stack(
            [residual / np.linalg.norm(residual), augmented[:, :-1]]
        )
        # Orthogonalise twice: one round leaves rounding errors along the basis, which normalisation amplifies.
        for _ in range(2):
            directions, singular_values, _ = np.linalg.svd(
                block - basis @ (basis.T @ block), full_matrices=False
            )
            block = directions[:, singular_values > TOLERANCE**0.5]
        if not block.size:
            return basis @ coefficients


def _compute_matrix_products(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum the deviations from address means per term, with one column per direction and a final one for log prices."""
    term_names, directions = shared.value
    sums = np.zeros((len(term_names), directions.shape[1] + 1))
    for batch in batches:
        series, address_idx = (
            batch["cells"].flatten(),
            batch["cells"].value_parent_indices().to_numpy(),
        )
        platform_idx, product_idx = (
            pc.index_in(series.field(factor), term_names).to_numpy()
            for factor in ("platform", "product")
        )
        counts = series.field("quotes").to_numpy()
        log_price_sums = series.field("logs").to_numpy()
        weights = counts / np.bincount(address_idx, counts)[address_idx]
        for col_idx, direction in enumerate([*directions.T, None]):
            totals = (
                log_price_sums
                if direction is None
                else counts * (direction[platform_idx] + direction[product_idx])
            )
            deviations = (
                totals - weights * np.bincount(address_idx, totals)[address_idx]
            )
            sums[:, col_idx] += sum(
                np.bincount(term_idx, deviations, len(term_names))
                for term_idx in (platform_idx, product_idx)
            )
    nonzero_idx = np.flatnonzero(sums)
    yield pa.record_batch({"entry": nonzero_idx, "value": sums.ravel()[nonzero_idx]})
