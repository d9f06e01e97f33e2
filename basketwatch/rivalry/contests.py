"""Like-for-like comparisons within one run.

Quotes are first deduplicated to the latest offer per platform and cell (run, address and product).
Each window partition therefore has one row per platform, however often the address was quoted,
and no self-join is needed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.functions.numbers import SIMILAR_PRICE_PCT
from basketwatch.operators.quotes import CELL_KEYS, RECENCY_COLUMNS, offers
from basketwatch.operators.ranking import top_per_key

CITY_CELL_KEYS = (*CELL_KEYS, "city")

# Minimum cells with both a focal and a competitor offer for an address's mean excess to be meaningful.
MIN_CELLS = 5


def _join_focal_offers(
    observations: DataFrame,
    focal: str,
    *columns: str,
    cell: tuple[str, ...] = CELL_KEYS,
) -> DataFrame:
    """Attach the cell's focal offer to each competitor offer as struct ``own``, dropping cells without one."""
    is_focal = F.col("platform") == focal
    return (
        offers(observations, *columns, cell=cell)
        .withColumn(
            "own",
            F.max(F.when(is_focal, F.struct(*columns))).over(Window.partitionBy(*cell)),
        )
        .filter(F.col("own").isNotNull() & ~is_focal)
        .withColumnRenamed("platform", "competitor")
    )


def compute_matched_gap(observations: DataFrame, focal: str) -> DataFrame:
    """Aggregate matched offers per competitor and product: each side's means and how often it is more expensive."""
    both_totals_filter = "FILTER (WHERE own.total_final_price IS NOT NULL AND total_final_price IS NOT NULL)"
    is_cheaper = f"100 * own.product_price < {100 - SIMILAR_PRICE_PCT} * product_price"
    is_more_expensive = (
        f"100 * own.product_price > {100 + SIMILAR_PRICE_PCT} * product_price"
    )
    return (
        _join_focal_offers(observations, focal, "product_price", "total_final_price")
        .groupBy("competitor", "product_id")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(own.product_price) AS focal_price"),
            F.expr("avg(product_price) AS competitor_price"),
            F.expr(f"count_if({is_cheaper}) AS cheaper"),
            F.expr(f"count_if(NOT ({is_cheaper} OR {is_more_expensive})) AS similar"),
            F.expr(f"count_if({is_more_expensive}) AS more_expensive"),
            F.expr(f"avg(own.total_final_price) {both_totals_filter} AS focal_total"),
            F.expr(f"avg(total_final_price) {both_totals_filter} AS competitor_total"),
        )
    )


def decompose_cost_gap(observations: DataFrame, focal: str) -> DataFrame:
    """Split the mean cost gap per city and competitor into product price, delivery fee and service fee.

    Gaps are focal minus competitor. Offers with a null delivery fee are excluded; a null service fee counts as zero.
    """
    components = {
        "price_gap": "product_price",
        "delivery_fee_gap": "delivery_fee",
        "service_fee_gap": "service_fee",
    }
    valid_df = observations.dropna(subset=["city", "delivery_fee"]).fillna(
        {"service_fee": 0}
    )
    gap_exprs = (
        F.expr(f"avg(own.{column} - {column}) AS {alias}")
        for alias, column in components.items()
    )
    return (
        _join_focal_offers(valid_df, focal, *components.values(), cell=CITY_CELL_KEYS)
        .groupBy("city", "competitor")
        .agg(F.count("*").alias("pairs"), *gap_exprs)
        .withColumn("total_gap", F.expr(" + ".join(components)))
    )


def compute_cheapest_share(observations: DataFrame) -> DataFrame:
    """Compute the win rate on total cost and the mean premium over the cheapest offer, per city and platform.

    Tied platforms split the win. Offers with a null delivery fee are excluded because their totals are understated.
    """
    valid_df = observations.filter(
        "city IS NOT NULL AND delivery_fee IS NOT NULL AND total_final_price IS NOT NULL"
    )
    cumulative_window = Window.partitionBy(*CITY_CELL_KEYS).orderBy("total_final_price")
    cell_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        offers(valid_df, "total_final_price", cell=CITY_CELL_KEYS)
        .withColumns(
            {
                "entrants": F.count("*").over(cell_window),
                "premium": F.col("total_final_price")
                - F.min("total_final_price").over(cell_window),
                "no_dearer": F.count("*").over(cumulative_window),
            }
        )
        .filter("entrants >= 2")
        .groupBy("city", "platform")
        .agg(
            F.expr("count(*) AS contests"),
            F.expr("sum(if(premium = 0, 1 / no_dearer, 0)) AS wins"),
            F.expr("avg(premium) AS mean_premium"),
        )
        .selectExpr(
            "city",
            "platform",
            "contests",
            "wins",
            "100 * wins / contests AS win_pct",
            "mean_premium",
        )
    )


def compute_basket_costs(observations: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the cost of each restaurant's complete basket, counting fees once, and rank the platforms by it."""
    basket_keys = ["run_id", "address_label", "restaurant"]
    menu = products.selectExpr(
        "product_id", "restaurant", "count(*) OVER (PARTITION BY restaurant) AS size"
    )
    with_fees_df = observations.selectExpr(
        "*",
        "coalesce(delivery_fee, 0) + coalesce(service_fee, 0) AS fees",
        "delivery_fee IS NOT NULL AS fee_known",
    )
    return (
        offers(with_fees_df, "product_price", "fees", "fee_known")
        .join(menu, "product_id")
        .groupBy(*basket_keys, "platform", "size")
        .agg(
            F.count("*").alias("offered"),
            F.sum("product_price").alias("goods"),
            F.max(F.struct(*RECENCY_COLUMNS, "fees", "fee_known")).alias("latest"),
        )
        .filter("offered = size")
        .select(*basket_keys, "platform", "goods", "latest.fees", "latest.fee_known")
        .withColumn("basket_total", F.expr("goods + fees"))
        # Floating-point sums depend on summation order, so round before ranking to preserve ties.
        .withColumn(
            "cost_rank",
            F.rank().over(
                Window.partitionBy(*basket_keys).orderBy(
                    F.expr("rint(basket_total * 1e9)")
                )
            ),
        )
    )


def find_least_competitive_addresses(
    observations: DataFrame, addresses: DataFrame, focal: str, per_city: int
) -> DataFrame:
    """Return the top addresses per city by mean excess of the focal total over the cheapest competitor's."""
    is_focal = F.col("platform") == focal
    total = F.col("total_final_price")
    excess_by_address = (
        offers(observations.filter(total.isNotNull()), "total_final_price")
        .groupBy(*CELL_KEYS)
        .agg(
            (F.min(F.when(is_focal, total)) - F.min(F.when(~is_focal, total))).alias(
                "excess"
            )
        )
        .groupBy("address_label")
        .agg(F.count("excess").alias("cells"), F.avg("excess").alias("mean_excess"))
        .filter(F.col("cells") >= MIN_CELLS)
        .join(
            addresses.selectExpr("label AS address_label", "city").filter(
                "city IS NOT NULL"
            ),
            "address_label",
        )
    )
    ranked_df = top_per_key(
        excess_by_address, ["city"], [F.desc("mean_excess"), "address_label"], per_city
    )
    return ranked_df.select("city", "position", "address_label", "cells", "mean_excess")
