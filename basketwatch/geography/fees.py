"""Delivery fee analysis by address. Each address has equal weight, regardless of its number of quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.text import lower_trim
from basketwatch.operators.joins import salted_join
from basketwatch.operators.medians import describe
from basketwatch.operators.quotes import deduplicate_records
from basketwatch.operators.spatial import cluster_places, nearest_neighbour_join
from basketwatch.sources.workspace import materialize

# Two-sided critical value at the 5% significance level, using the normal approximation.
T_CRITICAL_VALUE = 1.96

# Maximum distance and median fee difference for linking two addresses into the same fee zone.
NEIGHBOUR_RADIUS_KM = 1.0
FEE_TOLERANCE_PESOS = 2.0


def run_zone_fee_t_test(observations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Run Welch's t-test per platform on the mean fees of low-income versus wealthy addresses."""
    agg_exprs = [
        F.expr(f"{aggregate}(fee) FILTER (WHERE zone = '{zone}') AS {zone}_{name}")
        for name, aggregate in {
            "addresses": "count",
            "fee": "avg",
            "variance": "var_samp",
        }.items()
        for zone in ("popular", "wealthy")
    ]
    std_error = "sqrt(popular_variance / popular_addresses + wealthy_variance / wealthy_addresses)"
    return (
        _compute_mean_fees(observations, addresses)
        .groupBy("platform")
        .agg(*agg_exprs)
        .filter("popular_addresses >= 2 AND wealthy_addresses >= 2")
        .withColumn(
            "t_value",
            F.expr(
                f"if({std_error} < 1e-9, NULL, (popular_fee - wealthy_fee) / {std_error})"
            ),
        )
        .withColumn(
            "differs", F.coalesce(F.abs("t_value") > T_CRITICAL_VALUE, F.lit(False))
        )
        .drop("popular_variance", "wealthy_variance")
    )


def summarize_free_deliveries(
    observations: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the free delivery rate and mean non-zero fee per platform and zone type, averaged over addresses."""
    return (
        _compute_mean_fees(observations, addresses)
        .filter("zone IS NOT NULL")
        .groupBy("platform", F.col("zone").alias("zone_type"))
        .agg(
            F.count("*").alias("addresses"),
            (100 * F.avg("free_share")).alias("free_pct"),
            F.avg("charged_fee").alias("mean_charged_fee"),
        )
    )


def compare_nearest_wealthy_fees(
    observations: DataFrame, addresses: DataFrame, focal: str
) -> DataFrame:
    """Compare the focal platform's mean fee at each low-income address and the nearest wealthy one in its city."""
    address_fees = materialize(
        _compute_mean_fees(observations.filter(F.col("platform") == focal), addresses)
        .filter("zone IN ('popular', 'wealthy')")
        .dropna(subset=["city", "latitude", "longitude"])
    )
    low_income = address_fees.filter("zone = 'popular'")
    wealthy = address_fees.filter("zone = 'wealthy'")
    return nearest_neighbour_join(
        low_income, wealthy, "city", carry=["fee"]
    ).selectExpr(
        "origin.label AS address_label",
        "origin.city",
        "target.label AS wealthy_label",
        "distance_km",
        "origin.fee AS popular_fee",
        "target.fee AS wealthy_fee",
    )


def cluster_fee_zones(observations: DataFrame, addresses: DataFrame) -> DataFrame:
    """Cluster neighbouring addresses with similar median fees into connected components, per platform.

    Free deliveries are excluded from the medians because they are promotions rather than regular fees.
    """
    keys = ["platform", "address_label"]
    charged = deduplicate_records(
        observations.filter("scrape_success AND delivery_fee > 0"),
        *keys,
        "delivery_fee",
    )
    places = (
        describe(charged, keys, "delivery_fee")
        .selectExpr("platform", "address_label AS label", "median AS median_fee")
        .join(addresses.select("label", "latitude", "longitude").dropna(), "label")
    )
    clustered = materialize(
        cluster_places(
            places, "platform", "median_fee", NEIGHBOUR_RADIUS_KM, FEE_TOLERANCE_PESOS
        )
    )
    zones = clustered.groupBy("area").agg(
        F.min("label").alias("zone_label"), F.count("*").alias("zone_size")
    )
    return salted_join(clustered, zones, ["area"], "label").selectExpr(
        "platform", "label AS address_label", "median_fee", "zone_label", "zone_size"
    )


def _compute_mean_fees(observations: DataFrame, addresses: DataFrame) -> DataFrame:
    with_fee = observations.filter("scrape_success AND delivery_fee IS NOT NULL")
    return (
        deduplicate_records(with_fee, "platform", "address_label", "delivery_fee")
        .groupBy("platform", F.col("address_label").alias("label"))
        .agg(
            F.expr("avg(delivery_fee) AS fee"),
            F.expr("avg(int(delivery_fee = 0)) AS free_share"),
            F.expr("avg(nullifzero(delivery_fee)) AS charged_fee"),
        )
        .join(
            addresses.select(
                "label",
                "city",
                "latitude",
                "longitude",
                lower_trim("zone_type").alias("zone"),
            ),
            "label",
        )
    )
