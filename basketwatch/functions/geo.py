"""Coordinate and distance calculations using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def cartesian_coordinates() -> list[Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` coordinates in km.

    Bounding boxes in these coordinates need no special handling at the poles or the antimeridian,
    and the Euclidean distance between two points never exceeds their great-circle distance.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return [
        (EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(latitude)).alias("z"),
    ]


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two structs with latitude and longitude fields."""
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(
            F.sqrt(
                F.least(
                    sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2, F.lit(1.0)
                )
            )
        )
    )
