"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(origin: Column, target: Column) -> Column:
    """Compute the haversine distance between two ``(latitude, longitude)`` structs.

    Returns null unless all coordinates are finite.
    """

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(target[field] - origin[field]) / 2), 2)

    cos_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(target["latitude"])
    )
    angle = 2 * F.asin(
        F.sqrt(haversine("latitude") + cos_product * haversine("longitude"))
    )
    return F.nanvl(angle * EARTH_RADIUS_KM, F.lit(None).cast("double"))
