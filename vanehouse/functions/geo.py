"""Spherical Earth geometry. A point is a struct of latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are in range; null if one is null and the other is valid."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(point_a: Column, point_b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = sin(radians(point_b["latitude"] - point_a["latitude"]) / 2)
    sin_half_dlon = sin(radians(point_b["longitude"] - point_a["longitude"]) / 2)
    cos_lat_product = cos(radians(point_a["latitude"])) * cos(
        radians(point_b["latitude"])
    )
    haversine = least(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon,
        lit(1.0),
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(haversine))


def to_cartesian_km(point: Column) -> list[Column]:
    """Convert to geocentric coordinates, which are continuous at the poles and antimeridian."""
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    return [
        EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    ]
