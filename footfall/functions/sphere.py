"""Spherical geometry, with coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(location: Column) -> Column:
    """Return whether a struct's ``latitude`` and ``longitude`` are within their valid ranges."""
    return location["latitude"].between(-90, 90) & location["longitude"].between(
        -180, 180
    )


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the great-circle (haversine) distance between two structs with ``latitude`` and ``longitude``."""

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(destination[field] - origin[field]) / 2), 2)

    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))


def unit_vector(latitude: Column, longitude: Column) -> Column:
    """Convert coordinates to an ``[x, y, z]`` point on the unit sphere."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.array(
        F.cos(lat_rad) * F.cos(lon_rad), F.cos(lat_rad) * F.sin(lon_rad), F.sin(lat_rad)
    )
