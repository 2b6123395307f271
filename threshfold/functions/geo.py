"""Geospatial functions for a spherical Earth, with coordinates in degrees and distances in kilometres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threshfold.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return true if both coordinates are in range."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the great-circle distance between two points."""
    lat1, lon1, lat2, lon2 = (
        F.radians(as_column(degrees)) for degrees in (lat1, lon1, lat2, lon2)
    )
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2
    )
    return chord_to_km(2 * F.sqrt(haversine))


def to_unit_sphere(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Convert to Cartesian x, y and z on the unit sphere, avoiding special cases at the poles and the antimeridian."""
    lat = F.radians(as_column(latitude))
    lon = F.radians(as_column(longitude))
    return [
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    ]


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(chord > 2, 1.0).otherwise(chord / 2))
