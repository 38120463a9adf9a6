"""Geospatial expressions for coordinates and distances. Angles are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0

# Maximum distance for matching a geotag to a city.
NEAR_KM = 50.0


def has_valid_point() -> Column:
    """Return true if ``latitude`` and ``longitude`` are in range and not the placeholder (0, 0)."""
    in_range = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    return expr(f"{in_range} AND (latitude <> 0 OR longitude <> 0)")


def distance_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Compute the great-circle distance between the points in the named columns using the haversine formula."""
    haversine = (
        f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2) + cos(radians({latitude})) "
        f"* cos(radians({other_latitude})) * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    )
    # Rounding error can push the haversine of antipodal points slightly above 1, making asin return NaN.
    return expr(f"2 * {EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def unit_vector(latitude: str, longitude: str) -> Column:
    """Convert a point to a struct ``x, y, z`` on the unit sphere, avoiding edge cases at the poles and date line."""
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    return expr(
        f"struct(cos({lat_rad}) * cos({lon_rad}) AS x, cos({lat_rad}) * sin({lon_rad}) AS y, sin({lat_rad}) AS z)"
    )


def squared_chord_sql(left: str, right: str) -> str:
    """Build SQL for the squared Euclidean distance between unit vectors, which sorts like great-circle distance."""
    return (
        "("
        + " + ".join(f"pow({left}.{axis} - {right}.{axis}, 2)" for axis in "xyz")
        + ")"
    )
