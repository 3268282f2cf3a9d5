"""Coordinates, grid cells and distances on a spherical Earth.

Distances are computed from 3D Cartesian coordinates. Chord length increases monotonically with great-circle
distance and needs no special handling at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, expr, floor, least, lit, radians, sin

from shoalmark.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0


def has_finite_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are both finite, without checking their ranges."""
    return is_finite("latitude") & is_finite("longitude")


def is_in_bounding_box(west: float, east: float, south: float, north: float) -> Column:
    """Return whether ``longitude`` and ``latitude`` are within the inclusive bounds, which must be finite."""
    return expr(
        f"longitude BETWEEN {west}D AND {east}D AND latitude BETWEEN {south}D AND {north}D"
    )


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are both within their valid, inclusive ranges."""
    return is_in_bounding_box(-180, 180, -90, 90)


def grid_cell(cell_size_deg: float) -> dict[str, Column]:
    """Return the ``cell_x`` and ``cell_y`` indices of a row's coordinates in a square grid."""
    return {
        "cell_x": floor(col("longitude") / cell_size_deg),
        "cell_y": floor(col("latitude") / cell_size_deg),
    }


def to_cartesian() -> dict[str, Column]:
    """Convert a row's coordinates to Earth-centred ``x``, ``y`` and ``z``, in kilometres."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def great_circle_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1.0)))
