"""Geographic coordinate conversions and distances on a spherical Earth.

Positions are Earth-centred Cartesian coordinates in kilometres. Euclidean distance then gives the same
ordering as great-circle distance, and the poles and the antimeridian need no special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, ln, radians, sin, tan

from fluebook.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lon: ColumnOrName = "lon", lat: ColumnOrName = "lat") -> Column:
    """Return whether the longitude and latitude are within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def to_cartesian(
    lon: ColumnOrName = "lon", lat: ColumnOrName = "lat"
) -> dict[str, Column]:
    """Convert longitude and latitude in degrees to Cartesian ``x``, ``y`` and ``z`` columns."""
    lon, lat = radians(lon), radians(lat)
    xy_radius = cos(lat) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * cos(lon),
        "y": xy_radius * sin(lon),
        "z": sin(lat) * EARTH_RADIUS_KM,
    }


def arc_to_chord_km(arc: float) -> float:
    """Convert a great-circle distance to a chord length, both in kilometres."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc / (2 * EARTH_RADIUS_KM), math.pi / 2))


def chord_to_arc_km(chord: ColumnOrName) -> Column:
    """Convert a chord length to a great-circle distance, both in kilometres."""
    return asin(least(as_column(chord) / (2 * EARTH_RADIUS_KM), lit(1.0))) * (
        2 * EARTH_RADIUS_KM
    )


def to_mercator(
    lon: ColumnOrName = "lon", lat: ColumnOrName = "lat"
) -> dict[str, Column]:
    """Project a point to Mercator ``x`` and ``y`` columns, in kilometres at the equator."""
    return {
        "x": radians(lon) * EARTH_RADIUS_KM,
        "y": ln(tan(radians(lat) / 2 + math.pi / 4)) * EARTH_RADIUS_KM,
    }
