"""Edge-case coordinates and a reference haversine distance for geospatial tests."""

from math import asin, cos, radians, sin, sqrt
from random import Random

LonLat = tuple[float, float]


def haversine(a: LonLat, b: LonLat) -> float:
    """Return the great-circle distance in kilometres between two ``(lon, lat)`` points."""
    lon_a, lat_a, lon_b, lat_b = map(radians, (*a, *b))
    half_chord = sqrt(
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * asin(half_chord)


def generate_clustered_points(
    rng: Random, per_town: int, spread: float = 0.03
) -> list[LonLat]:
    """Generate clusters at the origin, on the antimeridian, inland and around the North Pole, plus duplicates."""
    points = [
        ((rng.gauss(lon, spread) + 180) % 360 - 180, rng.gauss(lat, spread))
        for lon, lat in ((0, 0), (180, 10), (14, 52))
        for _ in range(per_town)
    ]
    points += [
        (rng.uniform(-180, 180), 90 - abs(rng.gauss(0, spread)))
        for _ in range(per_town)
    ]
    return points + rng.choices(points[:3], k=per_town // 4)
