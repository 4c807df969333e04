"""Great-circle distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def kilometres(a: Column, b: Column, latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Distance between two structs that hold coordinates in degrees; NULL if either is NULL.

    The haversine formula is exact for neighbouring points and needs no care at longitude 180.
    """
    phi_a, phi_b = F.radians(a[latitude]), F.radians(b[latitude])
    half_square = lambda angle: F.pow(F.sin(angle / 2), F.lit(2.0))
    h = half_square(phi_b - phi_a) + F.cos(phi_a) * F.cos(phi_b) * half_square(F.radians(b[longitude]) - F.radians(a[longitude]))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, F.lit(1.0)).otherwise(h)))
