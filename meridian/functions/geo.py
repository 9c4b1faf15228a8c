"""Great-circle distance on a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in metres used for sphere distances (the common
# ST_Distance_Sphere default).
EARTH_RADIUS_M = 6370986.0


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def sphere_distance(lng1, lat1, lng2, lat2, radius: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between (lng1, lat1) and (lng2, lat2), in degrees.

    The haversine term is capped at 1 so identical and antipodal points give
    exactly 0 and pi * radius.  Any null coordinate gives null.  Arguments may
    be column names, Columns or numbers.
    """
    phi1 = F.radians(_c(lat1))
    phi2 = F.radians(_c(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_c(lng2)) - F.radians(_c(lng1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))
