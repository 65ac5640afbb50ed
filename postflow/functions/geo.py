"""Geographic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres.
EARTH_RADIUS_KM = 6371.0088


def _col(c) -> Column:
    return F.col(c) if isinstance(c, (str,)) else c


def first_vertex(place) -> Column:
    """``place.bounding_box.coordinates[0][0]`` as ``[lon, lat]``; NULL when any
    level is missing or empty (never an error)."""
    coords = _col(place).getField("bounding_box").getField("coordinates")
    return F.get(F.get(coords, 0), 0)


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
