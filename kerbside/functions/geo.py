"""Points, spherical centroids and great-circle distances as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions._cols import as_col

EARTH_RADIUS_M = 6_371_000.0

# A summed unit vector shorter than this has no meaningful direction.
MIN_CENTROID_NORM = 1e-12

POINT_TYPE = "struct<lon:double,lat:double>"


def point(lon, lat) -> Column:
    """A (lon, lat) point; NULL when either is NULL or latitude is outside [-90, 90].

    0/0 is a valid point.
    """
    lon, lat = as_col(lon), as_col(lat)
    valid = lon.isNotNull() & lat.isNotNull() & lat.between(-90.0, 90.0)
    return F.when(valid, F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat")))


def unit_vector(p) -> tuple[Column, Column, Column]:
    """x, y, z of a point on the unit sphere (NULL for a NULL point)."""
    p = as_col(p)
    lat, lon = F.radians(p["lat"]), F.radians(p["lon"])
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def point_from_vector(x, y, z) -> Column:
    """Point on the sphere in the direction of (x, y, z); NULL for a near-zero vector."""
    x, y, z = as_col(x), as_col(y), as_col(z)
    norm = F.sqrt(x * x + y * y + z * z)
    lon = F.degrees(F.atan2(y, x))
    lat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    return F.when(norm >= MIN_CENTROID_NORM, F.struct(lon.alias("lon"), lat.alias("lat")))


def centroid_sums(p, prefix: str = "_c") -> list[Column]:
    """Aggregates whose results feed :func:`point_from_vector`.

    Sums over NULL points are skipped, so a group without points gives
    NULL sums and therefore a NULL centroid.
    """
    x, y, z = unit_vector(p)
    return [F.sum(x).alias(f"{prefix}x"), F.sum(y).alias(f"{prefix}y"), F.sum(z).alias(f"{prefix}z")]


def distance_m(a, b) -> Column:
    """Great-circle distance in metres between two points (haversine)."""
    a, b = as_col(a), as_col(b)
    lat1, lat2 = F.radians(a["lat"]), F.radians(b["lat"])
    dlat = lat2 - lat1
    dlon = F.radians(b["lon"]) - F.radians(a["lon"])
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
