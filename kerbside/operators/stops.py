"""Stop dimension and the geometry of vehicle positions around stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import geo
from kerbside.operators.delays import AT_STOP, at_stop
from kerbside.operators.joins import broadcast_if_small, join_null_safe

STOP_KEY = ["BusStopId", "BusLineId", "BusStopName"]


def int_bus_stops(stg: DataFrame, status: str = AT_STOP) -> DataFrame:
    """One row per stop with the spherical centroid of its at-stop vehicle positions.

    Uses at-stop reports with or without an expected time. The centroid is
    the direction of the summed unit vectors of the non-NULL points, so
    three sums per stop are all that cross the shuffle (partial
    aggregation map-side) and the result does not depend on row order or
    partitioning. A stop without points, or whose vector nearly cancels,
    has a NULL location.
    """
    sums = at_stop(stg, status).groupBy(*STOP_KEY).agg(*geo.centroid_sums("VehicleLocation"))
    return sums.select(
        *STOP_KEY, geo.point_from_vector("_cx", "_cy", "_cz").alias("BusStopLocation")
    )


def at_stop_points(stg: DataFrame, status: str = AT_STOP) -> DataFrame:
    """At-stop reports with a non-NULL vehicle point."""
    return at_stop(stg, status).where(F.col("VehicleLocation").isNotNull())


def _with_stop_location(points: DataFrame, stops: DataFrame) -> DataFrame:
    located = stops.where(F.col("BusStopLocation").isNotNull()).select(*STOP_KEY, "BusStopLocation")
    joined = join_null_safe(points, broadcast_if_small(located), STOP_KEY)
    return joined.withColumn("DistanceM", geo.distance_m("VehicleLocation", "BusStopLocation"))


def stop_spread(stg: DataFrame, stops: DataFrame) -> DataFrame:
    """Per located stop: point count, mean and maximum distance of its points from it."""
    d = _with_stop_location(at_stop_points(stg), stops)
    return d.groupBy("BusStopId", "BusLineId", "BusStopName").agg(
        F.count(F.lit(1)).alias("Points"),
        F.avg("DistanceM").alias("MeanDistanceM"),
        F.max("DistanceM").alias("MaxDistanceM"),
    ).drop("BusStopName")


def outlier_positions(stg: DataFrame, stops: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """At-stop reports lying more than ``radius_m`` from their stop's location."""
    d = _with_stop_location(at_stop_points(stg), stops)
    return d.where(F.col("DistanceM") > radius_m).select(
        "RecordId", "BusStopId", "RecordDateTime", "VehicleLocation", "DistanceM"
    )


def line_extent(stg: DataFrame) -> DataFrame:
    """Bounding box and point count of each line's at-stop vehicle positions."""
    p = at_stop_points(stg)
    return p.groupBy("BusLineId").agg(
        F.min("VehicleLocation.lat").alias("MinLat"),
        F.max("VehicleLocation.lat").alias("MaxLat"),
        F.min("VehicleLocation.lon").alias("MinLon"),
        F.max("VehicleLocation.lon").alias("MaxLon"),
        F.count(F.lit(1)).alias("Points"),
    )
